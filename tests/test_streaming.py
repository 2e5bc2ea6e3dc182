from pyspark.sql import functions as F

from oracle import assert_same
from slicewright.operators.clicks import EVENT_COLUMNS
from slicewright.plans import clicks as Q
from slicewright.plans import text as X
from slicewright.streaming import events as SE
from slicewright.streaming import wordcount as SW


def test_event_stream_survives_restart(spark, data_root, workdir):
    odd = f"{data_root}/odd"
    ev = spark.read.parquet(f"{odd}/webclick_events.parquet")
    days = sorted(r[0] for r in ev.select(F.to_date("received_ts")).distinct().collect())
    src, target, cp = f"{workdir}/src", f"{workdir}/out", f"{workdir}/cp"
    thirds = [days[: len(days) // 3], days[len(days) // 3: 2 * len(days) // 3], days[2 * len(days) // 3:]]
    for part in thirds:
        for d in part:
            ev.where(F.to_date("received_ts") == d).coalesce(1).write.mode("append").parquet(src)
        SE.start_event_ingest(spark, src, ev.schema, target, cp, files_per_batch=3).awaitTermination()
    # A restart with nothing new changes nothing.
    SE.start_event_ingest(spark, src, ev.schema, target, cp).awaitTermination()
    assert_same(SE.read_ingested(spark, target, ev.select(*EVENT_COLUMNS).schema), odd, Q.CLEAN_EVENTS_SQL)


def test_replayed_batch_does_not_double(spark, data_root, workdir):
    odd = f"{data_root}/odd"
    ev = spark.read.parquet(f"{odd}/webclick_events.parquet")
    target = f"{workdir}/out"
    SE.process_batch(ev, 0, target, f"{workdir}/q")
    SE.process_batch(ev, 0, target, f"{workdir}/q")
    assert_same(SE.read_ingested(spark, target, ev.select(*EVENT_COLUMNS).schema), odd, Q.CLEAN_EVENTS_SQL)


def test_word_count_stream_survives_restart(spark, data_root, workdir):
    odd = f"{data_root}/odd"
    lines = spark.read.parquet(f"{odd}/text_lines.parquet").where(F.col("line").isNotNull())
    src, target, cp = f"{workdir}/src", f"{workdir}/out", f"{workdir}/cp"
    groups = lines.select(F.pmod(F.xxhash64("file_id"), F.lit(4)).alias("g"), F.col("line").alias("value"))
    for half in ((0, 1), (2, 3)):
        for g in half:
            groups.where(F.col("g") == g).select("value").write.mode("append").option("lineSep", "\n").text(src)
        SW.start_word_count(spark, src, target, cp, files_per_batch=2).awaitTermination()
    assert_same(SW.read_counts(spark, target), odd, X.WORD_COUNT_SQL)


def test_batch_brings_together_only_repeated_and_written_events(spark, workdir, monkeypatch):
    arrived = F.timestamp_add("MINUTE", F.col("id"), F.lit("2026-06-01 00:00:00").cast("timestamp_ntz"))
    texts = ["session_id", "mobile_device_locale", "core_action", "page_url", "device", "tags"]
    clicks = spark.range(100).select(
        (F.col("id") % 90).alias("event_id"), F.date_format(arrived, "yyyyMMddHH").alias("datehour"), arrived.alias("event_ts"),
        arrived.alias("received_ts"), F.lit("0123456789abcd").alias("property_id"), F.lit(1).alias("user_id"),
        F.lit(True).alias("is_logged_in"), F.lit(1).alias("page_views"), *[F.lit("x").alias(c) for c in texts])
    earliest, seen = SE.C.earliest_per_event, []
    monkeypatch.setattr(SE.C, "earliest_per_event", lambda df, *a, **k: seen.append(df.count()) or earliest(df, *a, **k))
    SE.process_batch(clicks, 0, f"{workdir}/out", f"{workdir}/q")
    SE.process_batch(clicks.withColumn("event_id", F.col("event_id") + 50), 1, f"{workdir}/out", f"{workdir}/q")
    # Ten events come twice in each batch. Of the second batch, 40 are written already.
    assert seen[0] == 20 and seen[1] < 100
    kept = spark.read.parquet(f"{workdir}/out")
    assert kept.count() == kept.select("event_id").distinct().count() == 140
