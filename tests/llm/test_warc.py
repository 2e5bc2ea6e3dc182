"""Archives written and read back, whole and deliberately damaged."""



from slicewright.llm import warc


class Bytes:
    def __init__(self, data):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, length, offset):
        return self.data[offset:offset + length]


def members(payloads):
    import gzip

    return [gzip.compress(warc.record_bytes(f"urn:page:{i}", "http://a.example/", p)) for i, p in enumerate(payloads)]


PAYLOADS = [b"first", b"", b"WARC/1.1 inside a payload \x1f\x8b\x08", b"x" * 70_000, b"last"]


def test_damaged_members_are_skipped_and_logged():
    parts = members(PAYLOADS)
    parts[1] = parts[1][:40] + b"\x00\x01" + parts[1][42:]  # made-up damage
    parts[3] = parts[3][:-9]
    data = b"junk" + b"".join(parts)
    found = list(warc.ArchiveReader(Bytes(data)))
    assert [r.headers["warc-record-id"] for r in found if r.gap is None] == ["<urn:page:0>", "<urn:page:2>", "<urn:page:4>"]
    assert sum(r.length for r in found) == len(data)
    assert [r.offset for r in found] == [sum(q.length for q in found[:k]) for k in range(len(found))]


def test_plain_archives():
    records = [warc.record_bytes(f"urn:page:{i}", None, p) for i, p in enumerate(PAYLOADS)]
    assert [warc._payload(r) for r in warc.ArchiveReader(Bytes(b"".join(records)))] == PAYLOADS
    records[0] = records[0].replace(b"first", b"thirst")  # made-up damage
    found = list(warc.ArchiveReader(Bytes(b"".join(records))))
    assert [warc._payload(r) for r in found if r.gap is None] == PAYLOADS[1:] and found[0].gap


def test_long_headers():
    import gzip

    uri = "http://a.example/" + "x" * 200_000
    record = warc.record_bytes("urn:page:1", uri, b"page")
    for data in (record + record, gzip.compress(record) + gzip.compress(record)):
        assert [(r.gap, r.headers.get("warc-target-uri"), warc._payload(r)) for r in warc.ArchiveReader(Bytes(data))] == [(None, uri, b"page")] * 2


def test_pages_round_trip(spark, workdir):
    pages = spark.createDataFrame([(3, "u", "same"), (1, "u", "same"), (2, None, None), (5, "u\r\nX: y", ""), (7, "u", "é")],
                                  "page_id long, url string, html string")
    got = {r.record_id: r for r in warc.read_archives(warc.archive_pages(pages, workdir)).collect()}
    assert {k: (v.record_type, v.refers_to_id, v.payload_bytes) for k, v in got.items()} == {
        "urn:page:1": ("response", None, 4), "urn:page:3": ("revisit", "urn:page:1", 4), "urn:page:2": ("response", None, 0),
        "urn:page:5": ("revisit", "urn:page:2", 0), "urn:page:7": ("response", None, 2)}
    assert bytes(got["urn:page:7"].payload) == "é".encode()
    assert warc.read_archives(warc.archive_pages(pages.limit(0), workdir)).count() == 0
