import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewright.functions.generators import add_months
from slicewright.sources.specs import ColumnSpec, declared_type, spec_from_schema, spec_schema


@pytest.mark.parametrize("declared,expected", [
    ("CHARACTER VARYING", T.StringType()),
    ("character varying", T.StringType()),
    ("CHARACTER VARYING(10)", T.StringType()),
    ("BIGINT", T.LongType()),
    ("INTEGER", T.IntegerType()),
    ("SMALLINT", T.ShortType()),
    ("BOOLEAN", T.BooleanType()),
    ("DATE", T.DateType()),
    ("DATETIME", T.TimestampNTZType()),
    ("TIMESTAMP", T.TimestampNTZType()),
    ("DECIMAL(12,2)", T.DecimalType(12, 2)),
])
def test_declared_types(declared, expected):
    assert declared_type(declared) == expected


def test_decimal_takes_length_and_precision_columns():
    assert declared_type("DECIMAL", 12, 2) == T.DecimalType(12, 2)


def test_unknown_type_is_rejected():
    with pytest.raises(ValueError):
        declared_type("GEOGRAPHY")


def test_spec_schema_marks_required_columns():
    spec = [ColumnSpec(1, "a", "BIGINT"), ColumnSpec(2, "b", "CHARACTER VARYING", 5, not_null=True),
            ColumnSpec(3, "c", "DATE", primary_key=True)]
    schema = spec_schema(spec)
    assert [f.nullable for f in schema.fields] == [True, False, False]


def test_spec_from_schema_rejects_nested_types():
    schema = T.StructType([T.StructField("tags", T.ArrayType(T.StringType()))])
    with pytest.raises(ValueError):
        spec_from_schema(schema)


def test_add_months_matches_spark(spark):
    days = [dt.date(2024, 2, 29), dt.date(2026, 6, 30), dt.date(2026, 3, 31), dt.date(2000, 1, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(F.add_months("d", -120)).collect()]
    assert got == [add_months(d, -120) for d in days]
