"""Scalar functions: quote repair, CSV fields, value parsers and formatters."""

import datetime

import pytest
from pyspark.sql import functions as F

from trackmart.functions import text as tx
from trackmart.functions import values as vl
from trackmart.functions import records as rc


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


REPAIR_CASES = [
    ('"k1","say ""hi"", ok","z"', '"k1","say ""hi"", ok","z"', ["k1", 'say "hi", ok', "z"]),
    ('k2,12" mix,z', "k2,12 mix,z", ["k2", "12 mix", "z"]),
    ('"k3","a "b" c","z"', '"k3","a b c","z"', ["k3", "a b c", "z"]),
    ('"k6","","z"', '"k6","","z"', ["k6", "", "z"]),
    ("a,,b", "a,,b", ["a", "", "b"]),
    ("", "", [""]),
]


@pytest.mark.parametrize("line,repaired,fields", REPAIR_CASES)
def test_repair_and_split(spark, line, repaired, fields):
    assert _one(spark, tx.repair_quotes, line) == repaired
    assert _one(spark, tx.is_valid_csv_line, repaired) is True
    assert _one(spark, tx.csv_fields, repaired) == fields
    q, u = tx.csv_field_parts(F.col("v"))
    got = spark.createDataFrame([(repaired,)], "v string").select(
        *[tx.csv_field_at(q, u, F.lit(i + 1)).alias(f"f{i}") for i in range(len(fields))]).first()
    assert list(got) == fields


def test_quote_touching_comma_stays_invalid(spark):
    line = '"k4","a "b", c","z"'
    assert _one(spark, tx.is_valid_csv_line, _one(spark, tx.repair_quotes, line)) is False


def test_split_tokens(spark):
    assert _one(spark, tx.split_tokens, "a, b ,,c") == ["a", "b", "", "c"]
    assert _one(spark, tx.split_tokens, "") == [""]
    assert _one(spark, tx.split_tokens, None) is None
    # only U+0020 is stripped; a tab stays
    assert _one(spark, tx.split_tokens, " x\t") == ["x\t"]


@pytest.mark.parametrize("raw,expected", [("#3", 3), ("-5", 5), ("7.0", 70), ("n/a", None),
                                          ("99999999999", None), ("", None)])
def test_digits_to_int(spark, raw, expected):
    assert _one(spark, vl.digits_to_int, raw) == expected


@pytest.mark.parametrize("raw,expected", [("210000 ms", 3.5), ("1.2.3", None), ("60000", 1.0)])
def test_duration(spark, raw, expected):
    assert _one(spark, lambda c: vl.ms_to_minutes(vl.digits_to_double(c)), raw) == expected


@pytest.mark.parametrize("raw,expected", [("true", True), ("false", False), ("TRUE", None),
                                          ("yes", None), (None, None)])
def test_strict_bool(spark, raw, expected):
    assert _one(spark, vl.strict_bool, raw) == expected


UTC = datetime.timezone.utc


@pytest.mark.parametrize("raw,expected", [
    ("2020-03-04T05:06:07Z", datetime.datetime(2020, 3, 4, 5, 6, 7)),
    ("2020-03-04 05:06:07", datetime.datetime(2020, 3, 4, 5, 6, 7)),
    ("2020-03-04T05:06:07+01:00", datetime.datetime(2020, 3, 4, 4, 6, 7)),
    ("nope", None),
    ("2020-03-04T25:06:07Z", None),
    ("2020-03-04T05:06:07Z\r", None),
    ("2020-03-04T05:06:07Z\n", None),
])
def test_parse_timestamp_is_utc(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(
        F.date_format(vl.parse_timestamp(F.col("v")), "yyyy-MM-dd HH:mm:ss").alias("r")).first()["r"]
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S") if expected else None)


@pytest.mark.parametrize("raw,expected", [
    ("1999", datetime.date(1999, 1, 1)),
    ("1999-07", datetime.date(1999, 7, 1)),
    ("1999-07-09", datetime.date(1999, 7, 9)),
    ("1999-13", None),
    ("0000", None),
    ("n/a", None),
    ("2020-02-30", None),
])
def test_complete_then_parse_date(spark, raw, expected):
    assert _one(spark, lambda c: vl.parse_date(vl.complete_date(c)), raw) == expected


def test_format_copyrights(spark):
    schema = "v array<struct<type:string,text:string>>"
    assert _one(spark, rc.format_copyrights, [("C", "x"), (None, "y")], schema) == "C x,  y"
    assert _one(spark, rc.format_copyrights, [], schema) == ""
    assert _one(spark, rc.format_copyrights, None, schema) is None


def test_join_field_keeps_order_and_repeats(spark):
    schema = "v array<struct<id:string,uri:string,name:string>>"
    value = [("2", "u2", "Bob"), ("1", "u1", "Ann"), ("2", "u2", "Bob")]
    assert _one(spark, lambda c: rc.join_field(c, "name"), value, schema) == "Bob, Ann, Bob"


def test_row_to_json_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert df.select(rc.row_to_json("a", "b").alias("j")).first()["j"] == '{"a":1,"b":null}'
