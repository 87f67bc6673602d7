"""Splitting of CSV records: long quoted fields, empty first fields, odd characters."""

import pytest
from pyspark.sql import functions as F

from pnlspark.functions import csv, numbers, text, times

CASES = [
    (";a;b", ["", "a", "b"]),
    ("", [""]),
    ("a;", ["a", ""]),
    ('"a;b";"c""d"', ["a;b", 'c"d']),
    ('"x\ry z";1', ["x\ry z", "1"]),
    ('"' + "n" * 200_000 + '";2', ["n" * 200_000, "2"]),
    ('"' + '""' * 50_000 + '";3', ['"' * 50_000, "3"]),
]


@pytest.mark.parametrize("line,fields", CASES, ids=range(len(CASES)))
def test_fields_of_a_record(spark, line, fields):
    rows = spark.createDataFrame([(line,)], "line string")
    got = rows.select(F.transform(csv.raw_fields(F.col("line"), ";"), csv.unquote)).first()[0]
    assert got == fields


def test_trailing_newline_is_no_time_number_or_digit(spark):
    rows = spark.createDataFrame([("2024-01-29 10:30:00\n", "2\n")], "time string, digit string")
    got = rows.select(
        times.parse_year_first(F.col("time")),
        numbers.is_plain_number(F.col("digit")),
        text.is_all_decimal_digits(F.col("digit")),
    ).first()
    assert tuple(got) == (None, False, False)
