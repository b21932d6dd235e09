"""Column cleaners on made-up values."""

from pyspark.sql import functions as F

from auctionlake.functions.dates import parse_date, parse_datetime
from auctionlake.functions.text import (clean_currency, has_visible_char, price_label,
                                        strict_amount, unicode_trim)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strict_amounts(spark):
    values = ["644360000", "+5", "-5", " 12 ", "1.50", "", "n/a", "9223372036854775808",
              "0007", None, "5\n", "١٢"]
    assert _one_col(spark, values, strict_amount) == [644360000, 5, -5, 0, 0, 0, 0, 0, 7, 0, 0, 0]


def test_currency_text(spark):
    values = ["Rp 1.250.000,50", "\tRp 50.000.000 ", "rp 5", "", None, "Rp Rp 1.0"]
    assert _one_col(spark, values, clean_currency) == ["1250000,50", "50000000", "rp 5", "", None, "10"]


def test_price_labels(spark):
    values = [644360000, 0, -5, 1000, -1234567, -9223372036854775808]
    assert _one_col(spark, values, price_label, "bigint") == [
        "Rp 644.360.000", "Rp 0", "Rp -5", "Rp 1.000", "Rp -1.234.567",
        "Rp -9.223.372.036.854.775.808"]


def test_unicode_trim_and_blank(spark):
    assert _one_col(spark, [" \t a b　", "\t ", ""], unicode_trim) == ["a b", "", ""]
    assert _one_col(spark, ["\t ", " x ", "　", ""], has_visible_char) == [False, True, False, False]


def test_indonesian_dates(spark):
    values = ["5 Agustus 2023", "31 Februari 2023", "29 Februari 2024", "05  Mei 2020", "5 agustus 2023",
              "", "2023-08-05", "5 Agustus 2023 x", "123 Mei 2020"]
    got = [str(d) if d else None for d in _one_col(spark, values, parse_date)]
    assert got == ["2023-08-05", None, "2024-02-29", "2020-05-05", None, None, None, None, None]


def test_indonesian_datetimes(spark):
    values = ["5 Agustus 2023 jam 09:30 WIB", "5 Agustus 2023 jam 9:05 WITA", "1 Mei 2020 jam 24:00 WIT",
              "1 Mei 2020 jam 23:60 UTC", "31 Februari 2023 jam 10:00 WIB", "1 Mei 2020 jam 10:00 CET",
              "1 Mei 2020  jam  23:59  GMT"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    parsed, zone = parse_datetime(F.col("v"))
    rows = [(str(r[0]) if r[0] else None, r[1]) for r in df.select(parsed, zone).collect()]
    assert rows == [("2023-08-05 09:30:00", "WIB"), ("2023-08-05 09:05:00", "WITA"), (None, None),
                    (None, None), (None, None), (None, None), ("2020-05-01 23:59:00", "GMT")]
