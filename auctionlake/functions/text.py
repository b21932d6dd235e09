"""Text cleaning: Unicode trimming, blank tests, currency text, prices and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (tab, no-break space and ideographic space included).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def unicode_trim(col: Column) -> Column:
    """Trim Unicode white space at both ends; Spark's trim removes only spaces."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def has_visible_char(col: Column) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return col.rlike(r"(?U)\S")


def clean_currency(col: Column) -> Column:
    """'Rp 1.250.000,50' -> '1250000,50': drop every 'Rp' and '.', then trim; stays text."""
    return unicode_trim(F.replace(F.replace(col, F.lit("Rp"), F.lit("")), F.lit("."), F.lit("")))


def strict_amount(col: Column) -> Column:
    """Whole rupiah from wire text: an optional sign and ASCII digits fitting BIGINT, else 0."""
    ok = col.rlike(r"^[+-]?[0-9]+\z")
    return F.coalesce(F.when(ok, col.try_cast("bigint")), F.lit(0).cast("bigint"))


def price_label(col: Column) -> Column:
    """'Rp ' + sign + digits grouped in threes with '.': 644360000 -> 'Rp 644.360.000'."""
    text = col.cast("string")
    digits = F.regexp_replace(text, "^-", "")
    grouped = F.regexp_replace(digits, r"(\d)(?=(\d{3})+$)", "$1.")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.concat(F.lit("Rp "), sign, grouped)


def empty_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def signed_int32(col: Column) -> Column:
    """A 0..4294967295 counter stored as INT: values above 2^31-1 wrap to negative."""
    return (F.when(col > 2147483647, col - F.lit(4294967296)).otherwise(col)).cast("int")
