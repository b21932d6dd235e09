"""Dates and deadlines written with Indonesian month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian month names, January to December.
MONTHS = ["Januari", "Februari", "Maret", "April", "Mei", "Juni", "Juli", "Agustus",
          "September", "Oktober", "November", "Desember"]
# Time-zone labels accepted on deadlines.
ZONES = ["WIB", "WITA", "WIT", "UTC", "GMT"]

_DATE = r"([0-9]{1,2}) +(" + "|".join(MONTHS) + r") +([0-9]{4})"
DATE_PATTERN = "^" + _DATE + r"\z"
DATETIME_PATTERN = ("^" + _DATE + r" +jam +([0-9]{1,2}):([0-9]{2}) +(" + "|".join(ZONES) + r")\z")


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name).cast("int")


def parse_date(col: Column) -> Column:
    """'5 Agustus 2023' -> DATE 2023-08-05; other formats and impossible dates -> NULL."""
    ok = col.rlike(DATE_PATTERN)
    day = F.regexp_extract(col, DATE_PATTERN, 1).cast("int")
    month = _month_number(F.regexp_extract(col, DATE_PATTERN, 2))
    year = F.regexp_extract(col, DATE_PATTERN, 3).cast("int")
    stamp = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, stamp.cast("date"))


def parse_datetime(col: Column) -> tuple[Column, Column]:
    """'5 Agustus 2023 jam 09:30 WIB' -> (wall time 2023-08-05 09:30:00, 'WIB'); else NULLs."""
    ok = col.rlike(DATETIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(col, DATETIME_PATTERN, i)

    hour, minute = part(4).cast("int"), part(5).cast("int")
    valid_clock = (hour <= 23) & (minute <= 59)
    stamp = F.try_make_timestamp_ntz(part(3).cast("int"), _month_number(part(2)),
                                     part(1).cast("int"), hour, minute, F.lit(0))
    parsed = F.when(ok & valid_clock, stamp)
    zone = F.when(parsed.isNotNull(), part(6))
    return parsed, zone


def stamp_month(col: Column) -> Column:
    """The UTC yyyy-MM month of a wall-clock timestamp."""
    return F.date_format(col, "yyyy-MM")
