"""Column cleaners against plain Python models on generated values."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auctionlake.functions.text import price_label, strict_amount, unicode_trim

# The Unicode White_Space property: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# Characters Python's str.strip also removes, or that look blank, but are not White_Space.
NOT_WHITE_SPACE = "\x1c\x1f\u200b\ufeff"


def amount_model(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return 0
    value = int(text)
    return value if -(1 << 63) <= value < (1 << 63) else 0


def label_model(value):
    sign = "-" if value < 0 else ""
    return "Rp " + sign + f"{abs(value):,}".replace(",", ".")


def trim_model(text):
    start, end = 0, len(text)
    while start < end and text[start] in WHITE_SPACE:
        start += 1
    while end > start and text[end - 1] in WHITE_SPACE:
        end -= 1
    return text[start:end]


amounts = st.one_of(
    st.none(), st.text(alphabet="0123456789+-. ,\tn/a١", max_size=25),
    st.integers(min_value=-(1 << 64), max_value=1 << 64).map(str),
    st.integers(min_value=0, max_value=10 ** 6).map(lambda v: "+" + str(v)))

SETTINGS = settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(amounts, min_size=200, max_size=200))
def test_strict_amount_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_amount(F.col("v"))).collect()]
    assert got == [amount_model(v) for v in values]


@SETTINGS
@given(st.lists(st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1), min_size=200, max_size=200))
def test_price_label_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r[0] for r in df.select(price_label(F.col("v"))).collect()]
    assert got == [label_model(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet=WHITE_SPACE + NOT_WHITE_SPACE + "ab ", max_size=12),
                min_size=200, max_size=200))
def test_unicode_trim_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(unicode_trim(F.col("v"))).collect()]
    assert got == [trim_model(v) for v in values]
