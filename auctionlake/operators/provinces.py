"""Resolving user province inputs (names or ids) to province ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.functions.text import unicode_trim


def inputs_frame(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    """An ordered input list as rows (position 1-based, input)."""
    rows = [(i + 1, s) for i, s in enumerate(inputs)]
    return spark.createDataFrame(rows, "position int, input string")


def pieces(text: str, most: int = 3) -> str:
    """SQL: the distinct pieces of one to `most` characters of a text, and the empty piece."""
    lengths = [f"transform(sequence(1, greatest(char_length({text}) - {n - 1}, 1)), i -> substring({text}, i, {n}))"
               for n in range(1, most + 1)]
    return f"array_distinct(concat(array(''), {', '.join(lengths)}))"


def matching_names(wanted: DataFrame, provinces: DataFrame) -> DataFrame:
    """(position, id, name) of every province whose upper-cased name contains the text `t`.

    An index lists the names by their short pieces, a few for every character.
    A text is looked up by the rarest of its longest pieces; the names found
    there are then searched for the whole text.
    """
    index = provinces.select("id", "name", F.upper("name").alias("upper")).withColumn(
        "piece", F.explode(F.expr(pieces("upper"))))
    counts = index.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    mine = wanted.withColumn("piece", F.explode(F.expr(
        f"filter({pieces('t')}, p -> char_length(p) = least(char_length(t), 3))")))
    rarest = mine.join(counts, "piece", "left").groupBy("position", "t").agg(
        F.min_by("piece", F.coalesce("n", F.lit(0))).alias("piece"))
    return rarest.join(index, "piece").filter(F.contains("upper", "t")).select("position", "id", "name")


def resolve_provinces(inputs: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per input position: status id, resolved, not_found or ambiguous; id and matching names.

    An input with '-' and over 30 UTF-8 bytes passes unchecked as an id.
    Otherwise a province matches when its upper-cased name contains the
    upper-cased, Unicode-trimmed input; matches are counted by distinct id.
    """
    t = unicode_trim(F.col("input"))
    prepared = inputs.withColumn("_t", t).withColumn(
        "_is_id", F.col("_t").contains("-") & (F.octet_length(F.col("_t")) > 30))
    wanted = prepared.filter(~F.col("_is_id")).select("position", F.upper("_t").alias("t"))
    hits = matching_names(wanted, provinces).groupBy("position").agg(
        F.countDistinct("id").alias("_n"), F.min("id").alias("_id"),
        F.array_sort(F.collect_set("name")).alias("_names"))
    joined = prepared.join(hits, "position", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    status = (F.when(F.col("_is_id"), F.lit("id")).when(n == 0, F.lit("not_found"))
              .when(n == 1, F.lit("resolved")).otherwise(F.lit("ambiguous")))
    pid = (F.when(F.col("_is_id"), F.col("_t")).when(n == 1, F.col("_id")))
    names = F.when(F.col("_is_id") | F.col("_names").isNull(), F.array().cast("array<string>")) \
        .otherwise(F.col("_names"))
    return joined.select(F.col("position").cast("int"), "input", status.alias("status"),
                         pid.alias("province_id"), names.alias("matches"))
