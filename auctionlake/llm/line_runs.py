"""Removes passages that repeat an earlier passage, line by line.

Documents are read as one long sequence of line ids. Prefix doubling sorts all
positions by the lines that follow them: each round ranks positions by twice
as many lines, from the ranks at the position and half way. Positions of equal
rank form an interval of the suffix array whose common prefix is that long,
and a run of any length in between is known by the ranks of its first and last
half. So every run that is just long enough to matter is matched with its
earliest copy, and overlapping runs add up to the whole repeated passage.

Only repeated lines take part: a line that occurs once ends every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table, unused
from auctionlake.llm.textbytes import line_hashes, slices


def _least_lines(words: np.ndarray, more_than: int) -> np.ndarray:
    """For each line, how many lines from it on have more than so many words in all; 0 if the text ends first."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + more_than, side="right")
    return np.where(ends < len(total), ends - np.arange(len(words)), 0)


def text_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(id, at, line, hash, onward, back) of every line with words.

    at numbers these lines, line all lines of the text. onward and back are the
    least numbers of lines, from this one on or up to this one, that have more
    than min_words words.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, data, offsets in slices(part.column(1)):
                hashes, words, numbers, bounds = line_hashes(data, offsets)
                spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                onward = [_least_lines(words[a:b], min_words) for a, b in spans]
                back = [_least_lines(words[a:b][::-1], min_words)[::-1] for a, b in spans]
                n = np.diff(bounds)
                ids = part.column(0).take(pa.array(first + np.repeat(np.arange(len(n)), n)))
                at = np.arange(len(hashes)) - np.repeat(bounds[:-1], n)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(at), pa.array(numbers), pa.array(hashes.view(np.int64)),
                     pa.array(np.concatenate(onward).astype(np.int64)),
                     pa.array(np.concatenate(back).astype(np.int64))],
                    ["id", "at", "line", "hash", "onward", "back"])

    return docs.mapInArrow(batches, "id struct<id: bigint, text: bigint>, at bigint, line bigint, hash bigint, onward bigint, back bigint")


def _ranked(keys: DataFrame) -> DataFrame:
    """Adds to distinct (first, second) pairs their place in the pairs' order."""
    placed = staged(keys.repartitionByRange("first", "second").sortWithinPartitions("first", "second")
                    .withColumn("part", F.spark_partition_id())
                    .withColumn("at", F.monotonically_increasing_id()), "line-ranks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("low"))
               .select("part", "low", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return placed.join(F.broadcast(offsets), "part").select(
        "first", "second", (F.col("offset") + F.col("at") - F.col("low")).alias("rank"))


def _later_copies(runs: DataFrame, level: DataFrame, length: int) -> DataFrame:
    """Of runs (id, at, lines) of length to 2 * length - 1 lines, those that repeat an earlier one."""
    ends = level.select("id", (F.col("at") + length).alias("end"), F.col("rank").alias("last"))
    known = (runs.filter(F.col("lines").between(length, 2 * length - 1))
             .join(level.select("id", "at", F.col("rank").alias("first")), ["id", "at"])
             .withColumn("end", F.col("at") + F.col("lines")).join(ends, ["id", "end"]))
    same = ["first", "last", "lines"]
    earliest = known.groupBy(*same).agg(F.min(F.struct("id", "at")).alias("earliest"))
    apart = (F.col("id") != F.col("earliest.id")) | (F.col("at") >= F.col("earliest.at") + F.col("lines"))
    return known.join(earliest, same).filter(apart).select("id", "at", "lines")


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not a text."""
    return F.struct(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("text"))


def repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, text, line) of every line, numbered from 0, that lies in a later copy of a passage.

    A passage is a run of successive lines with more than min_words words in
    all; blank lines do not count and do not interrupt it. Its earliest copy,
    by id and line, stays. A copy that overlaps its earliest copy is none.
    Rows without an id are not compared. Rows that share an id are compared as
    texts of their own, told apart by `text`, the hash of the text; rows equal
    in both count as one. Texts are compared whole, however long.
    """
    lines = staged(text_lines(docs.filter(F.col(id_col).isNotNull()).select(
        _row_key(id_col, text_col).alias("id"), F.col(text_col).cast("string").alias("text")), min_words), "lines")
    shared = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranks = _ranked(shared.select(F.col("hash").alias("first"), F.lit(0).alias("second")))
    level = staged(lines.join(ranks.select(F.col("first").alias("hash"), "rank"), "hash").dropDuplicates(["id", "at"]),
                   "line-level")
    runs = staged(level.filter("onward > 0").select("id", "at", F.col("onward").alias("lines")).unionAll(
        level.filter("back > 0").select("id", (F.col("at") - F.col("back") + 1).alias("at"),
                                        F.col("back").alias("lines"))).distinct(), "line-runs")
    level, length = level.select("id", "at", "rank"), 1
    copies = _later_copies(runs, level, length)
    while 2 * length <= min_words + 1:
        half_way = level.select("id", (F.col("at") - length).alias("at"), F.col("rank").alias("second"))
        pairs = level.withColumnRenamed("rank", "first").join(half_way, ["id", "at"])
        keys = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
        level = staged(pairs.join(_ranked(keys), ["first", "second"]).select("id", "at", "rank"), "line-level")
        length *= 2
        if level.isEmpty():
            break
        copies = copies.unionAll(_later_copies(runs, level, length))
    inside = copies.select("id", F.explode(F.expr("sequence(at, at + lines - 1)")).alias("at")).distinct()
    return lines.select("id", "at", "line").join(inside, ["id", "at"]).select("id.*", "line")


def without_repeats(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """docs with repeated passages cut out of their texts, and removed_lines, the numbers of the lines cut.

    What counts as repeated, and what happens to odd rows, is said at
    repeated_lines. Null texts stay null; a text that only repeats becomes
    empty. A column of docs called removed_lines is replaced.
    """
    key, cut = unused(docs, "row_key", "cut_lines")
    removed = (repeated_lines(docs, min_words, id_col, text_col).groupBy(F.struct("id", "text").alias(key))
               .agg(F.array_sort(F.collect_set("line")).alias(cut)))
    joined = docs.withColumn(key, _row_key(id_col, text_col)).join(removed, key, "left").drop(key)
    left = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains(cut, i.cast("bigint"))), "\n")
    return joined.withColumn(text_col, F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(left)).withColumn(
        "removed_lines", F.col(cut)).drop(cut)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the data folder without the passages that repeat earlier ones."""
    return without_repeats(table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")
