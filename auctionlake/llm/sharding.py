"""Reproducible shuffling of a corpus into shards.

Rows are numbered as they stand in the table's files. A Feistel network permutes the
numbers 0 to n - 1: it is a keyed bijection on a power of four, and numbers
that leave the range are sent through it again until they are back (cycle
walking). The permuted number alone tells a row's shard and slot, so both can
be computed for any row, and undone, without a table of the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table, unused
from auctionlake.session import new_folder

ROUNDS = 6


def _round(half: np.ndarray, key: int, bits: int) -> np.ndarray:
    """Keyed pseudo-random `bits`-bit values of half-block values."""
    x = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x >> np.uint64(64 - bits)


def permuted(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The places of row numbers (all below n) in the seed's permutation of 0 to n - 1; or back."""
    bits = max(1, ((n - 1).bit_length() + 1) // 2)
    keys = np.random.default_rng(seed).integers(1, 1 << 62, ROUNDS).tolist()
    low = np.uint64((1 << bits) - 1)
    out = numbers.astype(np.uint64)
    left_to_do = np.ones(len(out), dtype=bool)
    while left_to_do.any():
        x = out[left_to_do]
        left, right = x >> np.uint64(bits), x & low
        if inverse:
            for key in reversed(keys):
                left, right = right ^ _round(left, key, bits), left
        else:
            for key in keys:
                left, right = right, left ^ _round(right, key, bits)
        out[left_to_do] = (left << np.uint64(bits)) | right
        left_to_do = out >= n
    return out.astype(np.int64)


def _placed(n: int, seed: int) -> Callable:
    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    return place


def numbered_rows(docs: DataFrame, name: str) -> DataFrame:
    """Adds a row number called name, from 0 without gaps: files by name, rows in file order.

    The numbers depend on the files alone, not on how a run splits them. docs
    must be a whole Parquet table as read: rows left out would leave gaps.
    """
    file, at, offset = unused(docs, "row_file", "row_at", "row_offset")
    rows = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(at))
    before = Window.orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    files = staged(rows.groupBy(file).agg(F.count(F.lit(1)).alias("n")).select(
        file, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(offset)), "row-files")
    return rows.join(files, file).withColumn(name, F.col(offset) + F.col(at)).drop(file, at, offset)


def assign_shards(docs: DataFrame, shards: int, seed: int = 17, whole_table: bool = False) -> DataFrame:
    """docs with the shard and slot of every row.

    Shards differ by at most one row; slots run from 0 without gaps. The
    result depends on the table's files, the number of shards and the seed
    alone. All rows are placed, whatever they hold and however long they are.
    An empty table gives none. Columns of docs called shard or slot are
    replaced; all others are kept. docs are written first, unless whole_table
    says that they are a Parquet table as read, with all its rows.
    """
    if not whole_table:
        docs = staged(docs, "rows-to-number")
    total = docs.count()
    number, place = unused(docs, "row_number", "row_place")
    placed = numbered_rows(docs, number).withColumn(place, _placed(max(total, 1), seed)(number))
    return placed.withColumn("shard", (F.col(place) % shards).cast("int")).withColumn(
        "slot", F.floor(F.col(place) / shards).cast("bigint")).drop(number, place)


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 17, rows_per_file: int = 50_000,
                 whole_table: bool = False) -> None:
    """Writes docs with all columns into one folder per shard, each in slot order.

    Large shards are cut into files of rows_per_file successive slots, each
    written by a task of its own. whole_table and clashing names are explained
    at assign_shards.
    """
    placed = assign_shards(docs, shards, seed, whole_table)
    files = docs.count() // shards // rows_per_file + 1
    task = F.col("shard") * files + F.floor(F.col("slot") / rows_per_file)
    (placed.repartitionById(shards * files, task.cast("int")).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(folder))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents of the data folder into 16 shards and describes each row as read back."""
    folder = new_folder(spark, "document-shards")
    docs = table(spark, data_dir, "documents")
    write_shards(docs, folder, shards=16, whole_table=True)
    payload = F.coalesce("text", F.lit("")).cast("binary")
    kept = spark.read.parquet(folder)
    return kept.select("doc_id", (F.length(payload) + 1).cast("bigint").alias("size"),
                       F.crc32(payload).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
