"""Draws the documents whose words are most like those of a target collection.

Features are words and word pairs, hashed into buckets by CRC-32. A document's
weight is the mean log-ratio of its buckets' frequencies in the target and in
the corpus; random noise that depends on the document's id alone turns
"highest weight first" into drawing without replacement (the Gumbel trick).

Checksums of many features are taken at once: the distinct features of a batch
are laid out by length, each length as a matrix of bytes, and all checksums of
a matrix advance column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table
from auctionlake.llm.textbytes import WORD_CHARACTERS, lowered, slices, word_spans
from auctionlake.operators.ordering import sorted_position

BUCKETS = 10_000
#: Longer features are rare, and one alone would take as many steps as it has bytes.
LONGEST_ROW = 256


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32 state (reflected polynomial EDB88320)."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, np.uint32(0xEDB88320) ^ (values >> 1), values >> 1).astype(np.uint32)
    return values


_CRC = _crc_table()


def checksums(features: pa.BinaryArray) -> np.ndarray:
    """The CRC-32 of each feature's bytes."""
    _, offsets, data = features.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[features.offset:features.offset + len(features) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)
    sizes = np.diff(ends)
    out = np.zeros(len(features), dtype=np.uint32)
    order = np.argsort(sizes, kind="stable")
    bounds = [0, *(np.flatnonzero(np.diff(sizes[order])) + 1).tolist(), len(order)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        rows = order[a:b]
        if not len(rows):
            continue
        size = int(sizes[rows[0]])
        if size > LONGEST_ROW:
            out[rows] = [zlib.crc32(raw[ends[row]:ends[row + 1]]) for row in rows.tolist()]
            continue
        state = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in raw[np.arange(size)[:, None] + ends[rows]]:
            state = _CRC[(state ^ column) & np.uint32(0xFF)] ^ (state >> np.uint32(8))
        out[rows] = ~state
    return out


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: words per text, and the buckets of all their features with the text of each."""
    for _, data, offsets in slices(texts):
        data = lowered(data)
        begin, end = word_spans(data, offsets, WORD_CHARACTERS)
        owner = np.searchsorted(offsets, begin, side="right") - 1
        n_words = np.bincount(owner, minlength=len(offsets) - 1)
        ends = np.append(0, np.cumsum(end - begin)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(begin), [
            None, pa.py_buffer(ends), pa.py_buffer(data[WORD_CHARACTERS[data]])]).dictionary_encode()
        distinct, ids = words.dictionary, words.indices.to_numpy().astype(np.int64)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(ids[inside] * len(distinct) + ids[inside + 1], return_inverse=True)
        both = pc.binary_join_element_wise(distinct.take(pa.array(pairs // max(len(distinct), 1))),
                                           distinct.take(pa.array(pairs % max(len(distinct), 1))), b" ")
        yield (n_words, np.concatenate([checksums(distinct)[ids], checksums(both)[which]]) % BUCKETS,
               np.concatenate([owner, owner[inside]]))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket. A task sends one row per bucket at most."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for part in parts:
            for _, buckets, _ in _features(part.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in docs.select(F.col("text").cast("string")).mapInArrow(batches, "bucket bigint, n bigint").groupBy(
            "bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares in the target and the corpus."""
    size, target_size = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def target_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, n_words, n_features, weight) of every document; see importance_draw."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [(words, np.bincount(owner, minlength=len(words)),
                     np.bincount(owner, gains[buckets], minlength=len(words)).astype(np.int64))
                    for words, buckets, owner in _features(part.column(1))]
            n_words, n_features, total = (np.concatenate(column) if rows else np.zeros(0, np.int64)
                                          for column in (zip(*rows) if rows else ([], [], [])))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n_words), pa.array(n_features), pa.array(total // np.maximum(n_features, 1))],
                ["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(
        batches, "id bigint, n_words bigint, n_features bigint, weight bigint")


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                    seed: int = 7, id_col: str = "doc_id") -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) of every document; rank is null if it is not drawn.

    Of the documents with at least least_words words, percent in a hundred are
    drawn: those with the highest scores, ties going to the smaller id. The
    score is the weight plus noise made from the seed and the id, so reruns
    agree. docs has an id and text, target has text; other columns do not
    matter. Null and empty texts have no features and weight 0. Rows without
    an id are listed but never drawn; rows that repeat an id are drawn each on
    its own. Empty tables give no rows, an empty target even odds.
    """
    noise = f"cast(conv(substring(sha2(concat('{seed}:', id), 256), 1, 8), 16, 10) as bigint)"
    scored = staged(target_weights(docs, target, id_col).withColumn(
        "score", F.expr(f"weight + floor(-1000 * ln(-ln(({noise} + 0.5D) / 4294967296D)))")), "importance-scores")
    fit = (F.col("n_words") >= least_words) & F.col("id").isNotNull()
    drawn = scored.filter(fit).count() * percent // 100
    ranked = sorted_position(scored.withColumn("fit", F.coalesce(fit, F.lit(False))),
                             [F.desc("fit"), F.desc("score"), F.col("id")], "rank", "bigint")
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id") -> DataFrame:
    """The documents that importance_draw draws, with all their columns. Of rows that share an id, all stay if one is drawn."""
    drawn = importance_draw(docs, target, percent, id_col=id_col).filter("rank is not null").select(id_col)
    return docs.join(drawn, id_col, "left_semi").select(docs.columns)


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the data folder's documents that is most like its benchmark texts."""
    return importance_draw(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
