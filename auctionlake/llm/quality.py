"""Document quality: a generalised additive model with pairwise interactions.

Each text is reduced to a few numbers (character classes, word lengths,
repetition). Training visits the numbers in turn, again and again; each visit
fits a shallow tree to what is still unexplained and adds it to that number's
lookup table. Pairs of numbers get tables of their own afterwards. A score is
the sum of the table entries a document falls into, so it can be read off and
explained number by number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table
from auctionlake.llm.textbytes import distinct_per_text, slices, word_hashes

#: Character classes by byte; every other byte (of non-ASCII characters) is class 0.
CLASSES = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": "abcdefghijklmnopqrstuvwxyz",
           "digit": "0123456789", "blank": " \t\r", "newline": "\n", "stop": ".,;:'\"-?()",
           "bang": "!", "pipe": "|", "symbol": "#$%&*+/<=>@[\\]^_`{}~"}
_CLASS_OF = np.zeros(256, dtype=np.int64)
for _number, _characters in enumerate(CLASSES.values(), start=1):
    _CLASS_OF[list(_characters.encode())] = _number

FEATURES = [f"{name}_share" for name in CLASSES] + [
    "other_share", "log_words", "word_length", "words_per_line", "distinct_words",
    "distinct_pairs", "top_word_share"]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; a null or empty text gives zeros."""
    out = np.zeros((len(texts), len(FEATURES)), dtype=np.float32)
    width = len(CLASSES) + 1
    for first, data, offsets in slices(texts):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        owner = np.repeat(np.arange(n) * width, sizes)
        counts = np.bincount(owner + _CLASS_OF[data], minlength=n * width).reshape(n, width)
        hashes, bounds = word_hashes(data, offsets)
        words = np.diff(bounds)
        distinct, ends = distinct_per_text(hashes, bounds)
        pairs = hashes[:-1] * np.uint64(3) + hashes[1:] if len(hashes) else hashes
        pair_ends = np.minimum(bounds, len(pairs))
        _, pair_bounds = distinct_per_text(pairs, pair_ends)
        rows = out[first:first + n]
        size, many = np.maximum(sizes, 1), np.maximum(words, 1)
        rows[:, :width - 1] = counts[:, 1:] / size[:, None]
        rows[:, width - 1] = counts[:, 0] / size
        rows[:, width] = np.log1p(words)
        rows[:, width + 1] = (sizes - counts[:, 4] - counts[:, 5]) / many
        rows[:, width + 2] = np.log1p(words / (counts[:, 5] + 1))
        rows[:, width + 3] = np.diff(ends) / many
        rows[:, width + 4] = np.diff(pair_bounds) / many
        rows[:, width + 5] = _top_share(hashes, bounds)
    return out


def _top_share(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of the fullest of 64 hash bins among each text's words: high when one word recurs."""
    words = np.diff(bounds)
    bins = np.repeat(np.arange(len(words)) * 64, words) + (hashes >> np.uint64(58)).astype(np.int64)
    most = np.bincount(bins, minlength=64 * len(words)).reshape(-1, 64).max(axis=1, initial=0)
    return most / np.maximum(words, 1)


def with_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, features array<float>) of every document, in one pass over the texts."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = text_features(part.column(1))
            flat = pa.array(values.ravel(), pa.float32())
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, flat)], ["id", "features"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(
        batches, "id bigint, features array<float>")


@dataclass
class AdditiveModel:
    """Lookup tables of single features and of feature pairs; their sum is the log-odds."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.intercept)
        for j, (cuts, values) in enumerate(zip(self.cuts, self.tables)):
            total += values[np.searchsorted(cuts, rows[:, j], side="right")]
        for a, b, values in self.pairs:
            total += values[np.searchsorted(self.coarse[a], rows[:, a], side="right"),
                            np.searchsorted(self.coarse[b], rows[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)).astype(values.dtype)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 1.0) -> np.ndarray:
    """Leaf values, per bin, of the best tree of at most `depth` levels over ordered bins."""
    g, h = gradient.sum(), weight.sum()
    leaf = np.full(len(gradient), g / (h + ridge))
    if depth == 0 or len(gradient) < 2:
        return leaf
    left_g, left_h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = left_g ** 2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge)
    at = int(gain.argmax()) + 1
    if gain[at - 1] <= g * g / (h + ridge) + 1e-9:
        return leaf
    return np.concatenate([_tree(gradient[:at], weight[:at], depth - 1, ridge),
                           _tree(gradient[at:], weight[at:], depth - 1, ridge)])


def fit(rows: np.ndarray, labels: np.ndarray, bins: int = 48, rounds: int = 150,
        rate: float = 0.15, n_pairs: int = 6, pair_bins: int = 8) -> AdditiveModel:
    """Learns the tables by cyclic boosting; with one label only, every score is near that label."""
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(prior / (1 - prior))), [], [], [], [])
    if len(labels) == 0:
        rows = np.zeros((1, len(FEATURES)), dtype=np.float32)
        labels = np.full(1, prior)
    total = np.full(len(rows), model.intercept)
    places = []
    for j in range(rows.shape[1]):
        model.cuts.append(_cuts(rows[:, j], bins))
        model.coarse.append(_cuts(rows[:, j], pair_bins))
        model.tables.append(np.zeros(len(model.cuts[j]) + 1))
        places.append(np.searchsorted(model.cuts[j], rows[:, j], side="right"))

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(place, labels - chance, size),
                np.bincount(place, chance * (1 - chance), size))

    for _ in range(rounds):
        for j, place in enumerate(places):
            step = rate * _tree(*sums(place, len(model.tables[j])), depth=2)
            model.tables[j] += step
            total += step[place]

    grids = []
    for a, b in combinations(range(rows.shape[1]), 2):
        width = len(model.coarse[b]) + 1
        cell = (np.searchsorted(model.coarse[a], rows[:, a], side="right") * width
                + np.searchsorted(model.coarse[b], rows[:, b], side="right"))
        g, h = sums(cell, (len(model.coarse[a]) + 1) * width)
        grids.append((float((g ** 2 / (h + 1)).sum()), a, b, cell, width))
    grids.sort(key=lambda grid: -grid[0])
    chosen = [(a, b, cell, np.zeros((len(model.coarse[a]) + 1, width)))
              for _, a, b, cell, width in grids[:n_pairs]]
    for _ in range(rounds // 3):
        for _, _, cell, values in chosen:
            g, h = (x.reshape(values.shape) for x in sums(cell, values.size))
            across = _tree(g.sum(axis=1), h.sum(axis=1), depth=1)
            split = np.flatnonzero(np.diff(across))
            parts = np.split(np.arange(len(values)), split + 1)
            step = rate * np.concatenate([
                np.tile(_tree(g[part].sum(axis=0), h[part].sum(axis=0), depth=1), (len(part), 1))
                for part in parts])
            values += step
            total += step.ravel()[cell]
    model.pairs = [(a, b, values) for a, b, _, values in chosen]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000,
                  threshold: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, held_out, score, predicted) for every document.

    labels has the id column and `quality` (0 or 1; other values and nulls are
    not used). A fifth of all ids, by crc32(id) modulo 5, is held out: their
    labels are never learned from. At most max_training_rows labelled
    documents, chosen by a hash of the id, are brought to the driver as
    feature rows; every document is scored. Null and empty texts get the score
    that their (zero) features give. An empty table gives no rows.
    """
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    features = staged(with_features(docs, id_col, text_col), "quality-features")
    marks = labels.select(F.col(id_col).cast("bigint").alias("id"),
                          F.col("quality").cast("int").alias("quality")).filter(
        "id is not null and quality in (0, 1)")
    sample = (features.join(marks, "id").filter(~held_out)
              .orderBy(F.xxhash64("id"), "id", "quality").limit(max_training_rows)
              .select("features", "quality").collect())
    model = fit(np.array([row[0] for row in sample], dtype=np.float32).reshape(-1, len(FEATURES)),
                np.array([row[1] for row in sample], dtype=float))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = part.column(1).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(model.score(rows.reshape(-1, len(FEATURES))))],
                ["id", "score"])

    scored = features.mapInArrow(batches, "id bigint, score double")
    return scored.select(F.col("id").alias(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of the data folder, learned from its labels."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
