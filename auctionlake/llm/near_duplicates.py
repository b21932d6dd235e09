"""Near-duplicate documents by MinHash.

A document is the set of its distinct word shingles. Documents with equal
sets become one class first. Every class gets many universal-hash minima;
classes that agree on a whole band of minima are candidates, one bit of each
minimum gives a quick estimate, a parity sketch bounds how far two sets
differ, and the links that pass are confirmed on the full sets. Groups are the connected components of the confirmed links.

Within a bucket of one band, members are first compared with the bucket's
smallest member only. What the resulting components leave apart is then
compared across components, so large groups of copies cost one comparison a
member and no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table
from auctionlake.llm.components import connected_components
from auctionlake.llm.textbytes import distinct_per_text, mixed, slices, word_hashes

#: Bands of minima and minima in a band. At a similarity of 0.8, five of a
#: million pairs share no band; at 0.3, three of a hundred share one.
BANDS, ROWS = 40, 6
#: Most differing bits among the BANDS * ROWS that a candidate may have. At a
#: similarity of 0.8 the mean is 24 and the standard deviation under 5.
MOST_DIFFERENT_BITS = 56

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: 64-bit numbers in a sketch: first one bit of each minimum, then PARITY_BITS
#: bits that each tell whether an odd number of shingles falls into their bin.
SIGNATURE_LONGS, PARITY_BITS = -(-BANDS * ROWS // 64), 1024


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, end to end, and their bounds.

    A text with fewer than `size` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.zeros(len(n) + 1, dtype=np.int64)
    np.cumsum(n, out=ends[1:])
    start = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], n)
    left = np.repeat(bounds[1:], n) - start
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(start), dtype=np.uint64)
    for i in range(size):
        total += np.where(left > i, padded[start + i] * _PLACES[i], np.uint64(i))
    return distinct_per_text(mixed(total), ends)


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each span of shingles, the minimum under each universal hash (multiply and add)."""
    keys = shingles >> np.uint64(32)
    out = np.empty((len(starts), BANDS * ROWS), dtype=np.uint64)
    hashed = np.empty_like(keys)
    for k in range(BANDS * ROWS):
        np.multiply(keys, _FACTORS[k], out=hashed)
        hashed += _TERMS[k]
        out[:, k] = np.minimum.reduceat(hashed, starts)
    return out >> np.uint64(24)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, n_shingles, digest1, digest2, bands, sketch) of every document.

    The digests are equal for equal sets. bands holds one key a band; sketch
    the bits that _alike compares. Both are null for an empty set.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column(0)
            for first, data, offsets in slices(part.column(1)):
                shingles, bounds = shingle_hashes(data, offsets, shingle_words)
                n = np.diff(bounds)
                some = n > 0
                sums = np.zeros((2, len(shingles) + 1), dtype=np.uint64)
                np.cumsum(shingles, out=sums[0, 1:])
                np.cumsum(mixed(shingles + np.uint64(1)), out=sums[1, 1:])
                digests = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]).view(np.int64)
                bands = np.zeros((len(n), BANDS), dtype=np.uint64)
                bits = np.zeros((len(n), SIGNATURE_LONGS * 64 + PARITY_BITS), dtype=np.uint8)
                bins = np.repeat(np.arange(len(n)) * PARITY_BITS, n) + (
                    shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64)
                odd = np.bincount(bins, minlength=len(n) * PARITY_BITS) & 1
                bits[:, SIGNATURE_LONGS * 64:] = odd.reshape(len(n), PARITY_BITS)
                if some.any():
                    least = _minima(shingles, bounds[:-1][some])
                    grouped = least.reshape(-1, BANDS, ROWS) * _PLACES[:ROWS]
                    bands[some] = mixed(grouped.sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
                    bits[some, :BANDS * ROWS] = (mixed(least) & np.uint64(1)).astype(np.uint8)
                sketch = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(n)), pa.array(n.astype(np.int64)),
                     pa.array(digests[0]), pa.array(digests[1]),
                     _lists(bands.view(np.int64), some), _lists(sketch, some)],
                    ["id", "n_shingles", "digest1", "digest2", "bands", "sketch"])

    return docs.mapInArrow(batches, "id bigint, n_shingles bigint, digest1 bigint, "
                                    "digest2 bigint, bands array<bigint>, sketch array<bigint>")


def _lists(rows: np.ndarray, some: np.ndarray) -> pa.Array:
    """A list column of the rows; those not marked in `some` are null."""
    ends = np.concatenate([[0], np.cumsum(some) * rows.shape[1]]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows[some].ravel()), mask=pa.array(~some))


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two classes (n_shingles, sketch) may be `percent` percent similar.

    Sets with too different sizes, or whose parity sketches differ in more bits
    than so similar sets can have shingles apart, are certainly not; too
    different minima are the only estimate.
    """
    def different(longs: range) -> Column:
        return sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
                    for i in longs), F.lit(0))

    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    parity = range(SIGNATURE_LONGS, SIGNATURE_LONGS + PARITY_BITS // 64)
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & (different(range(SIGNATURE_LONGS)) <= MOST_DIFFERENT_BITS)
            & (different(parity) * (100 + percent) <= (n + m) * (100 - percent)))


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least `percent` percent similar."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keep = np.zeros(part.num_rows, dtype=bool)
            for i in range(part.num_rows):
                left, right = (next(iter(slices(part.column(c).slice(i, 1)))) for c in (2, 3))
                x, _ = shingle_hashes(left[1], left[2], shingle_words)
                y, _ = shingle_hashes(right[1], right[2], shingle_words)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * shared >= percent * (len(both) - shared)
            yield part.select(["a", "b"]).filter(pa.array(keep))

    left = docs.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(batches, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) of every document.

    Documents are linked when 100 * shared shingles >= percent * all shingles
    of the two. component_id is the smallest id that links lead to, the
    document itself included; kept marks the document with that id. Null and
    empty texts have no shingles and are linked with nothing. Ids should be
    unique: rows that repeat an id count as one document for links and keep
    one row each; a row without an id is linked with nothing and kept.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    signed = staged(signatures(docs, shingle_words), "minhash-signatures")
    same = ["digest1", "digest2", "n_shingles"]
    classes = (signed.filter("n_shingles > 0 and id is not null").groupBy(*same)
               .agg(F.min("id").alias("class_id"), F.min_by("bands", "id").alias("bands"),
                    F.min_by("sketch", "id").alias("sketch")))
    classes = staged(classes, "minhash-classes")

    members = classes.select(F.explode("bands").alias("band"), F.col("class_id").alias("id"))
    shared = (members.groupBy("band").agg(F.min("id").alias("center"), F.max("id").alias("last"))
              .filter("center <> last").select("band", "center"))
    buckets = staged(members.join(shared, "band"), "minhash-buckets")

    def sketched(name: str) -> DataFrame:
        return classes.select(F.col("class_id").alias(name), F.struct("n_shingles", "sketch").alias(f"set_{name}"))

    stars = (buckets.filter("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b"))
             .distinct().join(sketched("a"), "a").join(sketched("b"), "b")
             .filter(_alike("set_a", "set_b", percent)).select("a", "b"))
    links = staged(_confirmed(stars, docs, shingle_words, percent), "minhash-links")
    groups = connected_components(links)

    placed = (buckets.join(groups, "id", "left")
              .select("band", "id", "center", F.coalesce("component", "id").alias("component")))
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                         F.count(F.lit(1)).alias("components"))
               .filter("components > 1").select("band", "main"))
    open_buckets = staged(placed.join(largest, "band").join(
        sketched("id").withColumnRenamed("set_id", "set"), "id"), "minhash-open-buckets")
    x, y = open_buckets.filter("component <> main").alias("x"), open_buckets.alias("y")
    across = (x.join(y, (F.col("x.band") == F.col("y.band"))
                     & (F.col("x.component") != F.col("y.component"))
                     & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
                     & (F.col("x.id") != F.col("x.center")) & (F.col("y.id") != F.col("y.center"))
                     & _alike("x.set", "y.set", percent))
              .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    more = staged(_confirmed(across, docs, shingle_words, percent), "minhash-links")
    if not more.isEmpty():
        groups = connected_components(more.unionAll(groups.select(F.col("component").alias("a"), F.col("id").alias("b"))))

    ids = classes.join(groups, classes.class_id == groups.id, "left").select(
        *same, F.coalesce("component", "class_id").alias("found"))
    return (signed.select("id", *same).join(ids, same, "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("found", "id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, over four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)
