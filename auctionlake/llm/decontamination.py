"""Finds benchmark items inside documents, by SimHash over windows of an item's length.

A window of a document is compared with an item of the same number of words.
Both are reduced to 64-bit SimHash fingerprints of their five-word shingles,
each weighted by how often it occurs. An index over eight blocks of the items'
fingerprints returns every item within the Hamming radius, and the weighted
similarity of the full shingle lists decides.

Only windows that can reach the similarity are fingerprinted: at 0.8, a window
shares at least eight ninths of its shingles with the item, in whatever order.
So at least that many of its positions hold a shingle of some item that long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table

SHINGLE_WORDS = 5
#: At a similarity of 0.8 fingerprints differ in 9.7 bits on average, with a
#: standard deviation of 2.9; 23 bits leave fewer than one pair in 100,000 out.
RADIUS = 23
BLOCK_BITS = 8
BLOCKS = 64 // BLOCK_BITS
#: Item shingles up to this number are sent to every executor (24 bytes each);
#: more are joined by a shuffle.
MOST_BROADCAST_SHINGLES = 1_000_000

#: Words are runs of letters and digits; every non-ASCII character counts as a letter.
WORDS = r"filter(split(lower(text), '[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+'), w -> w <> '')"
SHINGLES = (f"if(size(words) < {SHINGLE_WORDS}, array(), "
            f"transform(sequence(0, size(words) - {SHINGLE_WORDS}), i -> xxhash64("
            + ", ".join(f"words[i + {k}]" for k in range(SHINGLE_WORDS)) + ")))")
FINGERPRINT = ("aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft("
               "if(2 * size(filter(shingles, s -> getbit(s, b) = 1)) > size(shingles), 1L, 0L), b))")
#: A shingle's second, third ... occurrence counts as an element of its own.
WEIGHTED = "transform(sorted, (s, i) -> xxhash64(s, i + 1 - array_position(sorted, s)))"


def _span(first: str, last: str) -> str:
    return f"if({first} <= {last}, sequence({first}, {last}), cast(array() as array<int>))"


_AFTER_LAST_HIT = "coalesce(get(hits, i - 1), -1) + 1"
#: First positions of all windows of `n` shingles that can match, in a text of `size` shingles.
#: `hits` are the positions that hold a shingle of an item, in order. Each window is listed with
#: its first hit p. A window that the text's end cuts to w shingles needs 4/9 of w + n hits.
WINDOWS = ("flatten(transform(hits, (p, i) -> concat("
           + _span(f"greatest({_AFTER_LAST_HIT}, coalesce(get(hits, i + n - int(n div 9) - 1), size + n) - n + 1)",
                   "least(p, size - n)") + ", "
           + _span(f"greatest({_AFTER_LAST_HIT}, size - n + 1, size + n - int(9 * (size(hits) - i) div 4))", "p")
           + ")))")


def _shingled(texts: DataFrame) -> DataFrame:
    """Adds the words of `text` and its shingle hashes, none if it is shorter than a shingle.

    Callers explode `shingles` with the outer form: for the plain form Spark
    adds a filter that would cut the text into words once for every shingle.
    """
    return texts.withColumn("words", F.expr(WORDS)).drop("text").withColumn("shingles", F.expr(SHINGLES))


def _fingerprinted(rows: DataFrame) -> DataFrame:
    """Adds the fingerprint of `shingles` and puts their weighted form in its place."""
    return (rows.withColumn("fingerprint", F.expr(FINGERPRINT))
            .withColumn("sorted", F.array_sort("shingles"))
            .withColumn("shingles", F.expr(WEIGHTED)).drop("sorted"))


def _near_values() -> str:
    """SQL array of all block values' changes of at most RADIUS // BLOCKS bits."""
    changes = [x for x in range(1 << BLOCK_BITS) if x.bit_count() <= RADIUS // BLOCKS]
    return f"array({', '.join(map(str, changes))})"


def _block(number: str) -> str:
    return f"cast(shiftrightunsigned(fingerprint, {BLOCK_BITS} * {number}) & {(1 << BLOCK_BITS) - 1} as int)"


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) of every item found in a document.

    One row per document and item, for its most similar window (the first of
    equals). docs has doc_id and text, items has item_id and text. Texts are
    compared in lower case without punctuation. Items of fewer than five words
    are too short to tell from everyday wording and are not searched; null and
    empty texts match nothing; rows without an id are not searched. similarity
    must be at least 0.8, which the search is built for.
    """
    if similarity < 0.8:
        raise ValueError("windows are only searched for similarities of 0.8 or more")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    items = staged(_fingerprinted(_shingled(
        items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
        .filter("item_id is not null").distinct()).withColumn("raw", F.col("shingles")))
        .withColumn("n_words", F.size("words")).drop("words"), "benchmark-items")

    places = items.select("n_words", F.explode("raw").alias("shingle")).distinct()
    if places.count() <= MOST_BROADCAST_SHINGLES:
        places = F.broadcast(places)
    hits = (_shingled(docs).select("doc_id", F.size("shingles").alias("size"),
                                   F.posexplode_outer("shingles").alias("position", "shingle"))
            .join(places, "shingle").groupBy("doc_id", "size", "n_words")
            .agg(F.array_sort(F.collect_set("position")).alias("hits"))
            .withColumn("n", F.col("n_words") - SHINGLE_WORDS + 1))
    windows = staged(
        hits.select("doc_id", "n_words", F.explode(F.expr(WINDOWS)).alias("first_word"))
        .groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("windows")),
        "benchmark-windows")

    found = _shingled(docs.join(windows, "doc_id")).select(
        "doc_id", "shingles", F.explode("windows").alias("window"))
    prints = staged(_fingerprinted(found.select(
        "doc_id", "window.*", F.expr(f"slice(shingles, window.first_word + 1, "
                                     f"window.n_words - {SHINGLE_WORDS - 1})").alias("shingles"))
        .filter(F.size("shingles") > 0)), "benchmark-fingerprints")

    probes = prints.select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
                           ).withColumn("value", F.expr(_block("block")))
    index = items.select("item_id", "n_words", F.col("fingerprint").alias("item_print"),
                         F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"), "fingerprint").select(
        "item_id", "n_words", "item_print", "block",
        F.explode(F.expr(f"transform({_near_values()}, x -> x ^ {_block('block')})")).alias("value"))
    near = (probes.select("doc_id", "first_word", "n_words", "fingerprint", "block", "value")
            .join(index, ["n_words", "block", "value"])
            .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "first_word", "n_words", "item_id").distinct())

    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    alike = shared / (F.size("shingles") + F.size("item_shingles") - shared)
    return (near.join(prints.drop("fingerprint"), ["doc_id", "first_word", "n_words"])
            .join(items.select("item_id", "n_words", F.col("shingles").alias("item_shingles")), ["item_id", "n_words"])
            .withColumn("similarity", alike).filter(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("first_word", "n_words", "similarity"),
                          F.struct("similarity", -F.col("first_word"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def without_benchmark(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    return docs.join(benchmark_matches(docs, items, similarity).select("doc_id").distinct(),
                     "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document of the data folder."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
