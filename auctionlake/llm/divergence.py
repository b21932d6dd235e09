"""How the sources of a language differ in their words.

Every source is compared with each other source of its language, and with the
language as a whole: which of its words are over-represented, and by how much.

The strongest words of a source are found through dominance. A word that is
more frequent in the source, rarer in the language and earlier in the alphabet
than another always ranks before it, whatever the exact measure. So each
partition keeps only words that fewer than k others dominate (a k-skyband), the
skybands are merged, and only what is left is ranked exactly.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table

#: Terms are runs of ASCII letters and non-ASCII characters.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: A task sends its counts on when it holds this many.
MOST_COUNTS = 200_000
#: Cells of a matrix of sources and terms that is compared at once.
MOST_CELLS = 1_000_000
#: Rows of (source, term) that one block of the comparison of sources gets on average.
BLOCK_ROWS = 200_000
#: Parts of a group in which the skybands of the partitions are merged.
MERGE_PARTS = 16
SCALE = 1_000_000_000


def source_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of every term in a source, and documents that have it.

    docs has text, lang and source; a null counts as ''. Texts are counted
    whole, with A-Z in lower case.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: dict = defaultdict(Counter)
        documents: dict = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in occurrences.items():
                rows = len(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * rows, pa.string()), pa.array([source] * rows, pa.string()),
                     pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                     pa.array(map(documents[lang, source].__getitem__, terms), pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            documents.clear()

        for part in parts:
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(),
                                          part.column("text").cast(pa.binary())):
                found = TERM.findall(text.as_py().lower())
                occurrences[lang, source].update(found)
                documents[lang, source].update(set(found))
            if sum(map(len, occurrences.values())) > MOST_COUNTS:
                yield from counted()
        yield from counted()

    return docs.select("text", "lang", "source").mapInArrow(
        batches, "lang string, source string, term string, n bigint, docs bigint").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _probability(count: Column | str, total: str) -> Column:
    """Smoothed share of a term in SCALE parts; exact for counts of any size."""
    wanted = (F.col(count) if isinstance(count, str) else count).cast("decimal(28,0)") + 1
    return F.call_function("div", (wanted * SCALE).cast("decimal(38,0)"),
                           F.col(total).cast("decimal(38,0)")) + 1


def skyband(high: np.ndarray, low: np.ndarray, k: int) -> np.ndarray:
    """Which points fewer than k others dominate.

    A point dominates those after it whose `high` is not above and whose `low`
    is not below its own. Dominated points need not be remembered: whatever
    one of them dominates is dominated by k kept points as well.
    """
    kept = np.zeros(len(high), dtype=bool)
    band_high, band_low = high[:0], low[:0]
    for first in range(0, len(high), 256):
        some = slice(first, first + 256)
        h, l = high[some], low[some]
        over = ((band_high >= h[:, None]) & (band_low <= l[:, None])).sum(axis=1)
        over += np.tril((h >= h[:, None]) & (l <= l[:, None]), -1).sum(axis=1)
        kept[some] = over < k
        band_high, band_low = np.append(band_high, h[kept[some]]), np.append(band_low, l[kept[some]])
    return kept


def _skybands(k: int):
    """Keeps, of the (lang, source, term, n, lang_n, ...) rows of a partition, each group's k-skyband."""
    def shrunk(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lang", "ascending"), ("source", "ascending"), ("term", "ascending")])
        groups = pa.compute.binary_join_element_wise(
            pa.compute.binary_length(rows["lang"]).cast(pa.string()), rows["lang"], rows["source"], " ")
        codes = groups.combine_chunks().dictionary_encode()
        codes = (codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes).indices.to_numpy()
        high, low = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
        kept = [skyband(high[a:b], low[a:b], k) for a, b in zip(bounds[:-1], bounds[1:])]
        return rows.filter(pa.array(np.concatenate(kept)))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new, limit = None, [], 100_000
        for part in parts:
            new.append(part)
            if sum(map(len, new)) >= limit:
                held = shrunk(pa.concat_tables([*([held] if held else []), pa.Table.from_batches(new)]))
                new, limit = [], max(100_000, len(held))
        if held or new:
            tables = [*([held] if held else []), *([pa.Table.from_batches(new)] if new else [])]
            yield from shrunk(pa.concat_tables(tables)).combine_chunks().to_batches()

    return batches


def strongest_terms(terms: DataFrame, k: int) -> DataFrame:
    """(lang, source, item, value, rank): the k terms by which each source stands out from its language.

    terms has lang, source, term, n and lang_n (occurrences in the source and
    in the language), p and q (their smoothed shares).
    """
    columns = "lang string, source string, term string, n bigint, lang_n bigint, p bigint, q bigint"
    over = terms.filter("n > 0 and p > q").select("lang", "source", "term", "n", "lang_n", "p", "q")
    local = over.mapInArrow(_skybands(k), columns)
    merged = local.repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(MERGE_PARTS))).mapInArrow(
        _skybands(k), columns)
    value = F.expr("(p - q) * (p - q) div q")
    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (merged.select("lang", "source", F.col("term").alias("item"), value.alias("value"))
            .withColumn("rank", best).filter(F.col("rank") <= k))


def source_distances(terms: DataFrame, groups: DataFrame, rows: int) -> DataFrame:
    """(lang, source, item, value): how far each source is from each other source of its language.

    terms has lang, source, term and p; groups has lang, source and rest, the
    share of a term that the source lacks. Blocks of terms are compared on
    their own, each as a matrix of all sources, and the sums are added up.
    """
    blocks = rows // BLOCK_ROWS + 1
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))

    def compared(part: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source").reset_index(drop=True)
        names, rest = sources["source"].to_numpy(), sources["rest"].to_numpy()
        term, distinct = pd.factorize(part["term"])
        source = pd.Index(names).get_indexer(part["source"])
        order = np.argsort(term, kind="stable")
        term, source, share = term[order], source[order], part["p"].to_numpy()[order]
        sums = np.zeros((len(names), len(names)), dtype=np.int64)
        width = max(1, MOST_CELLS // max(len(names), 1))
        for first in range(0, len(distinct), width):
            a, b = np.searchsorted(term, [first, first + width])
            matrix = np.repeat(rest[:, None], min(width, len(distinct) - first), axis=1)
            matrix[source[a:b], term[a:b] - first] = share[a:b]
            for at, row in enumerate(matrix):
                sums[at] += ((row - matrix) ** 2 // matrix).sum(axis=1)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pd.DataFrame({"lang": sources["lang"].iloc[0] if len(sources) else "", "source": names[one],
                             "item": names[other], "value": sums[one, other]})

    return (terms.select("lang", "source", "term", "p").withColumn("block", block).groupBy("lang", "block")
            .cogroup(everywhere.groupBy("lang", "block"))
            .applyInPandas(compared, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, k: int = 200, least_docs: int = 3) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of a language apart.

    part 'pair' lists, for each source, every other source of its language by
    distance; part 'term' lists up to k terms that the source uses more than
    its language does. Only terms in at least least_docs documents of a
    language count. The value is (p - q)^2 / q, rounded down, of the smoothed
    shares p and q of a term, for pairs summed over all terms. Ranks start at 1
    and go by falling value, then by the item's bytes.

    docs has text, lang and source; other columns do not matter. Nulls count
    as ''. Sources without a term appear in pairs only; a language with one
    source has no pairs; repeated rows count as often as they occur; an empty
    table gives no rows. Very long texts are counted whole.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = staged(source_terms(docs), "source-terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(
        F.col("docs") >= least_docs).drop("docs")
    terms = staged(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept-terms")
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_words"))
    groups = staged(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        sizes, "lang", "left").select(
        "lang", "source", F.coalesce("v", F.lit(0)).alias("v"),
        (F.coalesce("words", F.lit(0)) + F.col("v")).alias("size"), (F.col("lang_words") + F.col("v")).alias("lang_size")),
        "source-groups")
    shares = terms.join(groups.drop("v"), ["lang", "source"]).select(
        "lang", "source", "term", "n", "lang_n", _probability("n", "size").alias("p"),
        _probability("lang_n", "lang_size").alias("q"))

    rest = groups.filter("v > 0").select("lang", "source", _probability(F.lit(0), "size").alias("rest"))
    distances = source_distances(shares, rest, terms.count())
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter(
        "source <> item")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = others.join(distances, ["lang", "source", "item"], "left").withColumn(
        "value", F.coalesce("value", F.lit(0))).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionAll(
        strongest_terms(shares, k).withColumn("part", F.lit("term")).select(columns))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of the data folder's documents apart, language by language."""
    return source_divergence(table(spark, data_dir, "documents"))
