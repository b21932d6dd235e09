"""Exact top-k search by BM25 over an inverted index in blocks, with dynamic pruning.

Every task streams through blocks of documents and keeps, for each query, the
k best so far. A block knows the highest score that each of its words can add:

- a block whose words cannot lift a query above its k-th best is skipped;
- the search pivots on the rare words: their postings are added up first, and a
  query for which no document has enough of them is done with the block;
- the common words of all others are added at once, as a product of matrices, in
  single precision.

What may be among the k best is then scored exactly. Word and length
statistics are global, so the results of all tasks merge into exact ones.

Documents of the same language or topic stand together, as a task sorts them by
their most frequent word; so most blocks have nothing to offer to most queries.
Queries are sent to the tasks in groups of a fixed size and searched in rows of
similar ones. Which words count as common is decided for each of these rows and
each block, by what the postings would cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table
from auctionlake.llm.textbytes import slices, word_hashes

K1, B = 1.2, 0.75
BLOCK_ROWS, QUERY_ROWS = 2_048, 512
#: Query words that are sent to the tasks at once, about 12 bytes each.
GROUP_WORDS = 5_000_000
#: A word in more than this share of a block's documents gets a dense column.
DENSE_SHARE = 0.04
#: Such a word is looked up there if more than this share of all pairs of query and document have it in common.
DENSE_MEETINGS = 0.004
#: Rare words are added up for so many queries at once, so that temporaries stay in the cache.
CACHED_ROWS = 16
#: Scores are rounded to this many places, so that equal documents tie.
PLACES = 6
#: Share of a score by which its single-precision form may be off, with room to spare.
LOOSE = 1e-4


def term_counts(docs: DataFrame) -> DataFrame:
    """(id, length, terms, counts): the distinct word hashes of each text and how often they occur."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, data, offsets in slices(part.column(1)):
                hashes, bounds = word_hashes(data, offsets)
                found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
                ends = pa.array(np.cumsum([0, *(len(t) for t, _ in found)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(first, len(found)), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate([t for t, _ in found]).view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate([c for _, c in found]).astype(np.int32)))],
                    ["id", "length", "terms", "counts"])

    return docs.mapInArrow(batches, "id bigint, length bigint, terms array<bigint>, counts array<int>")


class Queries:
    """A group of queries as word numbers; the words they use and how rare those are."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, rarity: np.ndarray):
        self.ids = ids
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        self.terms, first, numbers = np.unique(terms, return_index=True, return_inverse=True)
        self.numbers, self.rarity = numbers.astype(np.int32), rarity[first]


class Block:
    """The inverted index of some documents, for the words that the queries use.

    A posting holds all that the word adds to the document's score.
    """

    def __init__(self, part: pa.RecordBatch, queries: Queries, mean: float):
        self.ids = part.column("id").to_numpy()
        sizes = np.diff(part.column("terms").offsets.to_numpy())
        terms, counts = part.column("terms").flatten().to_numpy(), part.column("counts").flatten().to_numpy()
        norm = np.repeat(K1 * (1 - B + B * part.column("length").to_numpy() / mean), sizes)
        docs = np.repeat(np.arange(len(self.ids)), sizes)
        found, which = np.unique(terms, return_inverse=True)
        at = np.minimum(np.searchsorted(queries.terms, found), max(len(queries.terms) - 1, 0))
        asked = queries.terms[at] == found
        #: Number of each query word in the block, -1 if the block lacks it.
        self.word = np.full(len(queries.terms), -1, dtype=np.int32)
        self.word[at[asked]] = np.arange(asked.sum())
        used = asked[which]
        words = (np.cumsum(asked) - 1)[which[used]]
        rarity = queries.rarity[at[which[used]]]
        weights = rarity * counts[used] * (K1 + 1) / (counts[used] + norm[used])
        docs = docs[used]
        self.doc_ends = np.searchsorted(docs, np.arange(len(self.ids) + 1))
        self.doc_words, self.doc_weights = words, weights

        order = np.argsort(words, kind="stable")
        self.docs, self.weights = docs[order].astype(np.int32), weights[order]
        self.starts = np.searchsorted(words[order], np.arange(asked.sum() + 1))
        n = np.diff(self.starts)
        self.highest = np.maximum.reduceat(self.weights, self.starts[:-1]) if len(n) else np.zeros(0)
        self.asked = np.zeros(len(n))
        common = np.flatnonzero(n > DENSE_SHARE * len(self.ids))
        self.column = np.full(len(n), -1)
        self.column[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), len(self.ids)), dtype=np.float32)
        dense = self.column[words] >= 0
        self.dense[self.column[words[dense]], docs[dense]] = weights[dense]
        #: The most that words with a column add to any document.
        self.most_common = self.dense.sum(axis=0, dtype=np.float64).max(initial=0)

    def rare_scores(self, rows: int, owner: np.ndarray, words: np.ndarray) -> np.ndarray:
        """(queries x documents): what some words add, by their postings; owner tells each word's query."""
        scores = np.empty((rows, len(self.ids)), dtype=np.float32)
        n = (self.starts[words + 1] - self.starts[words]).astype(np.int32)
        before = np.concatenate([[0], np.cumsum(n)])
        shift = self.starts[words] - before[:-1]
        ends = np.searchsorted(owner, np.arange(rows + 1))
        for first in range(0, rows, CACHED_ROWS):
            last = min(first + CACHED_ROWS, rows)
            some = slice(ends[first], ends[last])
            place = np.repeat(shift[some], n[some])
            place += np.arange(before[ends[first]], before[ends[last]])
            cells = np.repeat((owner[some] - first) * len(self.ids), n[some])
            cells += self.docs[place]
            added = np.bincount(cells, self.weights[place], minlength=(last - first) * len(self.ids))
            scores[first:last] = added.reshape(last - first, len(self.ids))
        return scores

    def exact(self, words: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The exact scores of some documents for a query of these words."""
        self.asked[words] = 1
        spans = [slice(a, b) for a, b in zip(self.doc_ends[docs].tolist(), self.doc_ends[docs + 1].tolist())]
        scores = np.round([self.doc_weights[s] @ self.asked[self.doc_words[s]] for s in spans], PLACES)
        self.asked[words] = 0
        return scores


class Best:
    """The k best documents of each query so far; ties go to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.zeros(queries)
        self.ids, self.scores = [np.zeros(0, np.int64)] * queries, [np.zeros(0)] * queries

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[query], ids), np.append(self.scores[query], scores)
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids[query], self.scores[query] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


def search_block(block: Block, queries: Queries, best: Best) -> None:
    """Brings the best documents of all queries up to date with those of a block."""
    for first in range(0, len(queries.ids), QUERY_ROWS):
        last = min(first + QUERY_ROWS, len(queries.ids))
        words = block.word[queries.numbers[queries.ends[first]:queries.ends[last]]]
        owner = np.repeat(np.arange(last - first), np.diff(queries.ends[first:last + 1]))
        owner, words = owner[words >= 0], words[words >= 0]
        least = best.least[first:last] - 10.0 ** -PLACES
        bound = np.bincount(owner, block.highest[words], minlength=last - first)
        live = np.flatnonzero((bound > 0) & (bound >= least))
        if not len(live):
            continue
        row_of = np.full(last - first, -1)
        row_of[live] = np.arange(len(live))
        kept = row_of[owner] >= 0
        owner, words, floor = row_of[owner[kept]], words[kept], least[live]

        meetings = np.bincount(words, minlength=len(block.column)) * np.diff(block.starts)
        common = ((block.column >= 0) & (meetings > DENSE_MEETINGS * len(live) * len(block.ids)))[words]
        scores = block.rare_scores(len(live), owner[~common], words[~common])
        common_bound = np.minimum(np.bincount(owner[common], block.highest[words[common]], minlength=len(live)), block.most_common)
        # Rows in which no document has enough of the rare words are done.
        rows = np.flatnonzero(scores.max(axis=1) + common_bound >= floor * (1 - LOOSE) - LOOSE)
        if not len(rows):
            continue
        used, column = np.unique(block.column[words[common]], return_inverse=True)
        wanted = np.zeros((len(live), len(used)), dtype=np.float32)
        wanted[owner[common], column] = 1
        if len(rows) < len(live):
            scores, wanted = scores[rows], wanted[rows]
        scores += wanted @ block.dense[used]

        floor = floor[rows]
        highest = scores.max(axis=1)
        promising = np.flatnonzero((highest > 0) & (highest >= floor - LOOSE * (1 + np.abs(floor))))
        word_ends = np.searchsorted(owner, np.arange(len(live) + 1))
        for row in promising.tolist():
            line, lowest = scores[row], floor[row]
            some = np.flatnonzero(line >= max(lowest - LOOSE * (1 + abs(lowest)), 1e-30))
            if len(some) > best.k:
                lowest = max(lowest, np.partition(line[some], -best.k)[-best.k])
                some = some[line[some] >= lowest - LOOSE * (1 + abs(lowest))]
            at = rows[row]
            exact = block.exact(words[word_ends[at]:word_ends[at + 1]], some)
            good = (exact > 0) & (exact >= best.least[first + live[at]])
            if good.any():
                best.add(first + int(live[at]), block.ids[some[good]], exact[good])


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", tasks: int = 12) -> DataFrame:
    """(query_id, rank, id, score): the k documents with the highest BM25 score for every query.

    docs and queries have the id and text columns; others do not matter. Words
    are compared with A-Z in lower case; a query's repeated words count once.
    Ties go to the smaller id. Documents that share no word with a query are
    never results, so null and empty texts neither find nor are found. Rows
    without an id are left out; rows that repeat an id are results of their
    own, and queries that repeat one are searched as one. Texts are indexed whole.

    tasks is how many tasks search at once; set it to the cluster's cores. Each
    returns k documents for every query, and holds one block at a time.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return term_counts(rows.filter(F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
        ).filter("length > 0")

    topic = F.expr("element_at(terms, cast(array_position(counts, array_max(counts)) as int))")
    indexed = staged(prepared(docs).withColumn("topic", topic).sortWithinPartitions("topic").drop("topic"), "search-documents")
    total, mean = indexed.agg(F.count(F.lit(1)), F.coalesce(F.avg("length"), F.lit(1.0))).first()
    asked = prepared(queries).select("id", F.explode("terms").alias("term"))
    frequency = indexed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log1p((F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = staged(asked.join(frequency, "term").groupBy("id").agg(
        F.collect_set(F.struct(rarity.alias("rarity"), "term")).alias("words")).withColumn("dice", F.xxhash64("id")), "search-queries")
    groups = (weighted.agg(F.sum(F.size("words"))).first()[0] or 0) // GROUP_WORDS + 1

    def searched(group: int) -> DataFrame:
        # Queries of the same language and size stand together: by their most widespread word, then by size.
        some = weighted.filter(F.pmod("dice", F.lit(groups)) == group).orderBy(F.array_min("words"), F.size("words"))
        rows = some.select("id", "words.term", "words.rarity").toArrow().combine_chunks()
        terms, rarities = (rows.column(name).combine_chunks() for name in ("term", "rarity"))
        sent = docs.sparkSession.sparkContext.broadcast(Queries(
            rows.column("id").to_numpy(), np.diff(terms.offsets.to_numpy()), terms.flatten().to_numpy(), rarities.flatten().to_numpy()))

        def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = sent.value
            best = Best(len(asked.ids), k)
            for part in parts:
                for first in range(0, part.num_rows, BLOCK_ROWS):
                    search_block(Block(part.slice(first, BLOCK_ROWS), asked, mean), asked, best)
            for first in range(0, len(asked.ids), BLOCK_ROWS):
                some = slice(first, first + BLOCK_ROWS)
                n = [len(ids) for ids in best.ids[some]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked.ids[some], n)), pa.array(np.concatenate(best.ids[some])),
                     pa.array(np.concatenate(best.scores[some]))], ["query_id", "id", "score"])

        return staged(indexed.coalesce(tasks).mapInArrow(batches, "query_id bigint, id bigint, score double"), "search-results")

    found = searched(0)
    for group in range(1, groups):
        found = found.unionAll(searched(group))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of the data folder for every twentieth document as a query."""
    docs = table(spark, data_dir, "documents")
    return top_documents(docs, docs.filter("doc_id % 20 = 0"))
