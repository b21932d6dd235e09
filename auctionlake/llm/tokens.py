"""Token ids of a corpus in a compact binary form.

Ids are replaced by their rank in the corpus, most frequent first, so that
common tokens take one byte. Each document has two byte strings: `data` holds
every rank in 1 to 4 little-endian bytes, and `control` holds the lengths, two
bits a token, four tokens a byte. Keeping the lengths apart lets a reader find
all ranks of a document with table lookups instead of byte-by-byte parsing.

A token corpus is a folder with three Parquet tables: `tokens` (one row per
document, in order), `codebook` (rank, token id, count) and `offsets` (tokens
before each part).
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table
from auctionlake.session import new_folder

#: A worker forgets the words it has seen when it knows this many (about 200 bytes each).
MOST_KNOWN_WORDS = 600_000
#: Texts that are encoded at a time.
BATCH_ROWS = 2_000
#: A space next to other white space or at the end of a text, where words cannot be encoded one by one.
UNEVEN_SPACE = r"[\s\p{Z}\x0B\x1C-\x1F\x{85}] | [\s\p{Z}\x0B\x1C-\x1F\x{85}]| $"
#: A letter of most Latin alphabets before an ASCII character other than a letter or a space: a token always ends between them.
LETTER_END = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{17F}])([\x00-\x1F!-@\[-`{-\x7F])"
#: Marks what follows a word without a space. Texts that have this character are encoded whole.
GLUED = "\x01"

#: For each control byte, the bytes that its four ranks take.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins a word with the space after it, so a text's
    ids are those of its words, each with the space before it. Nor does it join
    letters with the punctuation after them, which counts as a word of its own.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uneven = "|".join([UNEVEN_SPACE, GLUED, *added])
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def _learn(self, words: list[str]) -> None:
        """Encodes new words, many at a time; a word begins where a token begins with a space."""
        glued = [w for w in words if w[0] == GLUED]
        self.known.update(zip(glued, (ids.tobytes() for ids in self._ids([w[1:] for w in glued]))))
        words = [w for w in words if w[0] != GLUED]
        groups = [words[i:i + 200] for i in range(0, len(words), 200)]
        for group, ids in zip(groups, self._ids(["".join(" " + w for w in group) for group in groups])):
            starts = (4 * np.flatnonzero(self.after_space[ids])).tolist()
            raw = ids.tobytes()
            self.known.update(zip(group, map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)]))))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text; null counts as empty."""
        if len(self.known) > MOST_KNOWN_WORDS:  # only here: from now on, all words of these texts must stay known
            self.known.clear()
        texts = texts.cast(pa.large_string()).fill_null("")
        uneven = np.flatnonzero(pc.match_substring_regex(texts, self.uneven).to_numpy(zero_copy_only=False))
        words = pc.split_pattern(pc.replace_substring_regex(texts, LETTER_END, rf"\1 {GLUED}\2"), " ")
        ends = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        distinct, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        first = places[ends[:-1] - ends[0]]
        inner = np.ones(len(places), dtype=bool)
        inner[ends[:-1] - ends[0]] = False
        used = np.zeros(len(distinct), dtype=bool)
        used[places[inner]] = True
        wanted = [u and w != "" and not w[0].isspace() for w, u in zip(distinct, used.tolist())]
        self._learn([w for w, x in zip(distinct, wanted) if x and w not in self.known])
        pieces = [self.known[w] if x else b"" for w, x in zip(distinct, wanted)]
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // 4
        pool, pool_start = np.frombuffer(b"".join(pieces), dtype=np.uint32), np.cumsum(sizes) - sizes
        opening = self._ids([distinct[i] for i in first.tolist()])
        whole = dict(zip(uneven.tolist(), self._ids(texts.take(pa.array(uneven)).to_pylist())))
        out = []
        for i, (a, b) in enumerate(zip((ends[:-1] - ends[0]).tolist(), (ends[1:] - ends[0]).tolist())):
            if i in whole:
                out.append(whole[i])
                continue
            at = places[a + 1:b]
            n = sizes[at]
            before = np.cumsum(n) - n
            take = np.repeat(pool_start[at] - before, n) + np.arange(int(n.sum()))
            out.append(np.concatenate([opening[i], pool[take]]))
        return out


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which all its tasks share."""
    return WordEncoder(tokenizer_file)


def all_ids(column: pa.Array) -> np.ndarray:
    """The ids of all rows of a binary column, end to end."""
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    if not len(column) or ends[0] == ends[-1]:
        return np.zeros(0, dtype=np.uint32)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]].view(np.uint32)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) of a document's ranks."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[:len(ranks)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), data[np.arange(4) <= extra[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n ranks of a document."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    padded = np.frombuffer(data + b"\0\0\0", dtype=np.uint8).astype(np.uint32)
    ranks = padded[starts]
    for k in range(1, int(lengths.max(initial=1))):
        ranks |= np.where(lengths > k, padded[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return ranks


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, order: Column | None = None,
                 end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the token ids of all documents, each followed by end_id, to a new folder.

    Documents follow each other by `order`, which defaults to their ids (nulls
    first; equal ids by text). Null and empty texts have the end id alone. An
    empty table gives an empty corpus. The tokenizer file must be readable
    under the same path on every executor.
    """
    spark = docs.sparkSession
    ordered = docs.select((F.col(id_col) if order is None else order).alias("key"),
                          F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text").select("doc_id", "text")

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        part_number, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], dtype=np.uint32)
        for part in parts:
            ids = [np.concatenate([x, end]) for i in range(0, part.num_rows, BATCH_ROWS)
                   for x in encoder.encode(part.column(1).slice(i, BATCH_ROWS))]
            sizes = np.array([len(x) for x in ids], dtype=np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part_number)), part.column(0), pa.array(starts), pa.array(sizes),
                 pa.array([x.tobytes() for x in ids], pa.binary())],
                ["part", "doc_id", "part_start", "n_tokens", "ids"])

    plain = staged(ordered.mapInArrow(
        encoded, "part bigint, doc_id bigint, part_start bigint, n_tokens bigint, ids binary"), "token-ids")

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for part in parts:
            counts = np.bincount(all_ids(part.column(0)))
            if len(counts) > len(total):
                total = np.pad(total, (0, len(counts) - len(total)))
            total[:len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = (plain.select("ids").mapInArrow(counted, "id bigint, n bigint")
              .groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").collect())
    codebook = [(rank, row[0], row[1]) for rank, row in enumerate(counts)]
    spark.createDataFrame(codebook, "rank bigint, id bigint, n bigint").coalesce(1).write.parquet(f"{folder}/codebook")
    rank_of = np.zeros(max((row[0] for row in counts), default=0) + 1, dtype=np.uint32)
    rank_of[[row[0] for row in counts]] = np.arange(len(counts), dtype=np.uint32)

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            both = [pack(rank_of[np.frombuffer(x.as_py(), dtype=np.uint32)]) for x in part.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:4], pa.array([x[0] for x in both], pa.binary()),
                 pa.array([x[1] for x in both], pa.binary())],
                [*part.schema.names[:4], "control", "data"])

    plain.mapInArrow(packed, "part bigint, doc_id bigint, part_start bigint, n_tokens bigint, "
                             "control binary, data binary").write.option("compression", "zstd").parquet(f"{folder}/tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (plain.groupBy("part").agg(F.sum("n_tokens").alias("n"))
     .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
     .write.parquet(f"{folder}/offsets"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document of a token corpus.

    ids holds the token ids as little-endian unsigned 32-bit integers; start is
    the number of ids of all documents before.
    """
    codebook = spark.read.parquet(f"{folder}/codebook").orderBy("rank").collect()
    id_of = np.array([row["id"] for row in codebook], dtype="<u4")

    def decoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = zip(*(part.column(c).to_pylist() for c in ("control", "data", "n_tokens")))
            ids = pa.array([id_of[unpack(*row)].tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:4], ids], [*part.schema.names[:4], "ids"])

    rows = spark.read.parquet(f"{folder}/tokens").mapInArrow(
        decoded, "part bigint, doc_id bigint, part_start bigint, n_tokens bigint, ids binary")
    return rows.join(F.broadcast(spark.read.parquet(f"{folder}/offsets")), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def token_summary(docs: DataFrame, tokenizer_file: str, order: Column | None = None) -> DataFrame:
    """Writes a token corpus to a new folder and describes each document as read back."""
    folder = new_folder(docs.sparkSession, "token-corpus")
    write_tokens(docs, folder, tokenizer_file, order)
    return read_tokens(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token corpus of all documents of the data folder, in order of their ids."""
    return token_summary(table(spark, data_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
