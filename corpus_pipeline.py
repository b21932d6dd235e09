"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before kept. Stages are written as
Parquet in between, so a failed run can go on from the last one that finished.

Odd rows: documents without text are judged by the quality model like any
other, and what it keeps of them has no words, so the mix never draws it. Rows
that repeat an id are dropped or kept together; rows without an id pass the
filters, but are drawn as one document. Texts are used whole. Further columns
pass through until the tokens are written. An empty table gives no tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table
from auctionlake.llm.decontamination import without_benchmark
from auctionlake.llm.mixing import mix_sources
from auctionlake.llm.near_duplicates import near_duplicates
from auctionlake.llm.quality import score_quality
from auctionlake.llm.tokens import token_summary


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality model rejects; rows without an id stay."""
    rejected = score_quality(docs, table(spark, data_dir, "labels")).filter("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that contain a benchmark item."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws documents so that every source gets its share of words; some appear twice."""
    return mix_sources(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token ids of the documents in the order of the mix, and lists where each begins.

    docs is the mix as read from its files. Spark reads large files first, so
    the order is taken from the files' numbers and the rows' places in them.
    """
    file = F.col("_metadata.file_path")
    number = F.regexp_extract(file, r"part-(\d+)[^/]*\z", 1).try_cast("bigint")
    return token_summary(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                         order=F.struct(number.alias("number"), file.alias("file"), F.col("_metadata.row_index").alias("row")))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark", unseen_documents),
    ("mix", mixed_documents),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes the documents of a data folder through all stages."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
