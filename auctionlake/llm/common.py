"""Reading tables and staging intermediate tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auctionlake.session import new_folder
from auctionlake.sources.html import ship_package


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet to a new folder all executors share, and read back.

    Later steps start from the files, so a lost executor costs a re-read, not
    the whole lineage.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until df has no column called so."""
    taken = {column.lower() for column in df.columns}
    out = []
    for name in names:
        while name in taken:
            name += "_"
        out.append(name)
    return out
