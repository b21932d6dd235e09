"""Writing table versions: every write goes to a new folder; a marker commits a group."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auctionlake.sources.tables import hadoop_path, read_with_schema

COMMIT_MARKER = "_COMMITTED"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write df as Parquet to a folder that must not exist yet."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"refusing to overwrite {path}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def commit_group(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
                 partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write several tables under one new folder, then mark the folder committed.

    Readers use a group only when its marker exists, so tables written together
    (details and ledger) become visible together or not at all.
    """
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{folder}/{name}"
        write_table(df, paths[name], (partition_by or {}).get(name))
    fs, marker = hadoop_path(spark, f"{folder}/{COMMIT_MARKER}")
    fs.create(marker, False).close()
    return paths


def is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/{COMMIT_MARKER}")


def committed_groups(spark: SparkSession, root: str) -> list[str]:
    """The committed folders below root in the order of their numbers."""
    fs, pattern = hadoop_path(spark, f"{root}/*/{COMMIT_MARKER}")
    return sorted(str(marker.getPath().getParent()) for marker in fs.globStatus(pattern) or [])


def latest_group(spark: SparkSession, root: str) -> str | None:
    """The folder below root that was committed last."""
    return max(committed_groups(spark, root), default=None)


def next_group(spark: SparkSession, root: str, label: str = "") -> str:
    """A new folder below root, numbered after the last committed one; label becomes part of its name."""
    last = latest_group(spark, root)
    number = int(last.rsplit("/", 1)[-1].split("-")[0]) + 1 if last else 0
    return f"{root}/{number:010d}-{label}{uuid.uuid4().hex[:8]}"


def read_committed(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    if not is_committed(spark, folder):
        raise FileNotFoundError(f"{folder} has no committed tables")
    return read_with_schema(spark, f"{folder}/{name}", schema)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialize df once as Parquet at a new path and continue from the files.

    Used where one decoded batch feeds several outputs, so the JSON is parsed
    once, and lineage restarts at durable files if an executor is lost.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
