"""Reading landed and stored Parquet tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auctionlake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of data_dir with its declared schema and columns."""
    schema = schemas.TABLE_SCHEMAS[name]
    return read_with_schema(spark, table_path(data_dir, name), schema)


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds path, and the path in it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_partitioned(fs, path) -> bool:
    """Whether a folder is split into folders named column=value, which then give that column."""
    return any(s.isDirectory() and "=" in s.getPath().getName() for s in fs.listStatus(path))


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet at path with a fixed schema.

    Columns the files lack read as NULL (older exports without coordinates);
    a missing path reads as an empty table with the same columns. Files in
    sub-folders count too, as landing folders are often split per day or run;
    folders named column=value give that column, and filters on it skip files.
    """
    fs, folder = hadoop_path(spark, path)
    if not fs.exists(folder):
        return spark.createDataFrame([], schema)
    whole = not is_partitioned(fs, folder)
    df = spark.read.schema(schema).option("recursiveFileLookup", str(whole).lower()).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
