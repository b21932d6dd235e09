"""Session construction and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_ROOT_CONF = "auctionlake.store.root"


def build_session(master: str | None = None, app_name: str = "auctionlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the operators assume: UTC wall time, AQE on, stream state on disk."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a local master with no folder configured, a fresh temporary folder is
    set, as tests need; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local_dir = tempfile.mkdtemp(prefix="auctionlake-")
    sc.setCheckpointDir(local_dir)
    return local_dir


def store_root(spark: SparkSession) -> str:
    """Where jobs write their next tables: auctionlake.store.root, else below spark.checkpoint.dir.

    The configured folder is the same in every application, so a restarted
    stream finds its progress; the checkpoint folder in use is a new one each time.
    """
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/auctionlake-store"
    return checkpoint_root(spark) + "/auctionlake-store"


def new_folder(spark: SparkSession, table: str) -> str:
    """A folder path that no earlier run has used, for writing the next version of a table."""
    return f"{store_root(spark)}/{table}/{uuid.uuid4().hex}"


def reliable(df):
    """Compute df once into the shared checkpoint folder and continue from the files.

    For small projections that several branches of one plan read: the costly
    work below runs once, and a lost executor re-reads files, not lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
