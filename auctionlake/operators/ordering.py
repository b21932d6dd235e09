"""Global 1-based positions without a single-partition window over the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sorted(name: str, descending: bool) -> Column:
    return F.col(name).desc() if descending else F.col(name).asc()


def global_position(df: DataFrame, levels: list[tuple[str, bool]],
                    within: list[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based position by the order levels..., then `within`.

    levels are (column, descending) pairs from coarse to fine. Each level's
    group sizes are summed into offsets by a window partitioned by the parent
    level, so only the coarsest level (a handful of rows) is ordered globally;
    rows are numbered only inside their finest group.
    """
    keys = [c for c, _ in levels]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = []
    for i, (col_name, desc) in enumerate(levels):
        parent, here = keys[:i], keys[:i + 1]
        sizes = counts.groupBy(*here).agg(F.sum("_n").alias("_size"))
        w = (Window.partitionBy(*parent) if parent else Window.partitionBy()).orderBy(
            _sorted(col_name, desc)).rowsBetween(Window.unboundedPreceding, -1)
        off = sizes.select(*here, F.coalesce(F.sum("_size").over(w), F.lit(0)).alias(f"_off{i}"))
        offsets.append((here, off))
    out = df
    for here, off in offsets:
        renamed = off.select(*[F.col(k).alias(f"_k_{k}") for k in here],
                             *[c for c in off.columns if c.startswith("_off")])
        cond = None
        for k in here:
            c = out[k].eqNullSafe(renamed[f"_k_{k}"])
            cond = c if cond is None else cond & c
        out = out.join(renamed, cond, "inner").drop(*[f"_k_{k}" for k in here])
    inner = Window.partitionBy(*keys).orderBy(*within)
    total = sum((F.col(f"_off{i}") for i in range(len(levels))), F.lit(0))
    out = out.withColumn(name, (total + F.row_number().over(inner)).cast("int"))
    return out.drop(*[f"_off{i}" for i in range(len(levels))])


def sorted_position(df: DataFrame, order: list[Column], name: str = "position", dtype: str = "int") -> DataFrame:
    """Adds a 1-based position by a total order, for keys with no coarse level to group on.

    The rows are range-partitioned by a global sort (sampled boundaries, so no
    partition holds more than its share) and checkpointed, so partition
    contents stay fixed. One count per partition comes back to the driver; a
    row's position is its partition's offset plus its index inside the partition.
    """
    from auctionlake.session import reliable

    numbered = reliable(df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                        .withColumn("_mid", F.monotonically_increasing_id()))
    counts = dict(numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    if not offsets:
        return numbered.drop("_pid", "_mid").withColumn(name, F.lit(None).cast(dtype))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"),
                          F.col("_pid") + 1)
    local = F.col("_mid") - F.col("_pid").cast("bigint") * F.lit(1 << 33)
    return numbered.withColumn(name, (offset + local + 1).cast(dtype)).drop("_pid", "_mid")
