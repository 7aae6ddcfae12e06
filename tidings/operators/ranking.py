"""Exact ranks and top-k without funnelling a group through one task.

``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one
task; with a hot key (one language, one topic) that task holds a third of
the data.  :func:`row_positions` instead range-partitions on
``(key, order)`` so a hot key spreads over many tasks, numbers rows inside
each task, and adds the counts of the earlier tasks -- a small table of one
row per (task, key).  The numbered rows are checkpointed to the shared
checkpoint folder, which also cuts their lineage.  :func:`top_k` uses the window form because Spark plans
``row_number() <= k`` as a partial per-task limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import ensure_checkpoint_dir


def row_positions(df: DataFrame, keys: list[str], order: list[Column],
                  name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``keys`` by ``order``.

    ``order`` must be a total order within a key (end it with a unique column).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    ranged = (df.repartitionByRange(n, *key_cols, *order)
              .sortWithinPartitions(*key_cols, *order)
              .withColumn("_pid", F.spark_partition_id()))
    # Position inside the task: rows of one key are contiguous and sorted.
    local_w = Window.partitionBy("_pid", *keys).orderBy(*order)
    # Range bounds come from a sample whose rows depend on shuffle fetch order,
    # so the numbered rows are materialized once and both uses below read them.
    ensure_checkpoint_dir(spark)
    local = ranged.withColumn("_local", F.row_number().over(local_w)).checkpoint(eager=True)
    counts = local.groupBy("_pid", *keys).agg(F.count("*").alias("_n"))
    before = (counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy(*keys).orderBy("_pid")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_n"))
    return (local.join(before, ["_pid", *keys])
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_before"))


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int,
          name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every key by ``order``, numbered 1..k."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def competition_rank(df: DataFrame, keys: list[str], value: str,
                     name: str = "rank") -> DataFrame:
    """``1 + rows with a strictly greater value`` within ``keys`` (ties share the lowest rank).

    Computed from the histogram of values, which is far smaller than the rows.
    """
    hist = df.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    w = (Window.partitionBy(*keys).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")
                           ).drop("_n")
    return df.join(hist, [*keys, value])


def head_rows(df: DataFrame, n: int = 5, order_col: str = "id") -> DataFrame:
    """The first ``n`` rows by ``order_col`` (a preview; Spark plans it as a top-n)."""
    return df.orderBy(order_col).limit(n)


def union_examples(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
