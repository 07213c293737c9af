"""Positional numbering without funnelling data through one task.

A global ``row_number()`` moves every row to a single partition, and a window
partitioned by a hot key gives one task a third of the data. These helpers
keep each task's share bounded:

* ``number_by_seq`` buckets rows by the high bits of a unique sequence
  number, so a bucket never holds more than ``2**shift`` rows, and adds the
  cumulative size of earlier buckets (a table with one row per bucket).
* ``prefix_max_before`` uses the same buckets for a running maximum.
* ``rank_within_groups`` range-partitions by (group, order), so a hot group
  is split over several tasks, and adds per-(partition, group) offsets.
* ``top_k_per_group`` filters ``row_number() <= k``, which Spark plans as a
  partial group limit before the shuffle, so a hot group sends at most k rows
  per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

# Rows per sequence bucket: 2**20. A bucket is sorted within one task.
DEFAULT_SHIFT = 20


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_by_seq(df: DataFrame, seq_col: str, tie_cols: Sequence[str] = (), out_col: str = "n",
                  shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Number the rows 1..N by ascending ``seq_col`` (then ``tie_cols``), with no gaps.

    ``seq_col`` should be unique, so each bucket holds at most ``2**shift``
    rows, and dense like line positions, so there are about
    ``max(seq) / 2**shift`` buckets. The bucket-size table has one row per
    non-empty bucket and is the only input of the small ordered window that
    yields the offsets.
    """
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(seq_col), shift))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(seq_col), *_cols(tie_cols))
    numbered = bucketed.withColumn("_local", F.row_number().over(within))
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_offset", "_local")
    )


def prefix_max_before(df: DataFrame, seq_col: str, value_col: str, out_col: str,
                      shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Add the largest non-null ``value_col`` among rows with a smaller ``seq_col``.

    Combines the running maximum inside each sequence bucket with the maximum
    of all earlier buckets (one row per bucket).
    """
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(seq_col), shift))
    bucket_max = bucketed.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select("_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_bucket").orderBy(seq_col).rowsBetween(Window.unboundedPreceding, -1)
    running = bucketed.withColumn("_run", F.max(value_col).over(inside))
    return (
        running.join(carried, "_bucket")
        .withColumn(out_col, F.greatest("_carry", "_run"))
        .drop("_bucket", "_carry", "_run")
    )


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       out_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position inside each group by ``order``, with no shared ranks.

    ``order`` must make the position unique. The data is range-partitioned by
    (group, order) and checkpointed, so the sampled boundaries stay fixed; a
    hot group spans several tasks, each numbering its slice, and the slice
    offsets come from a per-(partition, group) size table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(group_cols)
    spread = df.repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id())
    spread = cut_lineage(spread)
    local_w = Window.partitionBy("_part", *keys).orderBy(*order)
    local = spread.withColumn("_local", F.row_number().over(local_w))
    sizes = spread.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, ["_part", *group_cols])
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    out_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(out_col, F.row_number().over(w)).where(F.col(out_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, out_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based position.

    Planned as a take-ordered (a bounded heap per task); the numbering
    window then sees only those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out_col, F.row_number().over(Window.orderBy(*order)))
