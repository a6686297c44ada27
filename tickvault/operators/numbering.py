"""Numbering rows, and finding each row's predecessor, within groups without putting a
whole group into one task.

``Window.partitionBy(group).orderBy(...)`` with ``row_number`` sends every row of
a group to one task, so one series holding a third of the table becomes one
task. ``number_rows`` instead:

1. range-partitions and sorts by (group, order); the sampled range bounds split
   a hot group over several partitions;
2. writes that sorted table to the checkpoint folder, which fixes each row's
   partition and in-partition index and cuts lineage;
3. numbers rows within (group, partition) with a window whose hash exchange is
   on (group, partition), so a hot group is spread over its partitions;
4. adds, for the first group of each partition, the rows that group already had
   in the partitions before it. That carry table has one row per partition, a
   proven size bound, so it is broadcast.

``number_by_period`` is for wide rows whose order begins with a time: it counts per group and period
from the narrow columns, so each row is shuffled once and none is written on the way.

``with_previous`` uses the layout of ``number_rows`` to give every row its predecessor's values:
within a partition from a window keyed by (group, partition), and for a
partition's first row from the last row of the partition before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import materialise

_PID = "_np_pid"
_IDX = "_np_idx"
_GROUP = "_np_group"


def _sort_key(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ranged(df: DataFrame, by: list[str], order: list[Column | str], partitions: int | None) -> DataFrame:
    """The rows range-partitioned and sorted by (by, order), with partition id, in-partition
    index and group struct, written to the checkpoint folder."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.struct(*[F.col(c) for c in by]) if by else F.lit(0)
    sort_cols = [F.col(c).asc_nulls_first() for c in by] + [_sort_key(c) for c in order]
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = materialise(
        source.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .withColumn(_GROUP, group),
        "ranges",
    )
    source.unpersist()
    return ranged


def number_rows(
    df: DataFrame,
    by: list[str],
    order: list[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``, numbering rows from 1 within each group of ``by`` in ``order``.

    Nulls in ``by`` form their own group. Rows that tie on every ``order`` key get
    distinct numbers in an unspecified order, so callers end ``order`` with a
    unique column.
    """
    ranged = _ranged(df, by, order, partitions)

    # Per (partition, group): row count and first index; then per partition its first and last group.
    per_group = ranged.groupBy(_PID, _GROUP).agg(F.count(F.lit(1)).alias("cnt"), F.min(_IDX).alias("start"))
    per_part = per_group.groupBy(_PID).agg(
        F.min_by(_GROUP, "start").alias("first_group"),
        F.max_by(_GROUP, "start").alias("last_group"),
        F.max_by("cnt", "start").alias("last_cnt"),
    )
    # Rows are sorted by group, so the earlier rows of a partition's first group are exactly
    # the trailing rows of the earlier partitions that end with that group. Each partition
    # contributes its trailing count under its last group and asks under its first group;
    # a running sum per group (asks sorted before the same partition's contribution) gives the carry.
    events = per_part.select(
        F.col(_PID), F.col("first_group").alias("g"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("cnt")
    ).unionByName(
        per_part.select(F.col(_PID), F.col("last_group").alias("g"), F.lit(1).alias("kind"), F.col("last_cnt").alias("cnt"))
    )
    running = F.sum("cnt").over(
        Window.partitionBy("g").orderBy(_PID, "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry = (
        events.withColumn("carry", running)
        .filter(F.col("kind") == 0)
        .select(_PID, F.col("g").alias("first_group"), "carry")
    )

    local = ranged.withColumn(
        name, F.row_number().over(Window.partitionBy(_GROUP, _PID).orderBy(_IDX)).cast("long")
    )
    numbered = local.join(F.broadcast(carry), on=_PID, how="left").withColumn(
        name,
        F.col(name)
        + F.when(F.col(_GROUP).eqNullSafe(F.col("first_group")), F.coalesce(F.col("carry"), F.lit(0))).otherwise(0),
    )
    return numbered.drop(_PID, _IDX, _GROUP, "first_group", "carry")


def number_by_period(
    df: DataFrame, by: list[str], period: Column, order: list[Column], unique: str, name: str = "position"
) -> DataFrame:
    """``df`` without copies (rows equal in ``unique``), numbered from 1 within each group of ``by`` in ``order``.

    ``period`` must never fall along ``order``, which ends with ``unique``. A first pass over the narrow columns
    counts the rows of each group and period; a group's rows before a period are the offset of its numbers. So a
    task holds one period of a group, never all of it."""
    keys = [*by, "_period"]
    rows = df.withColumn("_period", period)
    counts = rows.groupBy(*keys).agg(F.count_distinct(unique).alias("_rows"))
    earlier = Window.partitionBy(*by).orderBy(F.col("_period").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(c).alias(f"_of_{c}") for c in keys], F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order)
    placed = rows.withColumn(name, F.dense_rank().over(within)).withColumn("_before", F.lag(unique).over(within))
    placed = placed.filter(~F.col("_before").eqNullSafe(F.col(unique)))  # copies lie side by side
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys])
    numbered = placed.join(offsets, same).withColumn(name, (F.col(name) + F.col("_offset")).cast("long"))
    return numbered.select(*df.columns, name)


def with_previous(
    df: DataFrame,
    by: list[str],
    order: list[Column | str],
    columns: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``has_prev`` and ``prev_<c>`` for each of ``columns``: the values of the row just
    before each row in its group, in ``order``.

    As in ``number_rows``, a hot group is spread over several range
    partitions, the in-partition predecessor comes from a window keyed by
    (group, partition), and the first row of a partition takes the last row of the
    partition before it from a broadcast table with one row per partition.
    """
    ranged = _ranged(df, by, order, partitions)
    w = Window.partitionBy(_GROUP, _PID).orderBy(_IDX)
    local = ranged.withColumn("_rn", F.row_number().over(w))
    for c in columns:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = ranged.groupBy(_PID).agg(F.max_by(F.struct(_GROUP, *columns), _IDX).alias("_last"))
    before = last.select(_PID, F.lag("_last").over(Window.orderBy(_PID)).alias("_before"))
    joined = local.join(F.broadcast(before), on=_PID, how="left")
    carried = (F.col("_rn") == 1) & F.coalesce(F.col(f"_before.{_GROUP}").eqNullSafe(F.col(_GROUP)), F.lit(False))
    out = joined.withColumn("has_prev", (F.col("_rn") > 1) | carried)
    for c in columns:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_rn") > 1, F.col(f"_lag_{c}")).when(carried, F.col(f"_before.{c}"))
        )
    return out.drop(_PID, _IDX, _GROUP, "_rn", "_before", *[f"_lag_{c}" for c in columns])


def median_per_group(df: DataFrame, by: list[str], value: str, unique: str) -> DataFrame:
    """The exact median of ``value`` in each group of ``by``: its middle value, or the mean of the two middle ones.

    The values are numbered over several partitions (see ``number_rows``; ``unique`` breaks ties), so no task
    gathers those of a whole group. ``value`` must not be null."""
    numbered = number_rows(df.select(*by, value, unique), by, [value, unique], name="_place")
    sizes = numbered.groupBy(*by).agg(F.max("_place").alias("_size")).toDF(*[f"_of_{c}" for c in by], "_size")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by])
    middle = numbered.join(sizes, same).filter("_place BETWEEN _size / 2 AND _size / 2 + 1")
    return middle.groupBy(*by).agg(F.avg(value).alias(value))
