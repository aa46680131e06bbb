"""Positions within ordered groups without gathering a group into one task.

A window over ``partitionBy(file)`` would send a whole file, possibly a third
of all rows, to a single task.  Instead rows are cut into buckets of
consecutive order values; bucket sizes come from a partial aggregate (one
small row per bucket), and row numbers are only computed inside a bucket,
whose size is bounded by the bucket width times the number of copies of a
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanvox.sinks.workspace import Workspace

#: Consecutive order values per bucket.
BUCKET_WIDTH = 1 << 16


def _bucket(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def _bucket_sizes(keyed: DataFrame, group: str, n: int, capped: Column | None) -> DataFrame:
    """Rows per group and bucket (``_size``), and how many of them are among the first ``n`` (``_room``)."""
    sizes = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    if n <= 0:
        return sizes.withColumn("_room", F.col("_size"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(n) - F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    room = F.greatest(F.lit(0), F.least(F.col("_size"), left))
    return sizes.withColumn("_room", room if capped is None else F.when(capped, room).otherwise(F.col("_size")))


def first_n_per_group(
    df: DataFrame, group: str, order: str, n: int, width: int = BUCKET_WIDTH, capped: Column | None = None
) -> DataFrame:
    """Keep the rows ranked 1 to ``n`` in each group by ``order``.

    ``order`` is a non-negative integer.  Repeated rows take one place each;
    equal rows are interchangeable.  ``capped`` is a predicate on the group
    column choosing which groups are capped (all by default); it is
    evaluated once per group and bucket, not per row.  ``n`` of 0 or less
    keeps everything.

    One pass counts rows per bucket.  The other drops the buckets that lie
    past the first ``n`` rows and ranks only the rows of the bucket in which
    the ``n``-th lies.  Rows meet buckets, never whole groups, so a group that
    holds much of the data is shared among tasks.
    """
    if n <= 0:
        return df
    keyed = df.withColumn("_bucket", _bucket(order, width))
    cut = _bucket_sizes(keyed, group, n, capped).filter(F.col("_room") < F.col("_size"))
    whole = keyed.join(cut, [group, "_bucket"], "left_anti")
    rank = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order))
    edge = keyed.join(cut.filter(F.col("_room") > 0), [group, "_bucket"]).withColumn("_rank", rank)
    return whole.select(*df.columns).unionByName(edge.filter(F.col("_rank") <= F.col("_room")).select(*df.columns))


def _rows_before(space: Workspace, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_outer``, the sum of ``_total`` over all rows that sort before each row by ``keys``.

    Rows are cut into ranges; only one sum per range reaches the driver.
    """
    ranged = space.keep(totals.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()))
    starts, upto = [], 0
    for r in ranged.groupBy("_range").agg(F.sum("_total").alias("rows")).orderBy("_range").collect():
        starts.append((r["_range"], upto))
        upto += r["rows"]
    earlier = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.sparkSession.createDataFrame(starts, "_range int, _start long")
    outer = F.col("_start") + F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    return ranged.join(F.broadcast(offsets), "_range").withColumn("_outer", outer).drop("_range", "_start", "_total")


def global_position(
    df: DataFrame, group: str, order: str, group_keys: dict[str, Column] | None = None, width: int = BUCKET_WIDTH,
    n: int = 0, capped: Column | None = None,
) -> DataFrame:
    """Add ``seq``, the 0-based position of each row in a total order.

    Rows are ordered by ``group_keys`` (expressions of the group column,
    evaluated once per group), then the group, then ``order``; the key
    columns are added to the output.  Equal rows take consecutive positions
    in either order.  With ``n``, only the rows that ``first_n_per_group``
    keeps are numbered.

    Bucket sizes (one small row per group and bucket) are counted once and
    give both the cap and the offsets.  Row numbers are computed per bucket
    only, in the shuffle in which the rows meet their offsets.
    """
    group_keys = group_keys or {}
    space = Workspace(df, "positions")
    keyed = df.withColumn("_bucket", _bucket(order, width))
    sizes = space.keep(_bucket_sizes(keyed, group, n, capped).filter(F.col("_room") > 0).drop("_size"))
    totals = sizes.groupBy(group).agg(F.sum("_room").alias("_total")).withColumns(group_keys)
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("_room").over(earlier), F.lit(0))
    offsets = sizes.withColumn("_inner", inner).join(_rows_before(space, totals, [*group_keys, group]), group)
    rank = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order))
    placed = keyed.join(offsets, [group, "_bucket"]).withColumn("_rank", rank).filter(F.col("_rank") <= F.col("_room"))
    seq = (F.col("_outer") + F.col("_inner") + F.col("_rank") - 1).cast("bigint")
    return placed.withColumn("seq", seq).drop("_bucket", "_room", "_inner", "_outer", "_rank")
