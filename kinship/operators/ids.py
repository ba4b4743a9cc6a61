"""Stable surrogate ids without a single-task global sort.

``assign_ids`` numbers new rows ``base + 1, base + 2, ...`` in the order of
``order_by``, exactly as a global ``row_number()`` would, but distributed:

1. range-partition on the order columns and sort within partitions (equal
   keys land in one partition, partitions are ordered);
2. checkpoint, so the partitioning is fixed from here on (range boundaries
   come from sampling and could differ on recomputation);
3. count rows per partition (one row per partition) and turn the counts into
   starting offsets with a window over that tiny table;
4. add the offset to the position within the partition.

The offsets table has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def max_id(df: DataFrame, col: str = "id") -> Column:
    """The largest ``col`` of ``df`` (0 when empty) as a scalar subquery column."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], base: int | Column = 0,
               id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows from ``base + 1`` in ``order_by`` order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    ranged = ranged.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS)) \
                   .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (base_col + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("bigint"))
    return out.drop("_mid", "_part", "_pos", "_offset")


def number_by_int_key(df: DataFrame, key: str, base: int | Column = 0, id_col: str = "id",
                      buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``base + 1, ...`` in ascending order of a
    unique integral ``key``, with no sampling and no materialisation.

    Rows fall into ``buckets`` equal-width ranges of the key (computed from its
    minimum and maximum, as scalar subqueries), so bucket order is key order.
    A grouped count per bucket (one row per bucket) gives each bucket's
    starting offset; a window partitioned by bucket numbers rows within it.
    Everything stays lazy, so the numbering can fold into a later write.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo + 1).cast("double")
    bucket = F.least(F.floor((F.col(key) - lo).cast("double") * F.lit(n) / width), F.lit(n - 1)).cast("int")
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = tagged.withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    base_col = base if isinstance(base, Column) else F.lit(base)
    out = numbered.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col, (base_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
    return out.drop("_bucket", "_pos", "_offset")
