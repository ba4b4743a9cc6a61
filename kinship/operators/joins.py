"""Join keys, and left joins whose right side may hold a hot key.

AQE splits a skewed partition of a sort-merge join only on sides it may
duplicate: for a LEFT OUTER join that is the left side.  When the right side
is the skewed one (a walk-in placeholder patient holding a tenth of all
appointments), the hot key would land in one task.  ``skew_safe_left_join``
computes the same rows as

    left INNER JOIN right                    -- AQE may split either side
    UNION ALL
    left rows with no right match, padded with NULLs

where "no match" is an anti-join against the right side's distinct keys
(partially aggregated map-side, so a hot key costs one row per map task).
The union is positional, so column qualifiers of the inner join survive and
qualified expressions keep resolving against the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def comparable_keys(left: Column, left_type: T.DataType, right: Column, right_type: T.DataType) -> tuple[Column, Column]:
    """Join keys as compared: raw when both sides share an integral or string
    type, otherwise both as text."""
    same_integral = isinstance(left_type, _INTEGRAL) and isinstance(right_type, _INTEGRAL)
    same_string = isinstance(left_type, T.StringType) and isinstance(right_type, T.StringType)
    if same_integral or same_string:
        return left, right
    return left.cast("string"), right.cast("string")


def skew_safe_left_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with the right side's
    hot keys split by AQE; NULL keys never match."""
    inner = left.join(right, left_key == right_key, "inner")
    keys = right.select(right_key.alias("_right_key")).where(F.col("_right_key").isNotNull()).distinct()
    unmatched = left.join(keys, left_key == F.col("_right_key"), "left_anti")
    pad = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return inner.union(unmatched.select("*", *pad))
