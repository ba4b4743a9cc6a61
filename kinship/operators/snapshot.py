"""Current snapshots of versioned extracts.

An extract table holds several versions of a row.  The current view keeps, per
key, the version with the newest load time (then the newest business time);
nulls rank lowest.  Rows with a null key form one group, as SQL's PARTITION BY
does.

Plan: ``row_number() = 1`` over a window partitioned by the key.  Spark plans
this as a partial ``WindowGroupLimit`` before the shuffle, so each map task
already drops all but its newest version per key, and a final top-1 after the
hash exchange on the key.  Keys are near-unique, so no partition is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                    drop: Sequence[str] = (), tie_break: Sequence[str] = ()) -> DataFrame:
    """Keep the newest row per ``keys`` by ``order_cols`` (descending, nulls last).

    ``tie_break`` columns sort ascending after the order columns; rows still
    tied are interchangeable.  ``drop`` columns are removed from the result.
    """
    order = [F.col(c).desc_nulls_last() for c in order_cols] + [F.col(c).asc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    out = df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1)
    return out.drop("_version_rank", *drop)


def current_extract(df: DataFrame, key: str = "id", load_ts: str = "extract_ts",
                    business_ts: str = "last_modified") -> DataFrame:
    """Current view of a versioned extract: newest ``load_ts`` then ``business_ts``,
    with ``load_ts`` dropped."""
    return latest_snapshot(df, [key], [load_ts, business_ts], drop=[load_ts])


def current_feed(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Current record per key of an append-only feed: the row with the newest ``ts``."""
    return latest_snapshot(df, [key], [ts])
