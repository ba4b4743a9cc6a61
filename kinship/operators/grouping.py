"""Matchers that put activities of one subject into groups.

A domain names its matcher and the matcher's settings in its definition.  A matcher
takes activities with ``subject`` and ``day`` and adds ``start``, the first day of the group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def near_dates(activities: DataFrame, gap_days: int) -> DataFrame:
    """Activities belong together when steps of at most ``gap_days`` connect them.

    Only distinct days are put in order, so a subject with very many activities has
    no more rows there than there are days."""
    ordered = Window.partitionBy("subject").orderBy("day")
    since = F.date_diff("day", F.lag("day").over(ordered))
    days = activities.select("subject", "day").distinct().withColumn("first", F.when(since.isNull() | (since > gap_days), F.col("day")))
    starts = days.select("subject", "day", F.last("first", ignorenulls=True).over(ordered).alias("start"))
    return activities.join(starts, ["subject", "day"])


def same_day(activities: DataFrame) -> DataFrame:
    """Every day is a group of its own."""
    return activities.withColumn("start", F.col("day"))


MATCHERS: dict[str, Callable[..., DataFrame]] = {"near_dates": near_dates, "same_day": same_day}


def group_activities(activities: DataFrame, matcher: dict) -> DataFrame:
    """``activities`` grouped by the matcher that a definition names, e.g.
    ``{"name": "near_dates", "gap_days": 30}``."""
    settings = dict(matcher)
    name = settings.pop("name")
    if name not in MATCHERS:
        raise ValueError(f"unknown matcher {name}; there are {sorted(MATCHERS)}")
    return MATCHERS[name](activities, **settings)
