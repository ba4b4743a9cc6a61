"""Removing golden records past their retention date, with all their data.

The purge follows the keys from the master to its links, from links to the
source records that no other link holds, and from those to their activity.
Each step hands on distinct keys, and tables are split by semi- and anti-joins,
which adaptive execution can split where one key holds many rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAND_IN_DAYS = 365


def expired(run_date: str) -> Column:
    """Whether a master's retention date is before ``run_date`` and no legal hold keeps it.

    The date is the later of both retention dates, else a year after the
    latest discharge; a master without any date never expires."""
    retained_to = F.coalesce(F.greatest("child_retention_date", "adult_retention_date"),
                             F.date_add("latest_discharge_date", STAND_IN_DAYS))
    held = F.coalesce("legal_hold", F.lit(False))
    return F.coalesce(retained_to < F.lit(run_date).cast("date"), F.lit(False)) & ~held


def free_uids(links: DataFrame, gone: DataFrame) -> DataFrame:
    """Source records (source_id, uid) whose links all point to masters in ``gone`` (ids)."""
    going = links.join(gone, links["patient_id"] == gone["id"], "left_semi").select("source_id", "uid").distinct()
    staying = links.join(gone, links["patient_id"] == gone["id"], "left_anti").select("source_id", "uid")
    return going.join(staying, ["source_id", "uid"], "left_anti")


class Purge:
    """Splits tables into kept and purged rows and writes both with ``save(df, name)``."""

    def __init__(self, save: Callable[[DataFrame, str], DataFrame]):
        self.save = save
        self.ledgers: list[DataFrame] = []

    def remove(self, name: str, table: DataFrame, column: str, keys: DataFrame, own_key: str) -> DataFrame:
        """Write ``table`` without the rows whose ``column`` is among ``keys``
        (one column, text or number) and return the distinct ``own_key`` values removed."""
        keys = keys.toDF("_purge_key")
        value = table[column]
        match = (value.cast("string") if dict(keys.dtypes)["_purge_key"] == "string" else value) == keys["_purge_key"]
        self.save(table.join(keys, match, "left_anti"), name)
        removed = self.save(table.join(keys, match, "left_semi").groupBy(F.col(own_key).cast("long").alias("id"))
                            .agg(F.count(F.lit(1)).alias("purged_rows")), f"purged/{name}")
        self.ledgers.append(removed.select(F.lit(name).alias("table_name"), "id", "purged_rows"))
        return removed.select("id")

    def ledger(self) -> DataFrame:
        """Rows removed per table and key."""
        out = self.ledgers[0]
        for ledger in self.ledgers[1:]:
            out = out.unionByName(ledger)
        return out
