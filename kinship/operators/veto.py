"""Matching with a veto on conflicting identifiers.

Rules that do not use the national identifier may refuse a master whose
identifier differs from the record's.  No pairs of records and masters are
made: masters are counted per key, and per key and identifier, and each record
looks up both.  Those without a conflict are what is left of the difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.operators.matching import MatchRule

IDENTIFIER = "nhs_number"


def _looked_up(records: DataFrame, master: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Adds ``<name>_refused``, the masters with equal keys and a conflicting
    identifier, and ``<name>_best``, the lowest id of the others."""
    usable = master.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    none = F.col(IDENTIFIER).isNull()
    by_key = usable.groupBy(*keys).agg(F.count(IDENTIFIER).alias("identified"), F.min("id").alias("lowest"),
                                       F.min(F.when(none, F.col("id"))).alias("lowest_without"))
    by_both = usable.where(~none).groupBy(*keys, IDENTIFIER).agg(F.count(F.lit(1)).alias("equal"),
                                                                  F.min("id").alias("lowest_equal"))
    best = F.when(none, F.col("lowest")).otherwise(F.least("lowest_without", "lowest_equal"))
    refused = F.when(none, 0).otherwise(F.col("identified") - F.coalesce("equal", F.lit(0)))
    return (records.join(by_key, list(keys), "left").join(by_both, [*keys, IDENTIFIER], "left")
            .select(*records.columns, F.coalesce(refused, F.lit(0)).alias(f"{name}_refused"), best.alias(f"{name}_best")))


def matches_with_veto(records: DataFrame, master: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """(source_id, uid, rule, patient_id, refused): for each record the first
    rule that leaves a master, that rule's lowest master, and how many distinct
    masters the veto refuses by any rule.

    Expects one rule on the identifier and at most two others; masters that both
    of those find are counted once.
    """
    others = [r for r in rules if IDENTIFIER not in r.keys]
    if len(others) > 2:
        raise ValueError("the refused masters of more than two rules are not told apart")
    out = records
    for rule in rules:
        if rule in others:
            out = _looked_up(out, master, rule.keys, rule.name)
        else:
            lowest = master.where(rule.has_keys()).groupBy(*rule.keys).agg(F.min("id").alias(f"{rule.name}_best"))
            out = out.join(lowest, list(rule.keys), "left")
    refused: Column = sum((F.col(f"{r.name}_refused") for r in others), F.lit(0))
    if len(others) == 2:
        out = _looked_up(out, master, sorted({k for r in others for k in r.keys}), "both")
        refused = refused - F.col("both_refused")
    found = [F.col(f"{r.name}_best") for r in rules]
    rule_number = F.coalesce(*(F.when(best.isNotNull(), F.lit(i)) for i, best in enumerate(found, 1)))
    return out.select("source_id", "uid", rule_number.cast("int").alias("rule"), F.coalesce(*found).alias("patient_id"),
                      refused.cast("bigint").alias("refused"))
