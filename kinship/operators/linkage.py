"""Linking records of two sources that share no identifier, by learned weights.

Each pair of records is described by a comparison pattern: per field whether the
values are equal, close, different or missing.  True pairs and chance pairs show
these levels with different probabilities, which expectation-maximisation learns
from the counts of the patterns alone, without any labelled pair.  There are at
most four levels per field, so the counts are a small table at any data size.

Pairs come from blocking keys, combinations of fields that true pairs seldom all
miss.  A key value that very many records share says too little; its records are
split by coarse forms of their other fields, so that work stays near the number of
records.  Values that are far more common than the others of their field, such
as a shared placeholder address, count as missing.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinship.session import cut_lineage

FIELDS = ("first_name", "last_name", "dob", "post_code", "email_address")
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
#: Fields that records must share to be compared.
BLOCKS = (("email_address",), ("last_name", "dob"), ("first_name", "dob"), ("dob", "post_code"),
          ("last_name", "post_code"), ("first_name", "post_code"))
#: A value is a placeholder when so many times as common as the field's values are on average.
_PLACEHOLDER = 20
#: Records of one source that a key value may have before they are split further.
_CROWD = 100


def plain_text(text: str | Column) -> Column:
    """Text without case, blanks, punctuation and accents; null if nothing is left."""
    @F.pandas_udf(T.StringType())
    def plain(values: pd.Series) -> pd.Series:
        def of(value: str | None) -> str | None:
            return value and ("".join(c for c in unicodedata.normalize("NFKD", value).casefold() if c.isalnum()) or None)

        return values.map({v: of(v) for v in values.unique()}).astype(object)

    return plain(text)


def comparable(records: DataFrame, id_col: str) -> DataFrame:
    """(id, fields): one row per record with ``FIELDS`` as plain text."""
    plain = {"dob": F.date_format("dob", "yyyyMMdd"), "email_address": F.lower(F.trim("email_address"))}
    return records.select(F.col(id_col).alias("id"), *[plain.get(f, plain_text(f)).alias(f) for f in FIELDS])


def without_placeholders(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with values null that are far more common than others of their field."""
    stacked = reduce(DataFrame.unionByName, [side.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS])).alias("v")).select("v.*") for side in (left, right)])
    counts = cut_lineage(stacked.where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")), "values")
    usual = counts.groupBy("field").agg(F.avg("n").alias("usual"))
    common = cut_lineage(counts.join(usual, "field").where(F.col("n") > _PLACEHOLDER * (F.col("usual") + 1)), "placeholders")
    out = []
    for side in (left, right):
        for f in FIELDS:
            named = common.where(F.col("field") == f).select(F.col("value").alias(f), F.lit(True).alias("_common"))
            side = side.join(named, f, "left").withColumn(f, F.when(F.col("_common").isNull(), F.col(f))).drop("_common")
        out.append(cut_lineage(side.select("id", *FIELDS), "comparable"))
    return out[0], out[1]


def _outward(post_code: str | Column) -> Column:
    """The district part of a post code."""
    return F.regexp_replace(post_code, "...$", "")


def _keys(side: DataFrame) -> DataFrame:
    """(key, id, fields, coarse): a record under each blocking key whose fields it has."""
    has = lambda fields: reduce(Column.__and__, [F.col(f).isNotNull() for f in fields])
    keys = F.array_compact(F.array(*[F.when(has(fields), F.concat_ws("|", F.lit(i), *fields)) for i, fields in enumerate(BLOCKS)]))
    coarse = {"f": F.soundex("first_name"), "l": F.soundex("last_name"), "d": F.left("dob", F.lit(6)),
              "p": _outward("post_code"), "e": F.left("email_address", F.lit(4))}
    return side.select(F.explode(keys).alias("key"), "id", F.struct(*FIELDS).alias("fields"),
                       F.array_compact(F.array(*[F.concat(F.lit(f"|{k}"), c) for k, c in coarse.items()])).alias("coarse"))


def _level(f: str) -> Column:
    """How well the values of ``a`` and ``b`` agree in a field."""
    a, b = F.col(f"a.{f}"), F.col(f"b.{f}")
    close = {
        "dob": (F.levenshtein(a, b) == 1) | (F.abs(F.datediff(F.to_date(a, "yyyyMMdd"), F.to_date(b, "yyyyMMdd"))) <= 1)
        | (F.concat(F.substring(a, 1, 4), F.substring(a, 7, 2), F.substring(a, 5, 2)) == b),
        "post_code": (_outward(a) == _outward(b)) | (F.levenshtein(a, b) == 1),
    }.get(f, (F.levenshtein(a, b) <= 2) | a.contains(b) | b.contains(a))
    return (F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(close, CLOSE).otherwise(DIFFERENT)
            .cast("int").alias(f))


def compared_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left_id, right_id, one level per field): pairs that share a blocking key."""
    keyed = [cut_lineage(_keys(side), "blocking-keys") for side in (left, right)]
    crowds = reduce(DataFrame.unionByName, [k.groupBy("key").count().where(F.col("count") > _CROWD).select("key") for k in keyed])
    crowds = cut_lineage(crowds.distinct().withColumn("crowd", F.lit(True)), "crowded-keys")
    a, b = [k.join(crowds, "key", "left").select(
        F.explode(F.when(F.col("crowd"), F.transform("coarse", lambda c: F.concat("key", c))).otherwise(F.array("key"))).alias("key"),
        "id", "fields") for k in keyed]
    return (a.select("key", F.col("id").alias("left_id"), F.col("fields").alias("a"))
            .join(b.select("key", F.col("id").alias("right_id"), F.col("fields").alias("b")), "key")
            .select("left_id", "right_id", *map(_level, FIELDS)).distinct())


@dataclass(frozen=True)
class Weights:
    """The share of true pairs among compared ones, and per field how likely
    each level is for true pairs and for chance pairs."""

    share: float
    true: dict[str, list[float]]
    chance: dict[str, list[float]]

    def odds(self) -> Column:
        """Odds that a compared pair is true; a missing value changes nothing."""
        factors = [F.element_at(F.array(*[F.lit(1.0 if k == MISSING else self.true[f][k] / self.chance[f][k]) for k in range(4)]),
                                F.col(f) + 1) for f in FIELDS]
        return reduce(Column.__mul__, factors, F.lit(self.share / (1 - self.share)))

    def rows(self) -> list[tuple]:
        return [("", MISSING, self.share, 1 - self.share)] + [
            (f, k, float(self.true[f][k]), float(self.chance[f][k])) for f in FIELDS for k in (DIFFERENT, CLOSE, EQUAL)]

    @classmethod
    def from_rows(cls, rows: list[tuple]) -> Weights:
        found = {(f, k): (true, chance) for f, k, true, chance in rows}
        of = lambda side: {f: [1.0, *[found[f, k][side] for k in (DIFFERENT, CLOSE, EQUAL)]] for f in FIELDS}
        return cls(found["", MISSING][0], of(0), of(1))


def learn_weights(pairs: DataFrame, rounds: int = 200) -> Weights:
    """Expectation-maximisation over the counts of comparison patterns."""
    counted = pairs.groupBy(*FIELDS).count().collect()
    levels = np.array([r[:-1] for r in counted], np.int64).reshape(-1, len(FIELDS))
    n = np.array([r[-1] for r in counted], float)
    true = np.tile([1.0, 0.05, 0.05, 0.9], (len(FIELDS), 1))
    chance = np.tile([1.0, 0.7, 0.1, 0.2], (len(FIELDS), 1))
    share, each = 0.2, range(len(FIELDS))
    for _ in range(rounds if len(n) else 0):
        a = share * np.prod([true[f][levels[:, f]] for f in each], axis=0)
        b = (1 - share) * np.prod([chance[f][levels[:, f]] for f in each], axis=0)
        belief = a / (a + b)
        share = float(np.clip((n * belief).sum() / n.sum(), 1e-9, 1 - 1e-9))
        for table, weight in ((true, n * belief), (chance, n * (1 - belief))):
            for f in each:
                # Half a pair more at each level keeps unseen levels possible.
                seen = np.bincount(levels[:, f], weight, 4)[1:] + 0.5
                table[f, 1:] = seen / seen.sum()
    return Weights(share, dict(zip(FIELDS, true.tolist())), dict(zip(FIELDS, chance.tolist())))


def best_links(pairs: DataFrame, weights: Weights, least: float = 0.5) -> DataFrame:
    """(left_id, right_id, probability): per left record the right record that
    is most probably the same, where that is at least ``least`` probable.  Other
    candidates count against it; among equals the smallest right id wins."""
    judged = pairs.select("left_id", "right_id", weights.odds().alias("odds"))
    best = judged.groupBy("left_id").agg(F.min(F.struct((-F.col("odds")).alias("less"), "right_id")).alias("best"), F.sum("odds").alias("all"))
    return best.select("left_id", F.col("best.right_id").alias("right_id"),
                       (-F.col("best.less") / (1 + F.col("all"))).alias("probability")).where(F.col("probability") >= least)
