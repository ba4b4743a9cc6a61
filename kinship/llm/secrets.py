"""Credentials in text, with false alarms removed by a random forest.

Any long run of letters and digits is a candidate.  Its features are its
length, how often the kind of character changes, how much of it dictionary
words cover, where the text comes from and which words stand before it.  A
forest trained on findings that people have labelled tells secrets from commit
hashes, placeholders and the like.  Search, features and forest all run as
Spark's own expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.session import scratch_path

_CHARS = "A-Za-z0-9_+/=-"
CANDIDATE = f"(?<![{_CHARS}])[{_CHARS}]{{16,}}+"
_BEFORE, _AFTER = 40, 20
#: Words that placeholders and identifiers are made of.
_DICTIONARY = ("access account api app auth build change client code config data default demo dummy example file foo "
               "here image insert key local name page password path placeholder private project public replace sample "
               "secret server service session string temp test token user value version your").split()
_CREDENTIAL_WORDS = "api|auth|bearer|credential|key|passwd|password|pwd|secret|token"
_OTHER_WORDS = "build|checksum|commit|digest|etag|hash|id|md5|order|rev|revision|sha1|sha256|uuid|version"
_TEST_PATHS = "demo|doc|docs|example|examples|fixture|fixtures|mock|sample|samples|spec|test|tests"
FEATURES = ["length", "kind_changes", "digit_part", "distinct_part", "vowel_changes", "dictionary_part", "test_path",
            "credential_before", "other_before"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(document, id, path, value, before, after): one row for each place of a
    candidate in a document, places with the same text around them once.  A
    candidate has at least 16 characters, among them a letter.  ``document``
    tells documents with equal ids apart."""
    values, between = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), F.split("text", CANDIDATE, -1)
    part = lambda name, i: F.coalesce(F.get(F.col(name), i), F.lit(""))

    def place(value: Column, i: Column) -> Column:
        # Three candidates before and two after fill the widths, having 16 characters or more.
        before = [part(name, i - k) for k in (3, 2, 1) for name in ("between", "values")] + [part("between", i)]
        after = [part("between", i + 1), part("values", i + 1), part("between", i + 2), part("values", i + 2)]
        return F.struct(value.alias("value"), F.right(F.concat(*before), F.lit(_BEFORE)).alias("before"),
                        F.left(F.concat(*after), F.lit(_AFTER)).alias("after"))

    places = F.filter(F.transform("values", place), lambda p: p["value"].rlike("[A-Za-z]"))
    return (docs.select(F.monotonically_increasing_id().alias("document"), F.col(id_col).alias("id"),
                        F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text"))
            .select("document", "id", "path", values.alias("values"), between.alias("between"))
            .select("document", "id", "path", F.explode(F.array_distinct(places)).alias("found"))
            .select("document", "id", "path", "found.*"))


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` with ``FEATURES``; null texts around and null paths count as empty."""
    value, length = F.col("value"), F.greatest(F.char_length("value"), F.lit(1))
    lower = F.lower(value)
    has = lambda c, words: F.lower(F.coalesce(c, F.lit(""))).rlike(f"(?<![a-z])({words})(?![a-z])").cast("double")
    part = lambda pattern, of=value: F.regexp_count(of, F.lit(pattern)) / length
    return findings.withColumns({
        "length": length.cast("double"),
        "kind_changes": part("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "digit_part": part("[0-9]"),
        "distinct_part": F.size(F.array_distinct(F.split(value, ""))) / length,
        "vowel_changes": part("(?<=[aeiou])[b-df-hj-np-tv-z]|(?<=[b-df-hj-np-tv-z])[aeiou]", lower),
        "dictionary_part": (length - F.char_length(F.regexp_replace(lower, "|".join(_DICTIONARY), ""))) / length,
        "test_path": has(F.col("path"), _TEST_PATHS),
        "credential_before": has(F.regexp_replace("before", "_", " "), _CREDENTIAL_WORDS),
        "other_before": has(F.regexp_replace("before", "_", " "), _OTHER_WORDS),
    })


def _assembled(findings: DataFrame) -> DataFrame:
    known = with_features(findings).na.fill(0.0, FEATURES)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def fit_forest(labelled: DataFrame, sample: int = 50_000, trees: int = 40,
               depth: int = 6) -> RandomForestClassificationModel | None:
    """Trains on the columns of ``candidates`` and ``is_secret``, on ``sample``
    rows chosen by hash if there are more; None if no row is labelled.  The
    forest is kept in the shared checkpoint folder."""
    rows = labelled.where(F.col("is_secret").isNotNull() & F.col("value").isNotNull())
    rows = rows.orderBy(F.xxhash64("value", "before"), "value", "before").limit(sample)
    if rows.isEmpty():
        return None
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=11)
    # The second class exists even if all labelled rows are of the first.
    label = F.col("is_secret").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    # The saved forest is read back without its training summary, which would take the session along into tasks.
    path = scratch_path(labelled.sparkSession, "forest")
    forest.fit(_assembled(rows).select("features", label)).write().save(path)
    return RandomForestClassificationModel.load(path)


def judge(findings: DataFrame, forest: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """``findings`` with ``score``, the forest's probability of a secret, and
    ``is_secret``, whether it reaches ``least``; both null without a forest.

    Rows that differ only in the text around the value are places of one
    finding, and the one with the highest score stands for it.
    """
    columns = findings.columns
    scored = (findings.withColumn("score", F.lit(None).cast("double")) if forest is None else
              forest.transform(_assembled(findings)).withColumn("score", vector_to_array("probability")[1]))
    keys = [c for c in columns if c not in ("before", "after")]
    best = scored.groupBy(*keys).agg(F.max(F.struct("score", "before", "after")).alias("best"))
    return (best.select(*keys, "best.*").select(*columns, "score", (F.col("score") >= least).alias("is_secret")))
