"""Quality filter rules learned from labelled documents as a decision list.

Sequential covering: a rule is a conjunction of thresholds on text statistics.
It grows on two thirds of the labelled rows by the condition with the largest
information gain until it covers bad documents only, is pruned on the other
third, and takes the rows it covers out of the search for the next rule.  The
list becomes one conditional Spark expression that a person can read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8
_MIX = 0x9E3779B97F4A7C15
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Sequence[bytes]) -> int:
    """Words in windows of eight that occur twice or more, the first included."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(_WINDOW):
        windows = windows * np.uint64(_MIX) + hashes[i:i + n]
    _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[where] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=starts[-1] + _WINDOW), _WINDOW).sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``STATISTICS`` for one text; words end at ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line in seen:
            repeats += 1
        elif line.strip(_BLANKS):
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, _SYMBOLS)), repeats,
            repeated_words(words))


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, *STATISTICS): one row per document; a null text has no words."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame(list(map(text_statistics, batch["text"])), columns=list(STATISTICS))
            rows.insert(0, "id", batch["id"].to_numpy())
            yield rows

    schema = T.StructType([source.schema["id"], *(T.StructField(c, T.LongType()) for c in STATISTICS)])
    return source.mapInPandas(run, schema)


#: What rules may test, as Spark expressions over the statistics.
MEASURES = {
    "words": "double(n_words)",
    "letters per word": "word_chars / greatest(n_words, 1)",
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "repeated lines": "double(n_dup_lines)",
    "part of words repeated": "n_repeat_words / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.measure] > self.threshold if self.above else values[self.measure] <= self.threshold

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    covered = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        covered &= condition.holds(values)
    return covered


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, use: np.ndarray) -> Rule:
    rule: Rule = ()
    while (use & ~bad).any() and len(rule) < 4:
        before = np.log2((use & bad).sum() / use.sum())
        best, gain = None, 1e-9
        for measure, value in values.items():
            for threshold in np.unique(np.quantile(value[use], np.linspace(0, 1, 65)))[:-1]:
                for above in (True, False):
                    condition = Condition(measure, above, float(threshold))
                    covered = use & condition.holds(values)
                    if hits := (covered & bad).sum():
                        new = hits * (np.log2(hits / covered.sum()) - before)
                        if new > gain:
                            best, gain = condition, new
        if best is None:
            break
        rule, use = (*rule, best), use & best.holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray, use: np.ndarray) -> tuple[Rule, float]:
    """The start of the rule that does best on unseen rows, and its precision there."""
    found = []
    for n in range(1, len(rule) + 1):
        covered = use & _covers(rule[:n], values)
        hits, all_ = (covered & bad).sum(), covered.sum()
        found.append(((2 * hits - all_) / max(all_, 1), hits, -n, rule[:n], hits / max(all_, 1)))
    return max(found)[3:] if found else ((), 0.0)


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most: int = 12) -> list[Rule]:
    """Rules that reject documents, in order; each is right for at least
    ``precision`` of the unseen rows that it covers."""
    n = len(bad)
    grows = np.random.default_rng(3).permutation(n) % 3 > 0
    left, rules = np.ones(n, bool), []
    while len(rules) < most and (left & grows & bad).any() and (left & ~grows & bad).any():
        rule, right = _prune(_grow(values, bad, left & grows), values, bad, left & ~grows)
        if not rule or right < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, values)
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """False for documents that a rule rejects, as one conditional expression
    over the columns of ``statistics``."""
    out = None
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds &= condition.column()
        out = F.when(holds, False) if out is None else out.when(holds, False)
    return F.lit(True) if out is None else out.otherwise(True)


def below_hash(rows: DataFrame, at: str, least: int) -> DataFrame:
    """A part of ``rows`` with the smallest hashes ``at``: about a fifth more than
    ``least`` rows, or all if there are fewer.  So a sort that keeps ``least`` rows
    moves about as many, however many partitions there are."""
    total = rows.count()
    part = (1.2 * least + 100) / max(total, 1)
    return rows if part >= 1 else rows.where(F.col(at) <= int(part * 2 ** 64) - 2 ** 63)


def fit_rules(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
              sample: int = 50_000) -> list[Rule]:
    """Learns from the labelled rows of ``measured`` (label 0 is bad), or from
    ``sample`` of them chosen by hash if there are more.  Null labels are left out."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("label_id"), F.col(label_col).alias("label"))
    rows = (measured.join(known, F.col("id") == F.col("label_id"))
            .select((F.col("label") == 0).alias("bad"), *(F.expr(e).alias(f"m{i}") for i, e in enumerate(MEASURES.values())),
                    F.xxhash64("id", F.lit(5)).alias("at")))
    rows = below_hash(rows, "at", sample).orderBy("at", "bad").limit(sample).toPandas()
    if rows.empty:
        return []
    return learn_rules({m: rows[f"m{i}"].to_numpy(float) for i, m in enumerate(MEASURES)}, rows["bad"].to_numpy(bool))
