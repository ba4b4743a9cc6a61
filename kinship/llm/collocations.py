"""Phrases of two or three words that belong together, best first per language.

A phrase scores ``a * a / (l * r)``, where ``a`` is how often it occurs and ``l``
and ``r`` how often its parts do, at its weakest cut.  Counting all three-word
phrases of a large corpus is what costs, and few of them can score well: a
phrase that begins with ``x y`` never scores above ``f(x y) / f(x)``.  So the
search is a branch and bound over prefixes.  Words and pairs are counted once.
Then pairs are expanded best bound first, down to a threshold, and the expanded
phrases are counted exactly in one pass.  A language is settled once enough
phrases survive at or above its threshold, since nothing unexpanded can reach
it; ties at the threshold are expanded too.  Other languages go on with a lower one.

Which pairs are expanded travels to the tasks as bit tables of a fixed size.
A chance hit there costs a needless exact count and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.session import cut_lineage

UNDETERMINED = "und"
#: Characters that end a piece of text become line feeds.
_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
#: A byte that UTF-8 never has stands between pieces; its hash is zero.
_BREAK = b"\xff"
_WORDS_AT_ONCE = 1 << 20
_ROWS_AT_ONCE = 1 << 15
_SLOT_BITS = 19
_SCORE_UNIT = 1_000_000


class _Hashes(dict):
    """64-bit hashes of words, and the word of each hash."""

    def __init__(self) -> None:
        self[_BREAK] = 0
        self.words: dict[int, bytes] = {0: b""}

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word) - (1 << 63) or 1
        self.words[value] = word
        return value


def word_hashes(text: str, hashes: dict[bytes, int]) -> list[int]:
    """Hashes of a text's words with A-Z lower-cased, zero after each piece."""
    data = text.encode("utf-8", "surrogatepass").lower().translate(_ENDS)
    return [*map(hashes.__getitem__, data.replace(b"\n", b" \xff ").split()), 0]


def _by_language(docs: DataFrame, text_col: str, lang_col: str, schema: str,
                 count: Callable[[str, np.ndarray, _Hashes], dict[str, Sequence]]) -> DataFrame:
    """``count`` applied to the word hashes of many texts of one language at a time.
    Its columns leave in small frames, since Spark and the worker both hold a whole one."""
    def counted(held: dict[str, list[np.ndarray]], hashes: _Hashes) -> Iterator[pd.DataFrame]:
        while held:
            lang, words = held.popitem()
            columns = count(lang, np.concatenate(words), hashes)
            for at in range(0, len(next(iter(columns.values()))), _ROWS_AT_ONCE):
                yield pd.DataFrame({"lang": lang} | {name: values[at:at + _ROWS_AT_ONCE] for name, values in columns.items()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held, size = _Hashes(), {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = np.array(word_hashes(text, hashes), np.int64)
                held.setdefault(lang, []).append(words)
                size += len(words)
                if size >= _WORDS_AT_ONCE:
                    yield from counted(held, hashes)
                    hashes, size = _Hashes(), 0
        yield from counted(held, hashes)

    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED)).alias("lang")
    source = docs.where(F.col(text_col).isNotNull()).select(lang, F.col(text_col).cast("string").alias("text"))
    return source.mapInPandas(run, schema)


def _distinct(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of equally long columns and how often each occurs."""
    order = np.lexsort(columns)
    columns = [c[order] for c in columns]
    new = np.flatnonzero(np.r_[True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])][:len(order)])
    return [c[new] for c in columns], np.diff(np.r_[new, len(order)])


def count_pairs(docs: DataFrame, text_col: str, lang_col: str, min_count: int) -> DataFrame:
    """(lang, w1, w2, word, n): words (w2 zero), pairs (word empty) and, with
    both zero, the number of all words; words and pairs from ``min_count`` on.

    Texts of one task share few pairs beyond those added up already, so rows go
    to the shuffle as they come: a hash table of them all would fill the memory."""
    def count(lang: str, words: np.ndarray, hashes: _Hashes) -> dict[str, Sequence]:
        single, n = _distinct(words[words != 0])
        whole = (words[:-1] != 0) & (words[1:] != 0)
        (first, second), m = _distinct(words[:-1][whole], words[1:][whole])
        names = [hashes.words[w].decode("utf-8", "surrogatepass") for w in single[0].tolist()]
        none = np.zeros(1, np.int64)
        return {"w1": np.concatenate([none, single[0], first]), "w2": np.concatenate([none, np.zeros(len(n), np.int64), second]),
                "word": ["", *names, *[""] * len(m)], "n": np.concatenate([[n.sum()], n, m]).astype(np.int64)}

    counted = _by_language(docs, text_col, lang_col, "lang string, w1 long, w2 long, word string, n long", count)
    key = ["lang", "w1", "w2", "word"]
    return counted.repartition(*key).groupBy(*key).agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("w1") == 0))


def _places(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of each pair in a table of ``2 ** _SLOT_BITS`` 64-bit slots."""
    mixed = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(np.uint64) + np.uint64(xxhash.xxh64_intdigest(lang))
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed >> np.uint64(64 - _SLOT_BITS - 6)


def pair_tables(pairs: DataFrame, flags: list[str]) -> np.ndarray:
    """One bit table per column of ``flags``, with the bits of the pairs that
    have it set.  The size is the same for any number of pairs."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                at = _places(lang, rows["w1"].to_numpy(), rows["w2"].to_numpy())
                bit = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
                yield pd.DataFrame({"slot": (at >> np.uint64(6)).astype(np.int64)} | {f: np.where(rows[f], bit, 0) for f in flags})

    marked = pairs.mapInPandas(mark, ", ".join(f"{c} long" for c in ["slot", *flags]))
    slots = marked.groupBy("slot").agg(*[F.bit_or(f).alias(f) for f in flags]).toPandas()
    tables = np.zeros((len(flags), 1 << _SLOT_BITS), np.uint64)
    tables[:, slots["slot"].to_numpy(np.int64)] = slots[flags].to_numpy(np.int64).T.view(np.uint64) if len(slots) else 0
    return tables


def count_triples(docs: DataFrame, text_col: str, lang_col: str, min_count: int, pairs: DataFrame) -> DataFrame:
    """(lang, w1, w2, w3, a): the three-word phrases that occur ``min_count``
    times or more and begin with an expanded pair or end in a contending one."""
    shared = docs.sparkSession.sparkContext.broadcast(pair_tables(pairs, ["frequent", "expanded", "contends"]))

    def count(lang: str, words: np.ndarray, _: _Hashes) -> dict[str, Sequence]:
        frequent, expanded, contends = shared.value
        at = _places(lang, words[:-1], words[1:])
        slot, bit = (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))
        known, begins, ends = ((table[slot] & bit) != 0 for table in (frequent, expanded, contends))
        whole = (words[:-2] != 0) & (words[1:-1] != 0) & (words[2:] != 0) if len(words) > 2 else np.zeros(0, bool)
        i = np.flatnonzero(whole & (begins[:-1] & known[1:] | known[:-1] & ends[1:])) if len(whole) else np.zeros(0, np.int64)
        (w1, w2, w3), n = _distinct(words[i], words[i + 1], words[i + 2])
        return {"w1": w1, "w2": w2, "w3": w3, "a": n.astype(np.int64)}

    counted = _by_language(docs, text_col, lang_col, "lang string, w1 long, w2 long, w3 long, a long", count)
    return counted.groupBy("lang", "w1", "w2", "w3").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)


def _score(a: str, left: str, right: str) -> Column:
    """``a * a / (left * right)`` in millionths, rounded down, in exact arithmetic."""
    wide = lambda c: f"CAST({c} AS DECIMAL(15, 0))"
    return F.expr(f"({wide(a)} * {wide(a)} * {_SCORE_UNIT}) DIV ({wide(left)} * {wide(right)})")


def _expand(docs: DataFrame, text_col: str, lang_col: str, pairs: DataFrame, expand: int, min_count: int,
            covered_percent: int, top: int) -> DataFrame:
    """The best phrases per language of ``pairs`` when pairs with a bound up to
    the score of the ``expand``-th pair are expanded.  ``settled`` tells whether
    they are final; a language without phrases has one row of rank zero."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    least = cut_lineage(pairs.withColumn("at", F.row_number().over(best)).where(F.col("at") <= expand).groupBy("lang").agg(
        F.when(F.max("at") == expand, F.min("score")).otherwise(0).alias("least")), "thresholds")
    marked = pairs.join(least, "lang").withColumns({"frequent": F.lit(True), "expanded": F.col("bound") >= F.col("least"),
                                                    "contends": F.col("score") >= F.col("least")})
    triples = cut_lineage(count_triples(docs, text_col, lang_col, min_count,
                                        marked.select("lang", "w1", "w2", "frequent", "expanded", "contends")), "triples")

    begin = pairs.select("lang", "w1", "w2", F.concat_ws(" ", "word1", "word2").alias("begin"), F.col("l").alias("n1"),
                         F.col("a").alias("n12"))
    end = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"),
                       F.col("r").alias("n3"), F.col("a").alias("n23"))
    cuts = F.least(*[F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"),
                              F.col(right).alias("r")) for k, (left, right) in enumerate([("n1", "n23"), ("n12", "n3")])])
    longer = (triples.join(begin, ["lang", "w1", "w2"]).join(end, ["lang", "w2", "w3"])
              .select("lang", F.concat_ws(" ", "begin", "word3").alias("phrase"), "a", cuts.alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inside = triples.select("lang", "a", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("pair"))
    covering = inside.groupBy("lang", "pair.w1", "pair.w2").agg(F.max("a").alias("longer"))
    shorter = (marked.where("contends").join(covering, ["lang", "w1", "w2"], "left")
               .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
               .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", "l", "r", "score"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = (shorter.unionByName(longer).join(least, "lang").where(F.col("score") >= F.col("least")).drop("least")
             .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top))
    found = cut_lineage(found, "ranked-phrases")
    last = found.groupBy("lang").agg(F.max("rank").alias("last"))
    settled = least.join(last, "lang", "left").select(
        "lang", ((F.col("least") == 0) | (F.coalesce("last", F.lit(0)) == top)).alias("settled"))
    return settled.join(found, "lang", "left").withColumn("rank", F.coalesce("rank", F.lit(0)))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = 2000, min_count: int = 10,
                 covered_percent: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases per language.

    Candidates occur ``min_count`` times or more within pieces of text.  One that
    lies in a longer candidate with ``covered_percent`` of its occurrences is
    dropped.  ``n`` counts all words of the language.  Null texts count nothing, a
    null language is ``und``, repeated rows count each; other columns are ignored.
    """
    counted = cut_lineage(count_pairs(docs, text_col, lang_col, min_count), "pair-counts")
    words = counted.where((F.col("w1") != 0) & (F.col("w2") == 0)).select("lang", "w1", "word", "n")
    pairs = (counted.where(F.col("w2") != 0).select("lang", "w1", "w2", F.col("n").alias("a"))
             .join(words.select("lang", "w1", F.col("word").alias("word1"), F.col("n").alias("l")), ["lang", "w1"])
             .join(words.select("lang", F.col("w1").alias("w2"), F.col("word").alias("word2"), F.col("n").alias("r")), ["lang", "w2"])
             .withColumns({"score": _score("a", "l", "r"), "bound": _score("a", "a", "l")}))
    pairs = cut_lineage(pairs, "scored-pairs")
    open_, expand, settled = pairs, 4 * top, []
    while not open_.isEmpty():
        found = cut_lineage(_expand(docs, text_col, lang_col, open_, expand, min_count, covered_percent, top), "phrases")
        settled.append(found.where("settled"))
        open_ = open_.join(found.where("settled").select("lang").distinct(), "lang", "left_anti")
        expand *= 8
    total = counted.where(F.col("w1") == 0).select("lang", "n")
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    if not settled:
        return pairs.join(total, "lang").select("lang", F.lit(0).cast("long").alias("rank"), F.col("word1").alias("phrase"),
                                                "a", "l", "r", "n", "score").limit(0)
    return reduce(DataFrame.unionByName, settled).where(F.col("rank") > 0).join(total, "lang").select(*columns)
