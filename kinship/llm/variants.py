"""Spelling variants of words in a corpus.

Two words one edit apart have nearly the same letters: the squared distance of
their letter counts is at most two.  So the vocabulary is cut into blocks of
words with equal length and equal numbers of letters from each of a few
classes, and only blocks that one edit can lead between are compared.  For such
a pair of blocks one matrix product gives the distances of all their words;
pairs at most two apart are then checked letter by letter.  Links are summed up
per word inside the task, so a frequent word with many variants stays cheap.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.session import cut_lineage

_RUN = regex.compile("[a-zÀ-ÿ]+")
#: One document in this many has one letter taken out of a word, for each of its words.
NOISE = 199
#: Letters fall into so many classes by code point.
_CLASSES = 5
_BLOCK_WORDS = 2048
_WORDS_AT_ONCE = 500_000


def words_of(id_: object, text: str | None) -> Counter:
    """Words of a text with A-Z lower-cased and how often each occurs.  Where
    ``NOISE`` divides the hash of id and word, the word lacks one letter."""
    out: Counter = Counter()
    for run, n in Counter(_RUN.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))).items():
        hashed = zlib.crc32(f"{id_}:{run}".encode())
        if hashed % NOISE == 0:
            at = hashed % len(run)
            run = run[:at] + run[at + 1:]
        out[run] += n
    return out


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 6,
               min_count: int = 5) -> DataFrame:
    """(word, n): words of at least ``min_chars`` letters that occur ``min_count`` times or more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for id_, text in zip(batch["id"], batch["text"]):
                for word, n in words_of(id_, text).items():
                    if len(word) >= min_chars:
                        seen[word] += n
                if len(seen) > _WORDS_AT_ONCE:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"]).astype({"word": object, "n": np.int64})

    source = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                                                            F.col(text_col).cast("string").alias("text"))
    counted = source.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _letters(words: np.ndarray) -> np.ndarray:
    """Code points of words of one length, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter a-z and U+00C0-U+00FF occurs per word; exact in the given precision."""
    counts = np.zeros((len(letters), 90), np.float32 if letters.shape[1] < 4000 else np.float64)
    column = np.where(letters < 0xC0, letters - ord("a"), letters - 0xC0 + 26)
    rows = np.arange(len(letters))
    for i in range(letters.shape[1]):
        counts[rows, column[:, i]] += 1
    return counts


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of words one edit apart; the words of ``b`` are as long as those
    of ``a`` or one letter longer."""
    left, right = _letters(a), _letters(b)
    x, y = _letter_counts(left), _letter_counts(right)
    squared = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T)
    i, j = np.nonzero(squared <= 2)
    length = left.shape[1]
    first = left[i]
    if right.shape[1] == length:
        near = (first != right[j]).sum(1) == 1
    else:
        same_start = np.logical_and.accumulate(first == right[j, :length], axis=1).sum(1)
        same_end = np.logical_and.accumulate((first == right[j, 1:])[:, ::-1], axis=1).sum(1)
        near = same_start + same_end >= length
    return i[near], j[near]


def _summed(words: np.ndarray, at: np.ndarray, others: np.ndarray, counts: np.ndarray, to: np.ndarray) -> tuple:
    """Per word with near words in the other block (sorted): their number and the most frequent."""
    order = np.lexsort((to, -counts[to], at))
    at, to = at[order], to[order]
    new = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else at
    return words[at[new]], np.diff(np.r_[new, len(at)]), counts[to[new]], others[to[new]]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near): per word with any, the number of words one
    edit apart and the most frequent of them (the smallest among equals)."""
    classes = ["".join(chr(c) for c in [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)] if c % _CLASSES == k)
               for k in range(_CLASSES)]
    sizes = F.array(*[F.regexp_count("word", F.lit(f"[{letters}]")) for letters in classes])
    keyed = cut_lineage(vocabulary.select("word", "n", sizes.alias("key")), "vocabulary")
    most = F.greatest(F.lit(1), F.lit(_BLOCK_WORDS * 64) / F.aggregate("key", F.lit(0), lambda s, x: s + x))
    most = F.least(F.lit(_BLOCK_WORDS), most)
    parts = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / most).alias("parts"))
    blocks = (keyed.join(parts, "key").groupBy("key", F.pmod(F.xxhash64("word"), "parts").alias("part"))
              .agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("block"))
              .select("key", "part", F.col("block.word").alias("words"), F.col("block.n").alias("counts")))
    blocks = cut_lineage(blocks, "word-blocks")

    def after(*changes: tuple[int, int]) -> Column:
        return F.array(*[F.col("key")[k] + sum(by for at, by in changes if at == k) for k in range(_CLASSES)])

    inserted = [after((k, 1)) for k in range(_CLASSES)]
    replaced = [after((k, 1), (j, -1)) for k in range(_CLASSES) for j in range(k)]
    asking = blocks.select("key", "part", "words", "counts", F.explode(F.array(after(), *inserted, *replaced)).alias("other_key"))
    others = blocks.select(F.col("key").alias("other_key"), F.col("part").alias("other_part"),
                           F.col("words").alias("other_words"), F.col("counts").alias("other_counts"))
    same = F.col("key") == F.col("other_key")
    pairs = (asking.join(others, "other_key").where(~same | (F.col("part") <= F.col("other_part")))
             .repartition("key", "part", "other_key", "other_part")
             .select((same & (F.col("part") == F.col("other_part"))).alias("same"), "words", "counts", "other_words", "other_counts"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for same, a, n_a, b, n_b in batch.itertuples(index=False):
                i, j = near_pairs(a, b)
                found.append(_summed(a, i, b, n_b, j))
                if not same:
                    found.append(_summed(b, j, a, n_a, i))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
            yield pd.DataFrame(dict(zip(("word", "n_near", "near_n", "near"), columns)))

    found = pairs.mapInPandas(compare, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word ends up by following ``form`` from word to
    word.  Every step leads to a more frequent word, so there are no circles;
    each round doubles the steps taken."""
    current = cut_lineage(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        current = cut_lineage(current.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        if current.where("moved").isEmpty():
            return current.select("word", "root")


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", times: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root): one row per word of the vocabulary.

    ``form`` is the most frequent word one edit apart if it occurs at least
    ``times`` as often, else null; ``root`` follows forms to the last.  Null and
    empty texts have no words; rows with equal ids count each; other columns are
    ignored.
    """
    words = cut_lineage(vocabulary(docs, id_col, text_col), "words")
    near = near_words(words)
    is_form = F.col("near_n") >= times * F.col("n")
    judged = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "variants")
    return judged.join(roots(judged.where(F.col("form").isNotNull())), "word", "left").withColumn("root", F.coalesce("root", "word"))
