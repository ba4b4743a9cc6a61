"""Removal of passages that an earlier document already has.

Documents are parsed against the whole corpus in the manner of relative
Lempel-Ziv coding.  The reference is an index of all 13-word seeds with the
first document of each, cut into blocks by a hash of the seed so that one task
holds one block.  Every document looks its seeds up in every block; what comes
back are the seeds that an earlier document has.  The parse then takes the
longest stretch it can at each word: a factor goes on while the next seed is
known too, so passages that lie in several earlier documents, or across the
boundary of two factors, are found whole.  Words under factors are duplicates.

Texts stay where they are during the search: a seed travels as eight bytes and
its document's id.  Within a batch only the first document asks for a seed, so a
passage that a third of all documents have is one question per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.session import cut_lineage

SEED_WORDS = 13
#: Bytes of text whose seeds one block of the reference holds.
_BLOCK_BYTES = 16 << 20
#: Words whose seeds are sorted at once.
_WORDS_AT_ONCE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    """64-bit hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs without the six ASCII white-space characters."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def seeds(words: np.ndarray, size: int, multiplier: np.uint64 = _MULTIPLIER) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(size if n else 0):
        out = out * multiplier + words[i:i + n]
    return out ^ out >> np.uint64(29)


def _pack(values: np.ndarray) -> bytes:
    """The bytes of integers, all first bytes first, which compress well when most are small."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(data: bytes, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _pack_ids(ids: np.ndarray) -> bytes:
    return _pack(np.diff(ids, prepend=np.int64(0)))


def _unpack_ids(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.int64)


def _parts(kind: str, part: np.ndarray, found: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """One row per value of ``part`` with its seeds and their documents, by id."""
    order = np.lexsort((ids, part))
    part, found, ids = part[order], found[order], ids[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else np.zeros(0, np.int64)
    slices = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(part)])]
    return pd.DataFrame({"kind": kind, "part": part[cuts].astype(np.int64),
                         "seeds": [found[s].tobytes() for s in slices], "ids": [_pack_ids(ids[s]) for s in slices]})


def _known_earlier(found: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (seed, id) and, in it, whether a smaller id has the same seed."""
    order = np.lexsort((ids, found))
    found, ids = found[order], ids[order]
    starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else np.zeros(0, np.int64)
    first = np.repeat(ids[starts], np.diff(np.r_[starts, len(found)]))
    return order, ids > first


def known_seeds(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEED_WORDS) -> DataFrame:
    """(id, known): per document, the hashes of those of its ``size``-word seeds
    that a document with a smaller id has; documents without any are left out."""
    source = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    n_bytes = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(n_bytes // _BLOCK_BYTES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def ask(ids: list[int], texts: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        words = [seeds(w, size) for w in texts]
        places = [seeds(w ^ w >> np.uint64(32), size, _BLOCK_MULTIPLIER) for w in texts]
        found, place = np.concatenate(words), np.concatenate(places)
        owner = np.repeat(np.array(ids, np.int64), [len(w) for w in words])
        order, known = _known_earlier(found, owner)
        found, place, owner = found[order], place[order], owner[order]
        new = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])][:len(found)]
        yield _parts("known", owner[known & new] % n_parts, found[known & new], owner[known & new])
        yield _parts("asked", (place % np.uint64(n_parts)).astype(np.int64)[new & ~known], found[new & ~known], owner[new & ~known])

    def ask_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        ids, texts, held = [], [], 0
        for batch in batches:
            for id_, text in zip(batch["id"], batch["text"]):
                words = words_of(text)
                ids.append(id_)
                texts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
                held += len(words)
                if held >= _WORDS_AT_ONCE:
                    yield from ask(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield from ask(ids, texts)

    def gathered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(rows["seeds"]), np.uint64), np.concatenate([_unpack_ids(i) for i in rows["ids"]]))

    def look_up(rows: pd.DataFrame) -> pd.DataFrame:
        """Answers of one block of the reference; answers known before pass through."""
        if rows["kind"].iloc[0] == "known":
            return rows
        found, ids = gathered(rows)
        order, known = _known_earlier(found, ids)
        return _parts("known", ids[order][known] % n_parts, found[order][known], ids[order][known])

    def by_document(rows: pd.DataFrame) -> pd.DataFrame:
        found, ids = gathered(rows)
        order = np.argsort(ids, kind="stable")
        found, ids = found[order], ids[order]
        cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        return pd.DataFrame({"id": ids[cuts], "known": [found[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(ids)])]})

    schema = "kind string, part long, seeds binary, ids binary"
    asked = source.mapInPandas(ask_all, schema)
    answers = asked.groupBy("kind", "part").applyInPandas(look_up, schema)
    return answers.groupBy("part").applyInPandas(by_document, "id long, known binary")


def factors(words: np.ndarray, known: np.ndarray, size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches in which every ``size`` words
    are a known seed, given the hashes of all words; stretches that overlap or
    touch are one."""
    hits = np.flatnonzero(np.isin(seeds(words, size), known))
    if not len(hits):
        return hits, hits
    new = np.r_[True, np.diff(hits) > size]
    return hits[new], hits[np.r_[new[1:], True]] + size


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SEED_WORDS) -> DataFrame:
    """(row, kept_text, n_words, n_removed): each document as the struct ``row``
    with the words that stay, joined by one space.

    A word goes when it lies in ``size`` consecutive words that also start in a
    document with a smaller id.  A null text has no words.  Ids are integers;
    rows with equal ids are compared with smaller ids only, each by its own
    text, and a text with a null id stays whole and removes nothing elsewhere.
    """
    known = cut_lineage(known_seeds(docs, id_col, text_col, size), "known-seeds")

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def parse(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        hashes, out = _WordHashes(), []
        for text, found in zip(texts, known):
            words = kept = words_of(text)
            if found is not None:
                starts, ends = factors(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)),
                                       np.frombuffer(found, np.uint64), size)
                kept = [w for a, b in zip([0, *ends], [*starts, len(words)]) for w in words[a:b]]
            out.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["kept_text", "n_words", "n_removed"])

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"))
    parsed = parse(F.col("row")[text_col].cast("string"), F.col("known")).alias("parsed")
    return rows.join(known, "id", "left").select("row", parsed).select("row", "parsed.*")
