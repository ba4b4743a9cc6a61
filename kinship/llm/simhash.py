"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits.  Two documents are linked when their fingerprints
differ in at most three bits, and linked documents chain into components.

Finding such pairs without comparing everything uses the perfect binary Golay
code: every 23-bit word lies within distance three of exactly one of 4,096
codewords.  A word at distance three from its codeword has exactly five more
codewords at distance four.  Hence for two words that differ in at most one
bit, the codeword of either is always among the (one or six) codewords near
the other.  Three differing bits spread over four 16-bit blocks leave one
block untouched, and the other 48 bits hold two 23-bit segments, one of which
has at most one difference.  So a fingerprint is filed under eight keys (block
value and codeword index, 28 bits) and looked up under the codewords near each
segment; every pair within three bits meets, and is then verified.

Equal fingerprints are reduced to one before the join, so a group of copies,
however large, is one row there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinship.operators.clusters import connected_components
from kinship.session import cut_lineage

MAX_DISTANCE = 3
_SEED = 42
_HASHES_AT_ONCE = 1 << 16
_GOLAY_POLYNOMIAL = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is set when more than half of the
    shingle hashes have it.  A text without words has fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())),
                         np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        rows = hashes[i:i + _HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint): one row per document, the fingerprint as a signed long."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"id": batch["id"], "fingerprint": values.view(np.int64)})

    schema = T.StructType([source.schema["id"], T.StructField("fingerprint", T.LongType())])
    return source.mapInPandas(run, schema)


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of all 23-bit words by halves, and the error patterns that
    lead from a word to the codewords near it, by syndrome: column 0 has the
    one of weight <= 3, columns 1-5 those of weight 4 (or -1)."""
    single = []
    for i in range(23):
        value = 1 << i
        for top in range(22, 10, -1):
            if value >> top & 1:
                value ^= _GOLAY_POLYNOMIAL << (top - 11)
        single.append(value)
    errors = np.full((2048, 6), -1, np.int64)
    errors[0, 0] = 0
    for weight in (1, 2, 3, 4):
        for places in combinations(range(23), weight):
            syndrome = pattern = 0
            for p in places:
                syndrome ^= single[p]
                pattern |= 1 << p
            if weight < 4:
                errors[syndrome, 0] = pattern
            elif errors[syndrome, 0].bit_count() == 3:
                errors[syndrome, np.argmax(errors[syndrome] < 0)] = pattern
    low, high = np.zeros(4096, np.int64), np.zeros(2048, np.int64)
    for i in range(12):
        low ^= np.where(np.arange(4096) >> i & 1, single[i], 0)
    for i in range(11):
        high ^= np.where(np.arange(2048) >> i & 1, single[12 + i], 0)
    return low, high, errors


_GOLAY = _golay_tables()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords near each 23-bit word: column 0 the
    nearest, the others those at distance four if the nearest is at three, else -1."""
    low, high, errors = _GOLAY
    patterns = errors[low[words & 4095] ^ high[words >> 12]]
    return np.where(patterns >= 0, (words[:, None] ^ patterns) >> 11, -1)


def golay_keys(values: np.ndarray) -> np.ndarray:
    """Keys of 64-bit fingerprints, shaped (n, 8, 6): per table the key under
    which a fingerprint is filed (column 0) and further ones to look under (or -1)."""
    values = values.astype(np.uint64)
    blocks = [(values >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    out = np.empty((len(values), 8, 6), np.int64)
    for i in range(4):
        a, b, c = (blocks[j] for j in range(4) if j != i)
        rest = a | b << 16 | c << 32
        for half in range(2):
            index = near_codewords(rest >> (23 * half) & ((1 << 23) - 1))
            table = 2 * i + half
            out[:, table] = np.where(index >= 0, (table << 28) | blocks[i][:, None] << 12 | index, -1)
    return out


def close_pairs(values: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b): all pairs a < b of distinct ``fingerprint`` values that differ in
    at most ``max_distance`` (three or fewer) bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = golay_keys(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
            yield pd.DataFrame({"fingerprint": batch["fingerprint"], "filed": list(found[:, :, 0]),
                                "near": [row[row >= 0] for row in found.reshape(len(found), -1)]})

    keyed = cut_lineage(values.mapInPandas(keys, "fingerprint long, filed array<long>, near array<long>"),
                        "fingerprint-keys")
    filed = keyed.select(F.col("fingerprint").alias("b"), F.explode("filed").alias("key"))
    near = keyed.select(F.col("fingerprint").alias("a"), F.explode("near").alias("key"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return near.join(filed, (near["key"] == filed["key"]) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id): one row per document.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Rows with equal ids are separate rows of the result; a null
    text counts as empty; a null id is never chosen as component_id unless all
    ids of the component are null.  Other columns are ignored.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-groups")
    pairs = cut_lineage(close_pairs(groups.select("fingerprint"), max_distance), "fingerprint-pairs")
    star = pairs.select(F.col("a").alias("node"), F.col("a").alias("key")).distinct().union(
        pairs.select(F.col("b").alias("node"), F.col("a").alias("key")))
    labels = connected_components(star)
    labelled = groups.join(labels, groups["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select("id", "fingerprint", "component_id")
