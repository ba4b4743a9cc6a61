"""Best-fit packing of documents into training sequences of fixed length.

Packing looks only at the histogram of piece lengths.  From the longest length
down, all pieces of a length go at once into the open sequences that they fit
best, and new sequences open for the rest.  Sequences with equal free space
form runs of consecutive numbers, so the plan has a few rows per length
whatever the number of documents.  Each document piece then takes the planned
slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinship.llm.bpe import ByteBpe, Memo, read_tokenizer
from kinship.session import cut_lineage

_SLICES = 64


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """(length, first rank, first sequence, offset) of runs of slots: pieces of
    one length with consecutive ranks take consecutive sequences."""
    runs, free, spaces, opened = [], {}, [], 0
    for length in sorted((n for n in histogram if n > 0), reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                fit = capacity // length
                new = -(-left // fit)
                insort(spaces, capacity)
                free[capacity] = [(opened, new)]
                opened += new
                continue
            space = spaces[at]
            first, count = free[space].pop()
            taken = min(count, left)
            if taken < count:
                free[space].append((first + taken, count - taken))
            if not free[space]:
                del free[space], spaces[at]
            runs.append((length, rank, first, capacity - space))
            rank, left = rank + taken, left - taken
            if space > length:
                if space - length not in free:
                    free[space - length] = []
                    insort(spaces, space - length)
                free[space - length].append((first, taken))
    return runs


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): each document's token ids and
    ``end_id``, cut into pieces of ``capacity`` if longer, a shorter one first.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(shared.value)
        encode = bpe.encoding.encode_ordinary
        memo = Memo(lambda s: np.array(encode(s), "<u4").tobytes())
        special = {s: np.array([i], "<u4").tobytes() for s, i in bpe.special.items()}
        for batch in batches:
            rows = []
            for id_, text in zip(batch["id"], batch["text"]):
                ids = b"".join(special[p] if p in special else b"".join(map(memo.__getitem__, bpe.pieces(p)))
                               for p in bpe.parts(text)) + end
                total = len(ids) // 4
                stop, piece, start = total % capacity or capacity, 0, 0
                while start < total:
                    rows.append((id_, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    piece, start, stop = piece + 1, stop, stop + capacity
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([source.schema["id"], T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])
    return source.mapInPandas(run, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no two pieces overlap, and
    those of a sequence follow one another without gaps from 0.

    Needs the columns of ``token_pieces``.  A piece that fills a sequence takes
    one of its own, with a negative number.  Shorter pieces of one length are ranked in
    ``_SLICES`` separate groups, whose sizes (a table of at most ``capacity``
    times ``_SLICES`` numbers) turn ranks within a group into ranks by length.
    """
    columns = pieces.columns
    sliced = cut_lineage(pieces.withColumn("slice", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(_SLICES)).cast("int")),
                         "token-pieces")
    full = sliced.where(F.col("length") == capacity).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    sliced = sliced.where(F.col("length") < capacity)
    before = np.zeros((capacity + 1, _SLICES), np.int64)
    counts = sliced.groupBy("length", "slice").count().toArrow()
    before[counts["length"], counts["slice"]] = counts["count"]
    totals = before.sum(axis=1)
    before = np.cumsum(before, axis=1) - before
    plan = np.array(plan_slots({n: int(c) for n, c in enumerate(totals) if c}, capacity), np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast((before, plan))
    within = Window.partitionBy("length", "slice").orderBy("id", "piece", "ids_crc32")
    ranked = sliced.withColumn("rank", F.row_number().over(within) - 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, plan = shared.value
        # One sorted number for length and rank; lengths fall along the plan, ranks rise.
        keys = (capacity - plan[:, 0]) << 48 | plan[:, 1]
        for batch in batches:
            length = batch["length"].to_numpy(np.int64)
            rank = before[length, batch["slice"]] + batch["rank"].to_numpy(np.int64)
            run = np.searchsorted(keys, (capacity - length) << 48 | rank, "right") - 1
            yield batch[columns].assign(sequence_id=plan[run, 2] + rank - plan[run, 1], offset=plan[run, 3])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInPandas(place, schema).unionByName(full)
