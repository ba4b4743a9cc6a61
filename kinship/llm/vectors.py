"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length with cosine c lie sqrt(2 - 2c) apart.  They are put in
the order of grid cells of that width along the leading principal directions,
and the sequence is cut into blocks.  The join goes down a tree of sequence
intervals: a pair of intervals is split into pairs of smaller ones as long as
their bounding boxes are near enough, so distant parts are never compared.
Pairs of blocks that are left are compared exactly, and yield for each vector
its number of links and its local group instead of every link.

Equal vectors are reduced to one with a count before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinship.operators.clusters import connected_components
from kinship.session import cut_lineage

_AXES = 8
_BLOCK_ROWS = 2048
_STRIP_ROWS = 512
_FANOUT = 3  # bits: an interval has 8 parts
_SAMPLE = 4096
_SLACK = 1e-6
_CELLS = [f"cell{i}" for i in range(_AXES)]
_LOW, _HIGH = [f"low{i}" for i in range(_AXES)], [f"high{i}" for i in range(_AXES)]


def _units(vectors: np.ndarray) -> np.ndarray:
    # Scaling first keeps the squares of very large and very small numbers finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def principal_axes(distinct: DataFrame) -> np.ndarray:
    """Leading principal directions of ``_SAMPLE`` vectors chosen by hash; they
    only decide how well distant blocks are told apart, never the links.  Wider
    vectors than those have no part in the axes beyond that width."""
    rows = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(_SAMPLE).toArrow()["vector"].to_pylist()
    width = max(map(len, rows), default=1)
    units = _units(np.array([r + [0.0] * (width - len(r)) for r in rows], float)) if rows else np.zeros((1, width))
    _, axes = np.linalg.eigh(np.cov(units, rowvar=False).reshape(width, width) if len(units) > 1 else np.eye(width))
    return axes[:, ::-1][:, :_AXES]


def compare(a: np.ndarray, b: np.ndarray, same: bool, least: float, a_counts: np.ndarray, b_counts: np.ndarray):
    """For two blocks of vectors: links of each vector (copies counted), and the
    index of the first vector of its group, over both blocks one after another."""
    n = len(a)
    a, b = _units(a), _units(b)
    near = np.empty((n, len(b)), bool)
    for i in range(0, n, _STRIP_ROWS):
        near[i:i + _STRIP_ROWS] = a[i:i + _STRIP_ROWS] @ b.T >= least
    if same:
        np.fill_diagonal(near, False)
    links = np.concatenate([near @ b_counts, np.zeros(len(b), np.int64) if same else a_counts @ near])
    group = np.arange(n + len(b))
    if same:
        group[n:] = group[:n]
    while True:
        right = np.minimum(group[n:], np.where(near, group[:n, None], n + len(b)).min(axis=0, initial=n + len(b)))
        left = np.minimum(group[:n], np.where(near, right, n + len(b)).min(axis=1, initial=n + len(b)))
        if same:
            left = right = np.minimum(left, right)
        new = np.concatenate([left, right])
        if (new == group).all():
            return links, group
        group = new


def _blocks(distinct: DataFrame, distance: float) -> DataFrame:
    """Blocks of vectors in grid order with their bounding boxes; ``number``
    counts the blocks of vectors with one label and width."""
    kind = distinct.schema["vector"].dataType.elementType
    dtype = "<f4" if isinstance(kind, T.FloatType) else "<f8"
    axes = principal_axes(distinct)
    columns = ["label", "width", "id", "copies", "data"]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby("width"):
                vectors = np.stack(rows["vector"].to_numpy())
                places = np.zeros((len(rows), _AXES))
                places[:, :axes.shape[1]] = _units(vectors.astype(float))[:, :len(axes)] @ axes[:width]
                out = rows[["label", "width", "id", "copies"]].assign(
                    data=[v.tobytes() for v in vectors.astype(dtype)], place=list(places))
                cells = np.floor(places / distance).astype(np.int32)
                yield out.assign(**{c: cells[:, i] for i, c in enumerate(_CELLS)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def block(rows: pd.DataFrame) -> dict:
            places = np.stack(rows["place"].to_numpy())
            return {"label": rows["label"].iloc[0], "width": rows["width"].iloc[0], "ids": rows["id"].to_numpy(),
                    "copies": rows["copies"].to_numpy(), "data": b"".join(rows["data"]),
                    **dict(zip(_LOW, places.min(axis=0))), **dict(zip(_HIGH, places.max(axis=0)))}

        rows = None
        for batch in batches:
            rows = batch if rows is None else pd.concat([rows, batch], ignore_index=True)
            done = []
            while len(rows):
                same = ((rows["label"] == rows["label"].iloc[0]) & (rows["width"] == rows["width"].iloc[0])).to_numpy()
                n = min(_BLOCK_ROWS, len(same) if same.all() else int(same.argmin()))
                if n == len(rows) and n < _BLOCK_ROWS:
                    break
                done.append(block(rows.iloc[:n]))
                rows = rows.iloc[n:]
            if done:
                yield pd.DataFrame(done)
        if rows is not None and len(rows):
            yield pd.DataFrame([block(rows)])

    id_type = distinct.schema["id"].dataType
    fields = {f.name: f for f in distinct.schema}
    projected = distinct.mapInPandas(project, T.StructType([
        fields["label"], T.StructField("width", T.IntegerType()), T.StructField("id", id_type),
        T.StructField("copies", T.LongType()), T.StructField("data", T.BinaryType()),
        T.StructField("place", T.ArrayType(T.DoubleType())), *(T.StructField(c, T.IntegerType()) for c in _CELLS)]))
    order = ["label", "width", *_CELLS, "id"]
    # Written first, as a range partitioning reads its input twice.
    ordered = cut_lineage(projected, "vector-cells").repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = ordered.mapInPandas(cut, T.StructType([
        fields["label"], T.StructField("width", T.IntegerType()), T.StructField("ids", T.ArrayType(id_type)),
        T.StructField("copies", T.ArrayType(T.LongType())), T.StructField("data", T.BinaryType()),
        *(T.StructField(c, T.DoubleType()) for c in _LOW + _HIGH)]))
    return cut_lineage(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def near_blocks(boxes: DataFrame, distance: float) -> DataFrame:
    """(a, b): pairs of blocks, each with itself too, that may hold vectors
    within ``distance``; found by going down a tree of sequence intervals."""
    keys = ["label", "width"]
    boxes = cut_lineage(boxes.withColumn("number", F.row_number().over(Window.partitionBy(*keys).orderBy("block")) - 1),
                        "block-boxes")
    last = boxes.agg(F.max("number")).first()[0] or 0
    levels = -(-int(last).bit_length() // _FANOUT)
    pairs = boxes.select(*keys).distinct().select(*keys, F.lit(0).alias("a"), F.lit(0).alias("b"))

    def side(level: int, name: str) -> DataFrame:
        part = F.shiftright("number", _FANOUT * level)
        grouped = boxes.groupBy(*keys, part.alias(name)).agg(
            *(F.min(c).alias(f"{name}_{c}") for c in _LOW), *(F.max(c).alias(f"{name}_{c}") for c in _HIGH))
        return grouped.withColumn(f"{name}_parent", F.shiftright(name, _FANOUT))

    for level in range(levels - 1, -1, -1) if levels else [0]:
        gap = lambda i: F.greatest(F.lit(0.0), F.col(f"b_low{i}") - F.col(f"a_high{i}"), F.col(f"a_low{i}") - F.col(f"b_high{i}"))
        square = sum((gap(i) * gap(i) for i in range(1, _AXES)), gap(0) * gap(0))
        above = pairs.select(*keys, F.col("a").alias("a_parent"), F.col("b").alias("b_parent"))
        pairs = cut_lineage(above.join(side(level, "a"), [*keys, "a_parent"]).join(side(level, "b"), [*keys, "b_parent"])
                            .where((F.col("a") <= F.col("b")) & (square <= (distance + _SLACK) ** 2))
                            .select(*keys, "a", "b"), "interval-pairs")
    numbered = boxes.select(*keys, "number", "block")
    for name in ("a", "b"):
        pairs = pairs.join(numbered.select(*keys, F.col("number").alias(name), F.col("block").alias(f"{name}_block")),
                           [*keys, name])
    return pairs.select(F.col("a_block").alias("a"), F.col("b_block").alias("b"))


def near_duplicates(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept): one row per vector.

    Two vectors are linked if their labels and widths are equal and their
    cosine, in double precision, is at least ``least`` (above 0).  Vectors that
    are null, zero or hold null or non-finite numbers, and those with a null
    label, have no links.  ``component_id`` is the smallest id reachable over
    links, ``kept`` marks the vector that has it.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = cut_lineage(
        source.where(usable & F.col("id").isNotNull()).groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn("width", F.size("vector")),
        "distinct-vectors")
    distance = float(np.sqrt(max(2 - 2 * least, 1e-12)))
    blocks = _blocks(distinct, distance)
    pairs = near_blocks(blocks.select("label", "width", "block", *_LOW, *_HIGH), distance)

    dtype = "<f4" if isinstance(source.schema["vector"].dataType.elementType, T.FloatType) else "<f8"
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    loaded = sides.join(blocks.select("block", "width", "ids", "copies", "data"), "block")

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [(np.frombuffer(r.data, dtype).reshape(-1, r.width).astype(float), np.asarray(r.copies, np.int64),
                  np.asarray(r.ids)) for r in rows.sort_values("block").itertuples()]
        same = len(parts) == 1
        (a, a_copies, a_ids), (b, b_copies, b_ids) = parts[0], parts[-1]
        counts, group = compare(a, b, same, least, a_copies, b_copies)
        ids = np.concatenate([a_ids, b_ids])
        linked = np.flatnonzero(counts)
        return pd.DataFrame({"node": ids[linked], "key": ids[group[linked]], "n": counts[linked]})

    id_type = source.schema["id"].dataType
    found = cut_lineage(loaded.groupBy("a", "b").applyInPandas(links, T.StructType([
        T.StructField("node", id_type), T.StructField("key", id_type), T.StructField("n", T.LongType())])), "vector-links")
    labels = connected_components(found.select("node", "key").distinct())
    totals = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = (distinct.join(totals, distinct["id"] == totals["node"], "left").drop("node")
              .join(labels.withColumnRenamed("label", "component"), F.col("id") == F.col("node"), "left")
              .select(distinct["label"].alias("group_label"), F.col("vector").alias("group_vector"),
                      (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", distinct["id"]).alias("component_id")))
    keyed = source.select("id", F.when(usable & F.col("id").isNotNull(), F.col("vector")).alias("vector"), "label")
    component = F.coalesce("component_id", "id")
    return keyed.join(groups, (F.col("label") == F.col("group_label")) & (F.col("vector") == F.col("group_vector")), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))
