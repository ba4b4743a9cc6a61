"""Removal of lines that many documents share.

Line hashes are range-partitioned and sorted by document and position within
each hash, so one pass over a partition sees the first occurrence of a line
and counts its documents.  What comes back are keep bitmaps per document, in
64-line words and only for words from which a line goes; texts never take part
in the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.session import cut_lineage

#: The six ASCII white-space characters.
_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: One line's documents are counted in so many separate groups before they are added up.
_SLICES = 256


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def _version(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                 min_docs: int = 3) -> DataFrame:
    """(id, version, keep, n_dropped) of the documents that lose lines.

    A line's key is the line without ASCII white space at both ends and with
    A-Z lower-cased.  Keys of at least ``min_chars`` code points that occur in
    at least ``min_docs`` documents stay only in the largest id that has them.
    ``keep`` maps a 64-line word to its bits, set for lines that stay; a word
    that is absent stays whole.  ``version`` is a hash of the text, which tells
    apart rows with equal ids; those count as one document.  A null id counts
    as one document below all others.
    """
    key = F.translate(F.trim(F.col("line"), F.lit(_BLANKS)), _UPPER, _UPPER.lower())
    lines = (docs.select(F.col(id_col).alias("id"), _version(F.col(text_col)).alias("version"),
                         F.posexplode(_lines(F.col(text_col))).alias("position", "line"))
             .select("id", "version", "position", key.alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select("id", "version", "position", F.xxhash64("key").alias("hash"), F.hash("key").alias("check")))
    lines = cut_lineage(lines, "line-hashes")

    group = ["hash", "check", "slice"]
    ordered = Window.partitionBy(*group).orderBy(F.desc("id"), "position")
    first = F.row_number().over(ordered) == 1
    streamed = (lines.withColumn("slice", F.pmod(F.hash("id"), F.lit(_SLICES)))
                .repartitionByRange(*group)
                .select("hash", "check", "id", (first | ~F.col("id").eqNullSafe(F.lag("id").over(ordered))).alias("new")))
    shared = (streamed.where("new").groupBy("hash", "check")
              .agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("hash", "check", "keeper"))

    dropped = lines.join(shared, ["hash", "check"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    bit = F.expr("shiftleft(1L, position % 64)")
    words = (dropped.groupBy("id", "version", F.expr("position div 64").cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("gone")))
    return words.groupBy("id", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("gone")))).alias("keep"),
        F.sum(F.bit_count("gone")).cast("long").alias("n_dropped"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, kept_text, n_lines, n_dropped): each document as the struct ``row``
    with the text that its bitmap leaves.  A null text is one empty line."""
    left = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"),
                       _version(F.col(text_col)).alias("row_version"))
    on = left["row_id"].eqNullSafe(bitmaps["id"]) & (left["row_version"] == bitmaps["version"])
    lines = _lines(F.col("row")[text_col])
    top = F.array_max(F.map_keys("keep"))
    words = F.transform(F.sequence(F.lit(0), top), lambda w: F.coalesce(F.element_at(F.col("keep"), w), F.lit(-1).cast("long")))

    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.get(F.col("words"), F.shiftright(i, 6)), F.lit(-1).cast("long"))
        return F.getbit(word, i % 64) == 1

    text = F.col("row")[text_col].cast("string")
    return (left.join(bitmaps, on, "left")
            .withColumn("words", F.when(F.col("keep").isNotNull(), words))
            .select("row", F.when(F.col("keep").isNull(), F.coalesce(text, F.lit("")))
                    .otherwise(F.array_join(F.filter(lines, stays), "\n")).alias("kept_text"),
                    F.size(lines).cast("long").alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")))
