"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps, with the columns it was given; the last
returns the place of every document piece in the training sequences.  Between
stages the documents are written as a table and read again, so that a lost
machine costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.llm import language_id, line_dedup, mixing, packing, queries, simhash
from kinship.session import cut_lineage

#: Below this part of its words in any one language, a document is a jumble.
#: Short texts and texts in two languages stay well above it.
LEAST_PART = 1 / 3


def with_text(row: str, columns: list[str], text: str) -> list:
    """The columns of the struct ``row`` with ``text`` and its length put in."""
    new = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return [(new[c] if c in new else F.col(row)[c]).alias(c) for c in columns]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str, languages: Collection[str] | None = None,
                   least: float = LEAST_PART) -> DataFrame:
    """Keeps documents in one of ``languages`` (None: any that the labelled texts
    teach) whose words belong to it with a mean probability of ``least`` or more.

    So null texts, texts without letters and jumbles of languages go.  Without
    any labelled text there is no language to tell, and all texts with letters
    stay, unless certain languages are asked for."""
    model = language_id.fit_languages(docs)
    if not model.languages and languages is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    wanted = F.col("lang_pred").isin(list(model.languages if languages is None else languages)) & (F.col("score") >= least)
    rejected = found.where(~wanted).select("id").distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["id"]), "left_anti")


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that other documents repeat, and documents left without a word."""
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.where(F.col("kept_text").rlike(mixing.WORD)).select(*with_text("row", docs.columns, "kept_text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    found = cut_lineage(simhash.near_duplicates(docs), "near-duplicates")
    stays = found.where(F.col("id").eqNullSafe(F.col("component_id"))).select("id").distinct()
    return docs.join(stays, docs["doc_id"].eqNullSafe(stays["id"]), "left_semi")


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draws the mix of sources; a document taken twice is two rows."""
    return mixing.mixed(docs, mixing.draw(docs))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the tokens of the documents into training sequences."""
    pieces = packing.token_pieces(docs, queries.tokenizer_path(), 0, queries.SEQUENCE_TOKENS)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", known_language),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, over the table ``documents``."""
    docs = queries.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
