"""The operators applied to a folder of corpus tables, with production parameters.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns
one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.llm import (collocations, html_text, language_id, line_dedup, mixing, packing, passages, quality_rules, simhash,
                         token_counts, variants, vectors)
from kinship.session import cut_lineage

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
PROMPT_TOKENS = 512


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The production tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(id_: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    found = html_text.extract_text(read_table(spark, tables_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that others repeat."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the fixed limits
    and the rules learned from the labelled documents that pass them."""
    measured = cut_lineage(quality_rules.statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rules = quality_rules.fit_rules(measured.where(~failed), read_table(spark, tables_dir, "labels"))
    return measured.select(F.col("id").alias("doc_id"), *quality_rules.STATISTICS, failed.alias("base_failed"),
                           (~failed & quality_rules.verdict(rules)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near duplicates and its group of them."""
    return vectors.near_duplicates(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the training mix takes each document, in words."""
    drawn = mixing.draw(read_table(spark, tables_dir, "documents"))
    return drawn.select(F.col("id").alias("doc_id"), "size", "source", "source_size", "target",
                        (F.col("size") * F.size("shards")).alias("taken"), "shards")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a prompt."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > PROMPT_TOKENS).alias("over_limit"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_path(), 0, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit_languages(docs, learn_from=~held_out(F.col("doc_id")))
    found = language_id.identify(docs, model)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    left = passages.remove_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word of the documents with the more frequent word that it misspells."""
    return variants.spelling_variants(read_table(spark, tables_dir, "documents"))


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
