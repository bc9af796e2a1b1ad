"""The operators of this subpackage applied to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.byte_pairs import encode_byte_pairs, read_tokenizer
from ledgerloom.llm.chat_rotation import rotate_perspectives
from ledgerloom.llm.language_model import score_documents
from ledgerloom.llm.near_duplicates import group_near_duplicates
from ledgerloom.llm.nearest_vectors import nearest_vectors
from ledgerloom.llm.page_text import extract_page_text
from ledgerloom.llm.pieces import encode_and_restore, read_model
from ledgerloom.llm.quality import apply_quality_rules
from ledgerloom.llm.repeated_passages import remove_repeated_passages
from ledgerloom.llm.source_mixing import mix_sources
from ledgerloom.llm.token_alignment import align_tokens
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = apply_quality_rules(_table(spark, source, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """The documents mixed to source shares that grow with the square root
    of a source's size, in random order."""
    return mix_sources(_table(spark, source, "documents"))


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return encode_and_restore(_table(spark, source, "documents"), read_model())


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(_table(spark, source, "documents"))


def documents_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a
    digest of the words that stay."""
    cut = remove_repeated_passages(_table(spark, source, "documents").select("doc_id", "text"))
    space = " \t\n\x0b\f\r"
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(space)), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def conversation_views(spark: SparkSession, source: str) -> DataFrame:
    """Every conversation rendered from the view of each participant."""
    return rotate_perspectives(_table(spark, source, "conversations"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest_vectors(_table(spark, source, "embeddings"), F.col("vec_id") % 50 == 0)


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    return extract_page_text(_table(spark, source, "pages"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of
    the labelled ones; the rest are held out."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    letters, telling = fit_toxicity(docs, _table(spark, source, "labels"), ~held_out)
    return score_toxicity(docs, letters, telling).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of
    them; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_documents(_table(spark, source, "documents").select("doc_id", "text"), ~held_out)
    return scored.withColumn("held_out", held_out)


def byte_pair_documents(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's byte-pair token ids and of the text that
    they decode to."""
    texts = _table(spark, source, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = encode_byte_pairs(texts, read_tokenizer(), packed=True, decoded_col="decoded")
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, source: str) -> DataFrame:
    """How the byte-pair and piece tokens of every document meet."""
    return align_tokens(_table(spark, source, "documents"), read_tokenizer(), read_model())[0]
