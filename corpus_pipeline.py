"""Prepare the documents of a corpus for training, in five stages.

Each stage takes (spark, docs, source), where ``docs`` is what the stage
before it kept, and returns the documents it keeps; the last one returns
their token ids. ``run`` writes every stage's result to the shared folder and
reads it again, so that a lost executor replays one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.near_duplicates import group_near_duplicates
from ledgerloom.llm.pieces import encode_and_restore, read_model
from ledgerloom.llm.quality import apply_quality_rules
from ledgerloom.llm.repeated_passages import remove_repeated_passages
from ledgerloom.llm.source_mixing import mix_sources
from ledgerloom.plans.versions import write_version
from ledgerloom.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return apply_quality_rules(docs).where("kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id.

    Rows are told apart by a key of their own, since ids may be null or
    repeated. The keys are written first, so that every later read sees the
    same ones.
    """
    keyed = docs.withColumn("_row", F.monotonically_increasing_id())
    keyed = write_version(keyed, run_folder(spark, "near_duplicate_rows"), "rows")
    groups = group_near_duplicates(keyed, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = keyed.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without the passages they share; emptied ones go."""
    cut = remove_repeated_passages(docs).where("n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents repeated to their source's target weight, in random order."""
    return mix_sources(docs).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_and_restore(docs, read_model())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("pieces", tokens),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents in ``source``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = write_version(stage(spark, docs, source), folder, name.replace(" ", "_"))
    return docs
