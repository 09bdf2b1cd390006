"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
return a subset of ``docs`` with every column preserved, including extra ones. ``data_dir`` contains the Parquet tables
``documents``, ``labels`` and ``benchmark``. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import (
    Similarity,
    drop_contaminated,
    drop_exact_copies,
    drop_near_duplicates,
    mix_sources,
)
from landfall.llm.documents import stage
from landfall.llm.queries import fit_quality_model, tiered_weights
from landfall.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter with a quality classifier that uses documents labelled good as positives. Drops null and blank texts."""
    return fit_quality_model(docs, read_table(spark, data_dir, "labels")).drop_rejected(
        docs
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as an empty string."""
    return drop_exact_copies(docs)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on 5-word shingles). Keeps all blank texts."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing an exact or modified benchmark passage. Keeps null and blank texts."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_into_blocks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix sources, weighted 5, 2 and 1 in turn, into shards of 1024-word blocks with their texts and ``doc_ids``."""
    return mix_sources(docs, tiered_weights, share=1.0, max_repeats=3).blocks()


STAGES = [
    ("quality_filter", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
