"""Jobs that run each operator on a full table from a directory of Parquet tables. All take ``(spark, data_dir)``.

Where an operator returns text, these jobs output its digest so that runs are cheap to compare.
"""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, regexp_replace, sha2, size, trim

from landfall.llm.decontamination import find_contamination
from landfall.llm.documents import sample_distinct_rows, stage
from landfall.llm.exact_dedup import find_exact_copies
from landfall.llm.html_text import extract_main_text
from landfall.llm.jaccard import Similarity, find_near_duplicates
from landfall.llm.language_id import LanguageModel
from landfall.llm.mixing import mix_sources
from landfall.llm.quality import ACCEPT_THRESHOLD, MAX_EXAMPLES, QualityModel
from landfall.llm.substring_dedup import remove_repeated_windows
from landfall.llm.suffix_dedup import remove_repeated_bytes
from landfall.operators.joins import broadcast_if_few
from landfall.sources.tables import read_table, read_tables

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_REGEX = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring and report removal statistics per document."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=100
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate contamination in each document, where 13 of 17 consecutive words match a benchmark item."""
    return find_contamination(*read_tables(spark, data_dir, "documents", "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds (``held_out``) excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "n_switches"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of four folds (``held_out``) excluded from training."""
    docs, labels_df = read_tables(spark, data_dir, "documents", "labels")
    is_held_out = _is_in_fold(2, of=4)
    scores_df = fit_quality_model(docs.filter(~is_held_out), labels_df).score(docs)
    predicted = (col("score") >= ACCEPT_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication, loading all documents into a new index in two steps."""
    return find_exact_copies(read_table(spark, data_dir, "documents"), steps=2).drop(
        "n_rows"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of duplicated 35-word passages and report removal statistics per document."""
    deduped_df = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = trim(regexp_replace("kept", _IRREGULAR_WHITESPACE_REGEX, " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, percent=90),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words used per document in a corpus-sized mixture that includes each document at most three times."""
    return mix_sources(
        read_table(spark, data_dir, "documents"),
        tiered_weights,
        share=1.0,
        max_repeats=3,
    ).usage()


def fit_quality_model(
    docs: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a quality model, using documents with a ``quality`` label of 1 as positives and all documents as unlabelled.

    Positives are sampled by ID to avoid shuffling document text in the join with the labels.
    """
    positive_ids_df = (
        labels_df.filter(col("quality") == 1)
        .select("doc_id")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_ids_df = stage(
        sample_distinct_rows(positive_ids_df, max_examples), "trusted"
    )
    trusted_df = docs.join(
        broadcast_if_few(sampled_ids_df, max_examples), "doc_id", "left_semi"
    )
    return QualityModel.fit(trusted_df, docs, max_examples=max_examples)


def tiered_weights(sources: list[str | None]) -> list[int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
