from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, unhex

from landfall.errors import TableLayoutError
from landfall.llm import queries
from landfall.llm.exact_dedup import DigestIndex, drop_exact_copies, find_exact_copies
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import make_documents

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def open_index(
    site, table: str = "digests", folder: str = "the index", buckets: int = 4
) -> DigestIndex:
    return DigestIndex.open(
        site.spark, site.workspace.table_name(table), str(site.root / folder), buckets
    )


@pytest.mark.parametrize("steps", [1, 3])
def test_keeps_largest_id_among_exact_duplicates(spark, steps):
    long_text = "x" * 3_000_000
    rows = [
        (1, "a"),
        (9, "a"),
        (4, "a"),
        (2, "A"),
        (3, "a "),
        (5, None),
        (6, ""),
        (7, long_text),
        (8, long_text + "y"),
    ]
    actual = find_exact_copies(make_documents(spark, rows), steps=steps)
    expected = [
        (1, 9, 3, False),
        (4, 9, 3, False),
        (9, 9, 3, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]
    assert_same_rows(
        actual.select(RESULT_COLUMNS).collect(),
        expected + [(doc_id, doc_id, 1, True) for doc_id in (2, 3, 7, 8)],
    )
    digests = {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text in rows
    }
    assert dict(actual.select("doc_id", "text_sha256").collect()) == digests


def test_index_reopens_under_new_table_name_and_batch_replay_is_idempotent(site):
    find_exact_copies(
        make_documents(site.spark, [(1, "old"), (2, "old")]), open_index(site)
    )
    next_batch = make_documents(site.spark, [(7, "old"), (8, "new")])
    reopened_index = open_index(site, "reopened")
    for _ in range(2):
        actual = (
            find_exact_copies(next_batch, reopened_index)
            .select(RESULT_COLUMNS)
            .collect()
        )
        assert_same_rows(actual, [(7, 2, 1, False), (8, 8, 1, True)])
        assert site.rows("keep_id", table="reopened") == [2, 8]


def test_index_lookup_uses_sort_merge_join_without_shuffling_index(site):
    index = open_index(site)
    digests = site.spark.range(100).select(
        col("id").alias("doc_id"), unhex(F.hex("id")).alias("digest")
    )
    index.admit(digests.filter("doc_id < 60"))
    unseen_df = index.unseen(digests)
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert "Exchange" not in plan[plan.rindex("Sort [") :]
    assert unseen_df.count() == 40 and len(site.files("digests")) <= index.buckets + 1


def test_open_index_rejects_mismatched_bucket_count_or_location(site):
    open_index(site)
    with pytest.raises(TableLayoutError, match="has 4 buckets, not 3"):
        open_index(site, "reopened", buckets=3)
    with pytest.raises(TableLayoutError, match="exists"):
        open_index(site, folder="elsewhere")
    assert not site.spark.catalog.tableExists(site.workspace.table_name("reopened"))


def test_index_copy_has_one_file_per_bucket_and_preserves_all_digests(site):
    index = open_index(site)
    find_exact_copies(
        make_documents(site.spark, [(i, str(i)) for i in range(60)]), index, steps=3
    )
    index_copy = index.copy_to(
        site.workspace.table_name("copy"), str(site.root / "copy"), buckets=3
    )
    assert index_copy.entries().select(input_file_name()).distinct().count() == 3
    actual = find_exact_copies(
        make_documents(site.spark, [(100 + i, str(i)) for i in range(61)]), index_copy
    )
    assert sorted(row.keep_id for row in actual.collect()) == [*range(60), 160]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (-3, "a"),
        (None, "b"),
        (None, "b"),
        (5, "c"),
        (5, "c"),
        (4, "c"),
        (5, "d"),
    ]
    docs = make_documents(spark, rows)
    expected = [
        (None, -3, 2, False),
        (-3, -3, 2, True),
        (None, None, 2, True),
        (5, 5, 3, True),
        (4, 5, 3, False),
    ]
    assert_same_rows(
        find_exact_copies(docs, steps=2).select(RESULT_COLUMNS).collect(),
        [*expected, (5, 5, 1, True)],
    )
    deduplicated_df = drop_exact_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(-3, "a"), (None, "b"), (5, "c"), (5, "d")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_copies(make_documents(spark, []), steps=2).collect() == []


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), queries.EXACT_COPIES_SQL, data_dir
    )
