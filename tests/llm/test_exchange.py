"""Tests for behaviour shared by the three operators that shuffle packed blocks."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from landfall.llm import exchange, shingles, substring_dedup, suffix_dedup
from landfall.llm.documents import select_keyed_docs
from landfall.llm.minimizers import Minimizers
from tests.comparison import assert_same_rows
from tests.llm import test_substring_dedup, test_suffix_dedup
from tests.llm.corpus import (
    make_documents,
    generate_words,
    generate_overlapping_texts,
    use_small_buckets,
)

NO_SEEDS = np.empty(0, np.int64)
JOBS = {
    "suffixes": suffix_dedup._SuffixSorter(
        Minimizers(100, 24, NO_SEEDS), np.empty(0, "S24"), 1, 1000
    ),
    "windows": substring_dedup._WindowCounter(Minimizers(35, 5, NO_SEEDS), 1, 10_000),
    "shingles": shingles._ShingleCounter(3, 10_000, 1),
}
JOBS_OF_12_BUCKETS = {
    "suffixes": suffix_dedup._SuffixSorter(
        Minimizers(100, 24, NO_SEEDS), np.array(list("elr"), "S24"), 3, 1 << 20
    ),
    "windows": substring_dedup._WindowCounter(Minimizers(35, 5, NO_SEEDS), 12, 1 << 20),
    "shingles": shingles._ShingleCounter(3, 1 << 20, 12),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_combine_deduplicates_records_across_batches(job):
    text = " ".join(generate_words(random.Random(0), 200))
    batches = (
        pa.record_batch({"id": [doc_id], "text_hash": [0], "text": [text]})
        for doc_id in [*range(50), 0]
    )
    blocks = [
        block
        for batch in batches
        for bucket, block in job.scatter(batch, 1)
        if bucket is not None
    ]
    assert len(job.combine(blocks)[1].fields) == len(blocks[0].fields)


@pytest.mark.parametrize(
    ("buckets", "hops"),
    [(1, 1), (8192, 1), (8193, 2), (25_000_000, 2), (8192**2 + 1, 3)],
)
def test_each_hop_respects_max_fan_out(buckets, hops):
    buckets_per_hop = exchange.plan_buckets_per_hop(buckets, 8192)
    assert len(buckets_per_hop) == hops and buckets_per_hop[-1] == 1
    assert all(
        previous <= 8192 * current
        for previous, current in pairwise([buckets, *buckets_per_hop])
    )


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fanOut"):
        exchange.plan_buckets_per_hop(5, 1)


@pytest.mark.parametrize("job", JOBS_OF_12_BUCKETS.values(), ids=JOBS_OF_12_BUCKETS)
def test_two_step_partitioning_matches_single_step(job):
    ids, texts = zip(
        *sorted(
            (doc_id, text)
            for doc_id, text in generate_overlapping_texts(seed=4)
            if text
        ),
        strict=True,
    )
    batch = pa.record_batch({"id": ids, "text_hash": [0] * len(ids), "text": texts})

    def to_tuples(blocks: exchange.RoutedBlocks) -> list[tuple]:
        return [
            (bucket, block.fields.tolist(), block.payload)
            for bucket, block in blocks
            if bucket is not None
        ]

    coarse = [block for bucket, block in job.scatter(batch, 4) if bucket is not None]
    assert len(coarse) == 3
    assert to_tuples(
        fine for block in coarse for fine in job.split(block, 1)
    ) == to_tuples(job.scatter(batch, 1))


@pytest.mark.parametrize(("combine_from", "fan_out"), [(0, 8192), (8, 3), (0, 8)])
def test_combining_and_multi_hop_shuffle_preserve_results(
    spark, monkeypatch, combine_from, fan_out
):
    rows = generate_overlapping_texts(seed=5, count=90)
    docs = make_documents(spark, rows)
    frequencies = [
        df.collect()
        for df in shingles.count_shingle_frequencies(select_keyed_docs(docs), 3)
    ]
    monkeypatch.setattr(exchange, "_COMBINE_FROM_BUCKETS", combine_from)
    with use_small_buckets(
        spark, **{exchange.FAN_OUT.key: fan_out, exchange.MAX_TASKS.key: 5}
    ):
        assert_same_rows(
            suffix_dedup.remove_repeated_bytes(docs).collect(),
            test_suffix_dedup.brute_force(rows, 100),
        )
        assert_same_rows(
            test_substring_dedup.run_substring_dedup(spark, rows, 12),
            test_substring_dedup.brute_force(rows, 12),
        )
        for df, expected in zip(
            shingles.count_shingle_frequencies(select_keyed_docs(docs), 3),
            frequencies,
            strict=True,
        ):
            assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("fan_out", [8192, 4])
def test_task_retries_preserve_results(spark, fan_out):
    @udf("boolean")
    def fail_first_attempt(doc_id):
        assert doc_id % 7 or TaskContext.get().attemptNumber() > 0
        return True

    rows = generate_overlapping_texts(seed=6)
    with use_small_buckets(spark, **{exchange.FAN_OUT.key: fan_out}):
        actual = suffix_dedup.remove_repeated_bytes(
            make_documents(spark, rows).filter(fail_first_attempt("doc_id"))
        ).collect()
    assert_same_rows(actual, test_suffix_dedup.brute_force(rows, 100))
