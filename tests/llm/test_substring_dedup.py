from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import queries
from landfall.llm.documents import select_keyed_docs
from landfall.llm.minimizers import Minimizers, find_common_seeds, sample_for_planning
from landfall.llm.substring_dedup import remove_repeated_windows
from landfall.llm.words import Words, hash_ngrams
from landfall.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    generate_words,
    generate_overlapping_texts,
    use_small_buckets,
    split_words,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized
        for i in range(len(words) - window + 1)
    )
    results = []
    for doc_id, words in tokenized:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[tuple(words[i : i + window])] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + window)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


def run_substring_dedup(spark, rows: list[tuple], window: int = 35) -> list[tuple]:
    results = remove_repeated_windows(make_documents(spark, rows), window).collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in results
    )
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept))
        for row in results
    ]


@pytest.mark.parametrize("window", [35, 8, 3, 1])
def test_removal_matches_brute_force(spark, window):
    rows = generate_overlapping_texts(seed=window)
    with use_small_buckets(spark):
        assert_same_rows(
            run_substring_dedup(spark, rows, window), brute_force(rows, window)
        )


def test_matching_ignores_whitespace_differences_and_output_preserves_layout(spark):
    rows = [
        (1, "Title\n\na b c\nEnd\tof it "),
        (2, "a\t\tb\r\nc"),
        (3, "A b c"),
        (4, "a b c"),
    ]
    actual = (
        remove_repeated_windows(make_documents(spark, rows), window=3)
        .select("doc_id", "kept")
        .collect()
    )
    assert_same_rows(actual, [(1, "Title\n\nEnd\tof it "), (2, ""), rows[2], rows[3]])


def test_long_texts_and_words_are_not_truncated(spark):
    words = generate_words(random.Random(1), 150_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[-35:])),
        (3, "w" * 1_500_000),
        (4, " ".join(words[:34])),
    ]
    assert_same_rows(run_substring_dedup(spark, rows), brute_force(rows, 35))


def test_duplicate_rows_count_as_one_document_and_ids_may_be_null_or_non_unique(spark):
    first, second = (generate_words(random.Random(seed), 40) for seed in (2, 3))
    rows = [
        *[(5, " ".join(first))] * 7,
        (5, " ".join(second)),
        (None, " ".join(second)),
    ]
    assert_same_rows(
        run_substring_dedup(spark, rows),
        [*[(5, 40, 0, first)] * 7, (5, 40, 40, []), (None, 40, 40, [])],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []


def test_minimizers_avoid_common_seeds_to_prevent_skew(spark):
    rng = random.Random(4)
    phrase = generate_words(rng, 30)
    texts = [
        " ".join(generate_words(rng, 40) + phrase + generate_words(rng, 40))
        for _ in range(200)
    ]

    def compute_seeds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(column)
        return hash_ngrams(words.hashes(), range(5)).astype(np.uint32), words.borders

    def get_max_group_size(common_seeds: np.ndarray) -> int:
        seeds, offsets = compute_seeds(pa.array(texts))
        return max(
            Counter(
                seeds[Minimizers(35, 5, common_seeds).stretches(seeds, offsets).anchor]
            ).values()
        )

    common_seeds = find_common_seeds(
        sample_for_planning(
            select_keyed_docs(make_documents(spark, enumerate(texts))), buckets=5
        ),
        compute_seeds,
    )
    assert (
        get_max_group_size(common_seeds) < 10
        and get_max_group_size(common_seeds[:0]) > 150
    )


def test_repeated_passages_query_returns_digests_of_retained_text(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*row, hashlib.sha256(" ".join(retained).encode()).hexdigest())
        for *row, retained in brute_force(rows, 35)
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir).collect(), expected)
