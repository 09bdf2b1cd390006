from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import queries
from landfall.llm.loser_tree import front_decode, merge_runs
from landfall.llm.suffix_dedup import MAX_RANGES, remove_repeated_bytes
from landfall.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    generate_words,
    generate_overlapping_texts,
    use_small_buckets,
)

RUNS = st.lists(
    st.lists(st.text("ab\0", max_size=6).map(str.encode), min_size=1).map(sorted),
    min_size=1,
    max_size=9,
)


def lcp_array(strings: list[bytes]) -> list[int]:
    return [len(os.path.commonprefix(pair)) for pair in pairwise([b"", *strings])]


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(data), sum(removal_mask), spans, retained))
    return results


@given(RUNS)
def test_loser_tree_returns_sorted_order_and_lcp_array(runs):
    strings = [string for run in runs for string in run]
    lcps = [lcp for run in runs for lcp in lcp_array(run)]
    order, merged_lcps = merge_runs(strings, lcps, [0, *accumulate(map(len, runs))])
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert merged_lcps == lcp_array(sorted(strings))


def test_loser_tree_reads_common_prefix_once_per_run():
    reads = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    runs = [
        [b"p" * 500 + bytes([value]) for value in range(run, 200, 4)]
        for run in range(4)
    ]
    lcps = [lcp for run in runs for lcp in lcp_array(run)]
    merge_runs(
        [TrackedBytes(string) for run in runs for string in run],
        lcps,
        [0, 50, 100, 150, 200],
    )
    assert reads.count(0) == reads.count(499) == 2 * (len(runs) - 1)


def test_front_decode_restores_shared_prefixes():
    assert front_decode(b"abcdb", [0, 2, 3, 0], [3, 3, 3, 1]) == [
        b"abc",
        b"abd",
        b"abd",
        b"b",
    ]


@pytest.mark.parametrize(
    ("length", "ranges"),
    [(100, 1000), (100, 2), (31, 1000), (2, 1000), (1, 1000), (300, 1000)],
)
def test_removal_matches_brute_force(spark, length, ranges):
    rows = generate_overlapping_texts(seed=length + ranges)
    with use_small_buckets(spark, **{MAX_RANGES.key: ranges}):
        actual = remove_repeated_bytes(make_documents(spark, rows), length).collect()
    assert_same_rows(actual, brute_force(rows, length))


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=300))
    rows = [(1, text), (2, text[:99]), (3, text[99:198]), (4, f"<{text[50:150]}>")]
    actual = remove_repeated_bytes(make_documents(spark, rows).coalesce(1)).collect()
    assert {row.doc_id: row.n_removed for row in actual} == {1: 0, 2: 0, 3: 0, 4: 100}


def test_long_texts_are_not_truncated(spark):
    text = " ".join(generate_words(random.Random(1), 60_000))
    rows = [
        (1, text + text[-150:]),
        (2, "z" * 300_000),
        (3, text[65_000:66_000] + "!" + text[-400:]),
    ]
    assert_same_rows(
        remove_repeated_bytes(make_documents(spark, rows)).collect(),
        brute_force(rows, 100),
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text, other = (" ".join(generate_words(random.Random(seed), 40)) for seed in (2, 3))
    rows = [(None, text), *[(5, text)] * 7, (5, other)]
    actual = (
        remove_repeated_bytes(make_documents(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert_same_rows(
        actual, [(None, b""), *[(5, text.encode())] * 7, (5, other.encode())]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).collect() == []


def test_repeated_bytes_query_returns_digests_of_retained_bytes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*row, len(spans), hashlib.sha256(retained).hexdigest())
        for *row, spans, retained in brute_force(rows, 100)
    ]
    assert_same_rows(queries.repeated_bytes(spark, data_dir).collect(), expected)
