from __future__ import annotations

import random
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import jaccard, join_near_duplicates, queries
from landfall.llm.components import connected_components
from landfall.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    suffix_overlap_bound,
)
from landfall.llm.tiling import TILE_SETS
from landfall.sources.tables import local_table, read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    generate_words,
    use_small_buckets,
    split_words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, size: int) -> frozenset[tuple]:
    words = split_words((text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, len(words) > 0))
    )


def brute_force(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = {doc_id: get_shingles(text, size) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in sets.items()
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate documents by repeatedly editing a few base texts, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 4, 12, 40, 70, 110, 400):
        variants = [generate_words(rng, length)]
        for _ in range(18):
            words, pos = list(rng.choice(variants)), rng.randrange(length)
            words[pos : pos + rng.randint(0, 1 + length // 40)] = rng.choices(
                variants[0], k=rng.randint(0, 2)
            )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [None, "", " ", None, "A b", "a\tB", "É x", "é x"]
    return list(zip(rng.sample(range(-50, 999), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_components_match_brute_force(spark, size, percent):
    rows = generate_near_duplicates(seed=size)
    with use_small_buckets(spark, **{TILE_SETS.key: 3}):
        actual = find_near_duplicates(
            make_documents(spark, rows), Similarity(size, percent)
        ).collect()
    assert_same_rows(actual, brute_force(rows, size, percent))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (1, 50)])
def test_edges_match_brute_force(spark, size, percent):
    rows = generate_near_duplicates(seed=size)
    sets = {doc_id: get_shingles(text, size) for doc_id, text in rows}
    set_ids = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set_ids.values()), 2)
    )
    expected = [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if 100 * overlap >= percent * union
    ]
    with use_small_buckets(spark, **{TILE_SETS.key: 3}):
        members, edges = join_near_duplicates(
            make_documents(spark, rows), Similarity(size, percent)
        )
    assert len(expected) > 100
    assert_same_rows(edges.collect(), expected)
    assert_same_rows(
        members.collect(),
        [
            (doc_id, len(shingles), set_ids.get(shingles, doc_id))
            for doc_id, shingles in sets.items()
        ],
    )


def test_duplicate_and_empty_documents_add_no_edges(spark):
    rows = [(None, "a b c"), (7, "a b"), (7, "a b"), (9, "B A"), (8, None), (5, "")]
    members, edges = join_near_duplicates(
        make_documents(spark, rows), Similarity(1, 60)
    )
    assert_same_rows(
        members.collect(),
        [(None, 3, None), (7, 2, 7), (7, 2, 7), (9, 2, 7), (8, 0, 8), (5, 0, 5)],
    )
    assert edges.collect() == [(7, None, 2 / 3)]


def test_final_verification_finds_all_components_without_pivots(spark, monkeypatch):
    verify = jaccard._verified
    rows = generate_near_duplicates(seed=9)

    def verify_without_pivots(candidates, sets, similarity, done=None):
        return verify(
            (
                candidates.filter("sets = 2")
                if "sets" in candidates.columns
                else candidates
            ),
            sets,
            similarity,
            done,
        )

    monkeypatch.setattr(jaccard, "_verified", verify_without_pivots)
    with use_small_buckets(spark, **{TILE_SETS.key: 2}):
        actual = find_near_duplicates(
            make_documents(spark, rows), Similarity(3, 90)
        ).collect()
    assert_same_rows(actual, brute_force(rows, 3, 90))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(10)]
    long_doc = [f"v{i}" for i in range(100_000)]
    texts = [
        words,
        words[:9],
        words[2:],
        long_doc,
        long_doc[:90_000],
        long_doc[:80_000],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    actual = (
        find_near_duplicates(make_documents(spark, rows), Similarity(1, 90))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 3, 5]


@pytest.mark.parametrize("first_pivots", ["good", "useless"])
def test_large_component_avoids_all_pairs_and_repeated_verification(
    spark, monkeypatch, first_pivots
):
    base = generate_words(random.Random(1), 300)
    variants = [
        " ".join([*base[:pos], f"new{pos}", *base[pos + 1 :]]) for pos in range(300)
    ]
    pairs, verify = [], jaccard._verified

    def verify_spy(candidates, sets, similarity, done=None):
        skip_candidates = done is None and first_pivots == "useless"
        verified = verify(
            candidates.limit(0) if skip_candidates else candidates,
            sets,
            similarity,
            done,
        )
        pairs.extend((bytes(row.a), bytes(row.b)) for row in verified.collect())
        return verified

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    actual = find_near_duplicates(
        make_documents(spark, enumerate(variants + variants[:1] * 300))
    ).collect()
    assert {row.component_id for row in actual} == {0}
    assert len(set(pairs)) == len(pairs) < 10 * len(variants)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (7, "a b c"),
        (7, "a b c"),
        (7, "other"),
        (9, "A B C"),
        (None, "alone"),
        (8, None),
    ]
    docs = make_documents(spark, rows)
    expected = [
        (None, 1, 7),
        (7, 1, 7),
        (7, 1, 7),
        (7, 1, 7),
        (9, 1, 7),
        (None, 1, None),
        (8, 0, 8),
    ]
    assert_same_rows(find_near_duplicates(docs).collect(), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text").collect(), [*rows[1:4], *rows[5:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
    assert [df.collect() for df in join_near_duplicates(make_documents(spark, []))] == [
        [],
        [],
    ]


@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)), st.integers(0, 3))
def test_suffix_filter_never_underestimates_overlap(set_a, set_b, depth):
    bound = suffix_overlap_bound(
        np.array(sorted(set_a)), np.array(sorted(set_b)), depth
    )
    assert len(set_a & set_b) <= bound <= min(len(set_a), len(set_b))


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(2).sample(range(100, 140), 40)
    edges = [
        *zip(range(40), range(1, 41), strict=True),
        *zip(shuffled, shuffled[1:], strict=False),
    ]
    edges += [(299, leaf) for leaf in range(200, 230)]
    roots = connected_components(local_table(spark, edges, "a long, b long")).collect()
    assert dict(roots) == {
        node: node // 100 * 100 for edge in edges for node in edge if node % 100
    }


def test_near_duplicates_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        queries.near_duplicates(spark, data_dir).collect(), brute_force(rows, 3, 90)
    )
