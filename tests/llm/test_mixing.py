from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import queries
from landfall.llm.mixing import mix_sources
from landfall.llm.mixing_schedule import Schedule, allocate_capped_budget, permute
from landfall.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, split_words


def generate_numbered_corpus() -> list[tuple]:
    """Generate synthetic documents in which each word encodes its document ID and position."""
    rng = random.Random(0)
    sources = ["big"] * 60 + ["Small"] * 3 + [None] * 12
    return [
        (
            doc_id,
            " ".join(
                f"{doc_id}:{pos}" for pos in range(rng.choice([0, 1, 9, 40, 150]))
            ),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_within_caps():
    targets = allocate_capped_budget(
        np.array([10, 100, 890, 0, 50]), np.array([5.0, 2, 1, 5, 0]), 1000, 3
    )
    assert targets.tolist() == [30, 300, 670, 0, 0]
    assert allocate_capped_budget(
        np.array([1, 2]), np.array([1.0, 1]), 100, 3
    ).tolist() == [3, 6]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000, 4097])
def test_permutations_are_bijective_and_differ_by_key(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or (first == second).mean() < 0.2


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 200), st.floats(0, 3)), min_size=1, max_size=5),
    st.integers(1, 30),
)
def test_shard_word_counts_sum_to_source_targets(sources, block_words):
    sizes, targets = np.array(
        [(size, int(size * repeats)) for size, repeats in sources]
    ).T
    schedule = Schedule(sizes, targets, block_words, 16, seed=3)
    sampled = np.zeros(len(sizes), int)
    seen = []
    for shard in range(schedule.shards):
        slots = schedule.slots(shard)
        assert len(slots["slot"]) == 16 or shard == schedule.shards - 1
        assert (slots["n_words"] > 0).all()
        assert (
            slots["block"] * block_words + slots["n_words"] <= sizes[slots["source_no"]]
        ).all()
        np.add.at(sampled, slots["source_no"], slots["n_words"])
        seen += zip(slots["source_no"], slots["epoch"], slots["block"], strict=True)
    assert sampled.tolist() == targets.tolist() and len(set(seen)) == len(seen)


def test_shard_counts_match_multinomial_moments_at_trillion_word_scale():
    sizes = np.array([3, 1]) * 10**13
    counts = [
        Schedule(sizes, sizes, 1024, 400, seed=1).counts(shard * 9973)[0][0]
        for shard in range(300)
    ]
    assert np.mean(counts) == pytest.approx(300, abs=2) and np.var(
        counts
    ) == pytest.approx(75, rel=0.3)


def test_block_contents_match_reported_usage(spark, both_plans):
    rows = generate_numbered_corpus()
    weights = {"big": 1, "Small": 5, None: 1}
    mixture = mix_sources(
        make_documents(spark, rows, "source string"),
        weights,
        block_words=32,
        shard_blocks=10,
    )
    blocks = mixture.blocks().collect()
    usage = mixture.usage().collect()
    word_counts = Counter()
    words_by_source = Counter()
    for block in blocks:
        assert (
            block.n_words == sum(len(split_words(text)) for text in block.texts) <= 32
        )
        words_by_source[block.source] += block.n_words
        for doc_id, text in zip(block.doc_ids, block.texts, strict=True):
            assert text in rows[doc_id][1] and rows[doc_id][2] == block.source
            word_counts.update(split_words(text))
    assert sorted(block.shard * 10 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        sum(block.n_words < 32 for block in blocks) <= 3 * len(weights)
        and max(word_counts.values()) == 3
    )
    assert words_by_source == {
        row.source: round(row.target) for row in mixture.sources.collect()
    }
    words_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert_same_rows(
        [(row.doc_id, row.taken) for row in usage],
        [(doc_id, words_by_doc[doc_id]) for doc_id, *_ in rows],
    )


def test_seed_determines_mixture_regardless_of_partitioning(spark):
    docs = make_documents(spark, generate_numbered_corpus(), "source string")

    def collect_spans(df, seed):
        return set(
            mix_sources(
                df, queries.tiered_weights, 0.5, block_words=16, seed=seed
            ).spans.collect()
        )

    assert (
        collect_spans(docs, 1)
        == collect_spans(docs.coalesce(1), 1)
        != collect_spans(docs, 2)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, None, "s"),
        (3, " ", "t"),
        (4, "w " * 300_000, "s"),
    ]
    mixture = mix_sources(
        make_documents(spark, rows, "source string"), {"s": 1, "t": 1}, share=2
    )
    expected = [
        (1, 2, 4),
        (1, 2, 4),
        (None, 1, 2),
        (2, 0, 0),
        (3, 0, 0),
        (4, 300_000, 600_000),
    ]
    assert_same_rows(
        mixture.usage().select("doc_id", "size", "taken").collect(), expected
    )
    word_counts = Counter(
        word
        for block in mixture.blocks().collect()
        for text in block.texts
        for word in text.split()
    )
    assert word_counts == {"a": 4, "b": 4, "c": 2, "w": 600_000}


def test_empty_input_returns_empty_mixture(spark):
    mixture = mix_sources(
        make_documents(spark, [], "source string"), queries.tiered_weights
    )
    assert mixture.usage().collect() == mixture.blocks().collect() == []


def test_source_mix_query_matches_source_weights(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.source_mix(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.size == len(split_words(row.text)) and row.taken <= 3 * row.size
        for row in rows
    )
    sources = sorted({row.source for row in rows})
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    for source, weight in zip(sources, weights, strict=True):
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(
            sum(row.size for row in rows) * weight / sum(weights)
        )
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
