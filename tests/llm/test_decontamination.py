from __future__ import annotations

import random
from itertools import combinations

import pytest

from landfall.llm import decontamination, queries
from landfall.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from landfall.sources.tables import local_table, read_tables
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    generate_words,
    use_small_buckets,
    with_conflicting_columns,
)


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "item_id long, text string")
    )


def overlaps_anywhere(text: str, item: str) -> bool:
    """Check whether a text overlaps a benchmark item by brute force over every alignment and window."""
    doc_words, item_words = text.split(), item.split()
    min_matches = max(min(13, len(item_words)), 8)
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            i
            for i, word in enumerate(item_words)
            if 0 <= i + offset < len(doc_words) and doc_words[i + offset] == word
        ]
        if any(
            last - first < 17
            for first, last in zip(matches, matches[min_matches - 1 :], strict=False)
        ):
            return True
    return False


def test_default_masks_tolerate_all_allowed_substitutions():
    scheme = SpacedSeeds()
    mask_placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in scheme.masks
        for start in range(scheme.window - len(mask) + 1)
    ]
    for substituted in combinations(
        range(scheme.window), scheme.window - scheme.min_matches
    ):
        assert any(positions.isdisjoint(substituted) for positions in mask_placements)
    assert min(map(len, scheme.masks)) <= scheme.min_item_words


@pytest.mark.parametrize("filter_bits", [1 << 28, 64])
def test_overlaps_match_brute_force_even_with_a_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(filter_bits)
    # Generate synthetic benchmark items, and texts that partially quote them at varying substitution rates.
    items, texts = [
        generate_words(rng, length) for length in (5, 8, 12, 13, 20, 40, 60, 200)
    ], []
    for _ in range(90):
        substitution_rate, quoted = (
            rng.choice([0, 0.1, 0.25, 0.4]),
            rng.choice(items)[rng.choice([0, 0, 3]) :],
        )
        perturbed = [
            word if rng.random() >= substitution_rate else "other" for word in quoted
        ]
        texts.append(
            generate_words(rng, rng.choice([0, 25]))
            + perturbed
            + generate_words(rng, rng.choice([0, 25]))
        )
    items, texts = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (items, texts)
    )
    with use_small_buckets(spark):
        actual = find_contamination(
            make_documents(spark, texts), make_benchmark(spark, items)
        ).collect()
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if overlaps_anywhere(text, item)
    }
    assert {
        (row.doc_id, overlap.item_id) for row in actual for overlap in row.overlaps
    } == expected
    assert {row.doc_id for row in actual if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }
    assert 20 < len(expected) < len(actual) == len(texts)


def test_detects_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    rng = random.Random(0)
    item = [f"é{i}" for i in range(20)]
    filler = generate_words(rng, 200_000)
    text = " ".join(filler) + " “" + ", ".join(item).upper() + "!”"
    (actual,) = find_contamination(
        make_documents(spark, [(1, text)]), make_benchmark(spark, [(4, " ".join(item))])
    ).collect()
    assert actual == (1, True, 1, 20, [(4, 200_000, 200_020, 20)])


def test_common_phrase_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    rng = random.Random(2)
    original_verify = decontamination._verify
    comparison_count = spark.sparkContext.accumulator(0)

    def verify_and_count(scheme, batches):
        for batch in original_verify(scheme, batches):
            comparison_count.add(len(batch))
            yield batch

    def generate_text_with_phrase() -> str:
        return " ".join(
            [
                *generate_words(rng, 20),
                "which of the following is the best",
                *generate_words(rng, 20),
            ]
        )

    monkeypatch.setattr(decontamination, "_verify", verify_and_count)
    items, texts = (
        [(i, generate_text_with_phrase()) for i in range(300)] for _ in range(2)
    )
    actual = find_contamination(
        make_documents(spark, [*texts, (300, items[7][1])]),
        make_benchmark(spark, items),
    ).collect()
    assert [
        (row.doc_id, overlap.item_id) for row in actual for overlap in row.overlaps
    ] == [(300, 7)]
    assert 0 < comparison_count.value < len(items) * len(texts) / 100


@pytest.mark.parametrize("window", [10, 33])
def test_rejects_window_incompatible_with_masks_or_sketch(window):
    with pytest.raises(ValueError, match="window"):
        SpacedSeeds(window=window)


def test_handles_nulls_and_duplicates_in_both_inputs(spark):
    item = " ".join(generate_words(random.Random(1), 15))
    docs = make_documents(
        spark, [(1, item), (1, item), (1, "clean"), (None, item), (2, None), (3, "")]
    )
    items = make_benchmark(spark, [(None, item), (None, item), (5, None), (6, "")])
    expected = [(1, 1), (1, 1), (1, 0), (None, 1), (2, 0), (3, 0)]
    assert_same_rows(
        find_contamination(docs, items).select("doc_id", "n_items").collect(), expected
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(), [(1, "clean"), (2, None), (3, "")]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a " * 20)])
        ).collect()
        == []
    )
    actual = find_contamination(
        make_documents(spark, [(1, "a " * 20)]), make_benchmark(spark, [])
    )
    assert actual.collect() == [(1, False, 0, 0, [])]


def test_job_flags_all_documents_containing_a_verbatim_item(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs, items = (
        df.collect() for df in read_tables(spark, data_dir, "documents", "benchmark")
    )
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, data_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < len(docs) / 20
    )
