from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from landfall.llm import queries
from landfall.llm.crf import forward_backward
from landfall.llm.language_id import LanguageModel
from landfall.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo mi ne zy wo",
    "cc": "да не по ра ст ов",
}


def generate_words(lang: str, count: int, rng: random.Random) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(generate_words(lang, 80, rng)), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 80)
    ]
    edge_cases = [
        (None, "kasu", "aa"),
        (900, None, "none"),
        (901, "123", "digits"),
        (902, "zywo", None),
        rows[0],
    ]
    return LanguageModel.fit(make_documents(spark, rows + edge_cases, "lang string"))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 5, 3])
    scores = 3 * rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, length in zip(np.cumsum(lengths) - lengths, lengths, strict=True):
        paths, positions = [
            list(path) for path in product(range(3), repeat=length)
        ], np.arange(start, start + length)
        transition_scores = [
            sum(transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        weights = np.exp(
            np.add([scores[positions, path].sum() for path in paths], transition_scores)
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
    actual = forward_backward(scores, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_context_disambiguates_words_in_code_switched_text(spark, model):
    rng = random.Random(1)
    expected = [
        (word, lang)
        for lang in ["aa", "bb", "cc", "bb", "aa", "cc"] * 5
        for word in generate_words(lang, 25, rng)
    ]
    (actual,) = model.label_words(
        make_documents(spark, [(1, ", ".join(word.title() for word, _ in expected))])
    ).collect()
    assert [word.word for word in actual.words] == [word for word, _ in expected]
    assert (
        np.mean(
            [
                word.lang == lang
                for word, (_, lang) in zip(actual.words, expected, strict=True)
            ]
        )
        > 0.93
    )
    assert (model.chain.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = " ".join(
        generate_words("aa", 60_000, rng) + generate_words("cc", 140_000, rng)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € … 😀"),
        (None, "данепо"),
        (5, "zywo wozy"),
        (5, "zywo wozy"),
        (6, long_text),
    ]
    actual = model.identify(
        make_documents(spark, [*rows, (7, "ов" * 100_000)])
    ).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "cc"),
        (5, "bb"),
        (5, "bb"),
        (6, "cc"),
        (7, "cc"),
    ]
    assert model.languages == tuple(SYLLABLES)
    assert_same_rows([row[:2] for row in actual], expected)
    scores = {row.doc_id: row.score for row in actual}
    assert (
        scores[1] == scores[3] == 0
        and scores[6] == pytest.approx(0.7, abs=0.01)
        and 0.99 < scores[7] <= 1
    )


def test_handles_empty_input_and_training_data(spark, model):
    assert model.identify(make_documents(spark, [])).collect() == []
    empty_model = LanguageModel.fit(make_documents(spark, [], "lang string"))
    assert empty_model.identify(make_documents(spark, [(1, "kalo")])).collect() == [
        (1, "und", 0.0, 0)
    ]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    mislabelled = docs.withColumn("lang", when(held_out, "xx").otherwise(col("lang")))
    mislabelled.write.parquet(f"{tmp_path}/documents.parquet")
    actual = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs.withColumn("fold", held_out), "doc_id")
        .collect()
    )
    assert len(actual) == docs.count() and all(
        row.held_out == row.fold and row.lang_pred != "xx" for row in actual
    )
    assert np.mean([row.lang_pred == row.lang for row in actual if row.held_out]) > 0.98
