from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.arrays import split_batch_by_bytes
from landfall.llm.words import Words
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("aaab\0é \x1c \t\n\x0b", max_size=40), min_size=1)


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.packed()[0] == b"".join(word + b" " for word in expected)
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 60))
def test_split_batch_preserves_rows_and_respects_byte_limit(texts, max_bytes):
    slices = [
        part["text"].to_pylist()
        for part in split_batch_by_bytes(pa.record_batch({"text": texts}), max_bytes)
    ]
    assert [text for part in slices for text in part] == texts
    assert all(
        len(part) == 1 or len("".join(part).encode()) <= max_bytes for part in slices
    )
