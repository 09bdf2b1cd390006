"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    splitmix64,
    ragged_indices,
)
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Unicode ranges covering most non-ASCII punctuation and whitespace.
_UNICODE_PUNCTUATION_REGEX = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"

_SPACE = ord(" ")
_NGRAM_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` covers word indices ``borders[t]:borders[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = string.whitespace) -> Words:
        """Tokenize on the given ASCII separators, which are replaced with spaces in ``data``."""
        raw_bytes, text_offsets = to_byte_buffer(texts)
        normalized = raw_bytes.tobytes().translate(
            bytes.maketrans(separators.encode(), b" " * len(separators))
        )
        data = np.frombuffer(normalized + b" " * 8, np.uint8)
        is_word_byte = data != _SPACE
        continues_word = np.concatenate(
            ([False], is_word_byte[1:] & is_word_byte[:-1], [False])
        )
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def folded(cls, texts: pa.Array, separators: str = "") -> Words:
        """Lowercase and tokenize on whitespace, punctuation and any extra ``separators``. Requires valid UTF-8."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_REGEX, " "
        )
        return cls.of(normalized, string.whitespace + string.punctuation + separators)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.borders)

    def lanes(self, offsets: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read ``sizes`` bytes (1 to 8) at each offset as a single 64-bit integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] << np.asarray(64 - 8 * sizes, np.uint64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = splitmix64(
            self.lanes(self.starts, np.minimum(lengths, 8)) ^ splitmix64(lengths)
        )
        word_index, chunk_index = ragged_indices((lengths - 1) // 8)
        remaining = lengths[word_index] - 8 * (chunk_index + 1)
        np.add.at(
            hashes,
            word_index,
            splitmix64(
                self.lanes(self.ends[word_index] - remaining, np.minimum(remaining, 8))
                ^ splitmix64(remaining)
            ),
        )
        return hashes

    def packed(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their byte offsets within it."""
        lengths = self.ends - self.starts
        offsets = sizes_to_offsets(lengths + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        packed = np.full(offsets[-1], _SPACE, np.uint8)
        packed[is_word_byte] = self.data[self.data != _SPACE]
        return packed.tobytes(), offsets


def hash_ngrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the given ascending ``offsets`` from each position. N-grams may cross text boundaries."""
    count = max(len(word_hashes) - offsets[-1], 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in offsets:
        ngram_hashes *= _NGRAM_HASH_BASE
        ngram_hashes += word_hashes[offset : offset + count]
    return splitmix64(ngram_hashes)
