"""Score text quality with a positive-unlabelled (PU) classifier, trained on trusted examples and the corpus itself.

Each text is summarised by character, word and repetition statistics that apply to any space-delimited language. The
classifier's features are the positive and negative deviations of these statistics from their medians on trusted texts.
Training minimises the non-negative PU risk, with a class prior estimated from the same examples.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    ragged_indices,
    run_start_mask,
)
from landfall.llm.documents import (
    DOC_KEY,
    sample_docs,
    select_keyed_docs,
    map_texts,
    exclude_docs,
)
from landfall.llm.pu_learning import (
    estimate_prior,
    minimize,
    non_negative_risk,
    sigmoid,
)
from landfall.llm.words import Words, hash_ngrams
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ACCEPT_THRESHOLD = 0.7
MAX_EXAMPLES = 20_000

# Character classes whose frequencies are measured: uppercase letters, digits, punctuation, other symbols and newlines.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3

# Smoothing pseudocount: shrink each statistic towards the trusted median as if this many typical words were added.
_PRIOR_WORDS = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the word count, followed by character, word and repetition statistics."""
    (data, offsets), words = to_byte_buffer(texts), Words.of(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    bin_idx = (
        np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets)) + byte_classes
    )
    class_counts = np.bincount(bin_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    (row_idx, position), hashes, lengths = (
        ragged_indices(words.counts),
        words.hashes(),
        words.ends - words.starts,
    )

    def mean_per_word(rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / np.maximum(words.counts, 1)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        """Return the number of word n-grams already seen earlier in each text, divided by its word count."""
        is_within_text = position[n - 1 :] >= n - 1
        ngram_hashes = (hash_ngrams(hashes, range(n)) >> 24).view(np.int64)
        packed_pairs = np.sort(
            row_idx[n - 1 :][is_within_text] << 40 | ngram_hashes[is_within_text]
        )
        return mean_per_word(packed_pairs[~run_start_mask(packed_pairs)] >> 40)

    return np.column_stack(
        [
            words.counts,
            class_counts[:, 1:] / np.maximum(np.diff(offsets), 1)[:, None],
            mean_per_word(row_idx, np.log(lengths)),
            mean_per_word(row_idx, lengths <= _SHORT_WORD_BYTES),
            mean_per_word(row_idx, byte_classes[words.starts] > 1),
            mean_per_word(row_idx, ~run_start_mask(hashes) & (position > 0)),
            duplicate_ngram_ratio(1),
            duplicate_ngram_ratio(3),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: each statistic's median (``usual``) and scale (``spread``), the class prior and weights."""

    usual: np.ndarray
    spread: np.ndarray
    prior: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        unlabelled_df: DataFrame,
        prior: float | None = None,
        max_examples: int = MAX_EXAMPLES,
    ) -> QualityModel:
        """Train on the full text of up to ``max_examples`` documents from each DataFrame, sampled by hash.

        ``unlabelled_df`` should be representative of the data to be scored, including low-quality text. ``prior`` is
        its fraction of high-quality texts, and is estimated if omitted. If either input has no text containing a word,
        no classifier can be trained and the model accepts every text with at least one word.
        """
        positives, unlabelled = (
            _compute_sample_statistics(docs, max_examples)
            for docs in (trusted_df, unlabelled_df)
        )
        n_stats = positives.shape[1] - 1
        if not (len(positives) and len(unlabelled)):
            return cls(
                np.zeros(n_stats),
                np.ones(n_stats),
                1.0,
                np.append(np.zeros(2 * n_stats), np.inf),
            )
        median = np.median(positives[:, 1:], axis=0)
        scale = unlabelled[:, 1:].std(axis=0) + 0.01
        positives, unlabelled = (
            _compute_deviation_features(statistics, median, scale)
            for statistics in (positives, unlabelled)
        )
        if prior is None:
            # The unlabelled mean differs from the positive mean because of its negatives, so score along that axis.
            direction = np.minimum(positives.mean(axis=0) - unlabelled.mean(axis=0), 0)
            prior = estimate_prior(positives @ direction, unlabelled @ direction)
        # Deviations may only lower the score, so types of low-quality text missing from the sample are never rewarded.
        upper_bounds = np.append(np.zeros(2 * n_stats), np.inf)
        weights = minimize(
            lambda w: non_negative_risk(w, positives, unlabelled, prior)[1],
            np.zeros(len(upper_bounds)),
            upper_bounds,
        )
        return cls(median, scale, prior, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the original ``doc_id`` and a ``score`` from 0 (bad) to 1 (good) for each row, including duplicates.

        The score depends only on the document's full text. Null texts and texts without words score 0. Other columns
        are ignored, and empty input returns an empty DataFrame.
        """
        return self._scored(docs).drop(*DOC_KEY)

    def drop_rejected(
        self, docs: DataFrame, min_score: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, preserving all columns."""
        return exclude_docs(docs, self._scored(docs).filter(col("score") < min_score))

    def _scored(self, docs: DataFrame) -> DataFrame:
        median = self.usual
        scale = self.spread
        weights = self.weights

        def score_batch(batch: pa.RecordBatch) -> dict:
            statistics = compute_text_statistics(batch["text"])
            scores = sigmoid(
                _compute_deviation_features(statistics, median, scale) @ weights
            )
            return {"score": np.where(statistics[:, 0] > 0, scores.round(9), 0.0)}

        return map_texts(
            select_keyed_docs(docs),
            score_batch,
            "id long, text_hash long, doc_id long, score double",
        )


def _compute_sample_statistics(docs: DataFrame, sample_size: int) -> np.ndarray:
    n_columns = compute_text_statistics(pa.array([""])).shape[1]

    def compute_batch_statistics(batch: pa.RecordBatch) -> dict:
        return {
            "statistics": to_list_array(
                compute_text_statistics(batch["text"]).ravel(),
                np.full(len(batch), n_columns),
            )
        }

    statistics_df = map_texts(
        sample_docs(select_keyed_docs(docs), sample_size),
        compute_batch_statistics,
        "id long, text_hash long, statistics array<double>",
    )
    table = statistics_df.toArrow().sort_by([(name, "ascending") for name in DOC_KEY])
    statistics = (
        table["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, n_columns)
    )
    return statistics[statistics[:, 0] > 0]


def _compute_deviation_features(
    statistics: np.ndarray, median: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return each statistic's positive and negative deviation from the median, scaled to [0, 1], plus a bias term."""
    n_words = statistics[:, :1]
    deviation = np.tanh(
        (statistics[:, 1:] - median) / scale * n_words / (n_words + _PRIOR_WORDS)
    )
    return np.column_stack(
        [np.maximum(deviation, 0), np.maximum(-deviation, 0), np.ones(len(deviation))]
    )
