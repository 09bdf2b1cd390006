"""Word-level language identification with a linear-chain conditional random field (CRF), supporting code-switching.

Each word's features are its affixes, byte n-grams and lexicon code. Learned transition weights model dependencies
between adjacent words, and forward-backward computes per-word language probabilities. A document is assigned the
language with the highest expected share of its words.

Training only requires document-level labels. The lexicon is built from all labelled documents. The CRF is trained on a
bounded sample of short passages, concatenated into synthetic code-switched sequences with known switch points.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    concat,
    desc,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    regexp_replace,
    struct,
    substr,
    when,
    xxhash64,
)

from landfall.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    splitmix64,
    ragged_indices,
    run_start_mask,
)
from landfall.llm.crf import LinearChainCRF, LabelledSequences, Features, sum_by_group
from landfall.llm.documents import (
    DOC_KEY,
    select_keyed_docs,
    map_texts,
    stage,
    text_or_empty,
)
from landfall.llm.words import Words
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_FEATURE_BITS = 18
_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = (2, 4)
_LEXICON_LEVELS = 5

# Sets the minimum word frequency so that each language has at most this many candidates per lexicon entry.
_CANDIDATES_PER_ENTRY = 10

# Maximum sequence length. Longer texts are split, not truncated; each word's context is limited to its own sequence.
_CHAIN_WORDS = 256

# Forward-backward stores several values per (word, language) pair, so cap the pairs per batch to bound memory.
_MAX_CELLS_PER_BATCH = 1 << 21

_PASSAGE_CHARS = (24, 400)
_PASSAGES_PER_CHAIN = 3
_PASSAGES_PER_STEP = 96
_TRAINING_STEPS = 150


@dataclass(frozen=True)
class Lexicon:
    """Lookup table from sorted word hashes to codes that encode each word's dominant language and confidence level."""

    words: np.ndarray
    codes: np.ndarray

    def codes_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the code for each word hash, or 0 for out-of-vocabulary words."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        indices = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[indices] == hashes, self.codes[indices], 0)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language ID model. Its size is independent of the corpus: 1 MB per language plus the lexicon."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    chain: LinearChainCRF

    @classmethod
    def fit(
        cls, docs: DataFrame, max_passages: int = 12_000, max_lexicon_size: int = 50_000
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, skipping rows with a null ``lang`` or no letters.

        Samples one passage of up to 400 characters from each of at most ``max_passages`` documents, balanced across
        languages where possible. If there are no usable rows, the model predicts ``und`` for every text.
        """
        labelled_df = select_keyed_docs(docs, col("lang").cast("string")).withColumn(
            "text", make_valid_utf8("text")
        )
        labelled_df = labelled_df.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        doc_counts = dict(
            sorted(labelled_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
        )
        if len(doc_counts) > _MAX_LANGUAGES:
            raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
        label = (
            array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
        )
        labelled_df = labelled_df.withColumn("label", label)
        lexicon = _build_lexicon(labelled_df, len(doc_counts), max_lexicon_size)
        batches = (
            _generate_training_batches(
                _sample_passages(labelled_df, list(doc_counts.values()), max_passages),
                lexicon,
            )
            if doc_counts
            else ()
        )
        languages = tuple(doc_counts) or (UNDETERMINED,)
        return cls(
            languages,
            lexicon,
            LinearChainCRF.fit(
                islice(batches, _TRAINING_STEPS), 1 << _FEATURE_BITS, len(languages)
            ),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language from its full text, independently of other rows.

        Returns one row per input row, including duplicates, with its original ``doc_id``. ``lang_pred`` is the language
        with the highest expected share of words, and ``score`` is that share. ``n_switches`` counts changes in the most
        likely language between adjacent words. Null texts and texts without letters get ``und`` with a score of 0.
        Other columns are ignored, and empty input returns an empty DataFrame.
        """
        languages = pa.array(self.languages)
        lexicon = self.lexicon
        crf = self.chain

        def predict_batch(batch: pa.RecordBatch) -> dict:
            words, marginals = _predict_word_marginals(batch["text"], lexicon, crf)
            row_idx = ragged_indices(words.counts)[0]
            lang_shares = (
                sum_by_group(row_idx, marginals, len(batch))
                / np.maximum(words.counts, 1)[:, None]
            )
            is_switch = run_start_mask(marginals.argmax(axis=1)) & ~run_start_mask(
                row_idx
            )
            return {
                "best": languages.take(lang_shares.argmax(axis=1)),
                "share": lang_shares.max(axis=1).round(9),
                "n_switches": np.bincount(row_idx[is_switch], minlength=len(batch)),
            }

        texts_df = _select_valid_texts(docs).withColumn(
            "has_letter", col("text").rlike(r"\p{L}")
        )
        schema = "doc_id long, has_letter boolean, best string, share double, n_switches long"
        is_known = col("has_letter") & (col("best") != UNDETERMINED)
        return map_texts(texts_df, predict_batch, schema).select(
            "doc_id",
            when(is_known, col("best")).otherwise(UNDETERMINED).alias("lang_pred"),
            when(is_known, col("share")).otherwise(0.0).alias("score"),
            "n_switches",
        )

    def label_words(self, docs: DataFrame) -> DataFrame:
        """Return each row's lowercased ``words``, each with its most likely ``lang`` and its ``probability``."""
        languages = pa.array(self.languages)
        lexicon = self.lexicon
        crf = self.chain

        def label_batch(batch: pa.RecordBatch) -> dict:
            words, marginals = _predict_word_marginals(batch["text"], lexicon, crf)
            fields = {
                "word": pa.array(words.data.tobytes().split(), pa.string()),
                "lang": languages.take(marginals.argmax(axis=1)),
                "probability": marginals.max(axis=1).round(9),
            }
            return {
                "words": to_list_array(
                    pa.StructArray.from_arrays(fields.values(), fields), words.counts
                )
            }

        schema = "doc_id long, words array<struct<word: string, lang: string, probability: double>>"
        return map_texts(_select_valid_texts(docs), label_batch, schema)


def _predict_word_marginals(
    texts: pa.Array, lexicon: Lexicon, crf: LinearChainCRF
) -> tuple[Words, np.ndarray]:
    words = Words.folded(texts, string.digits)
    seq_counts = -(-words.counts // _CHAIN_WORDS)
    row_idx, seq_idx = ragged_indices(seq_counts)
    lengths = (words.counts[row_idx] + seq_idx) // seq_counts[row_idx]
    marginals = np.empty((len(words.starts), len(crf.transitions)))
    offsets = sizes_to_offsets(lengths)
    batch_size = _MAX_CELLS_PER_BATCH // (_CHAIN_WORDS * len(crf.transitions))
    for start in range(0, len(lengths), batch_size):
        word_slice = slice(
            offsets[start], offsets[min(start + batch_size, len(lengths))]
        )
        features = _extract_features(
            replace(
                words, starts=words.starts[word_slice], ends=words.ends[word_slice]
            ),
            lexicon,
        )
        marginals[word_slice] = crf.marginals(
            features, lengths[start : start + batch_size]
        )
    return words, marginals


def _select_valid_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def _extract_features(words: Words, lexicon: Lexicon) -> Features:
    hashes, token_ids = np.unique(words.hashes().view(np.int64), return_inverse=True)
    occurrence_idx = np.empty(len(hashes), np.int64)
    occurrence_idx[token_ids] = np.arange(len(token_ids))
    starts = words.starts[occurrence_idx]
    ends = words.ends[occurrence_idx]
    vocab_ids = np.arange(len(hashes))
    feature_groups = [(vocab_ids, lexicon.codes_of(hashes).astype(np.uint64) << 32)]
    for size in _AFFIX_BYTES:
        sizes = np.minimum(ends - starts, size)
        feature_groups += [
            (vocab_ids, words.lanes(starts, sizes)),
            (vocab_ids, words.lanes(ends - sizes, sizes)),
        ]
    for size in _GRAM_BYTES:
        word_ids, offsets = ragged_indices(np.maximum(ends - starts - size + 1, 0))
        feature_groups.append((word_ids, words.lanes(starts[word_ids] + offsets, size)))
    feature_ids = [
        (splitmix64(values + group_idx) >> 64 - _FEATURE_BITS).view(np.int64)
        for group_idx, (_, values) in enumerate(feature_groups)
    ]
    return Features(
        np.concatenate([word_ids for word_ids, _ in feature_groups]),
        np.concatenate(feature_ids),
        token_ids,
    )


def _build_lexicon(labelled_df: DataFrame, n_labels: int, max_size: int) -> Lexicon:
    """Build a lexicon of the words with the highest relative frequency in any language.

    Words that occur only once are excluded because they do not generalise to unseen text.
    """

    def count_words(batch: pa.RecordBatch) -> dict:
        words = Words.folded(batch["text"], string.digits)
        pairs = {
            "word": words.hashes().view(np.int64),
            "label": np.repeat(batch["label"].to_numpy(), words.counts),
        }
        counts = (
            pa.table(pairs)
            .group_by(list(pairs), use_threads=False)
            .aggregate([([], "count_all")])
        )
        return {name: counts[name].to_numpy() for name in counts.column_names}

    counts_df = map_texts(
        labelled_df.select("text", "label"),
        count_words,
        "word long, label long, count_all long",
    )
    counts_df = stage(
        counts_df.groupBy("word", "label").agg(F.sum("count_all").alias("uses")),
        "lexicon",
    )
    totals = dict(counts_df.groupBy("label").sum("uses").collect())
    words_per_label = lit([totals.get(label, 1) for label in range(n_labels)]).cast(
        "array<long>"
    )
    frequency = col("uses") / words_per_label[col("label")]
    word_stats_df = counts_df.groupBy("word").agg(
        F.max(struct(frequency.alias("rate"), "label")).alias("top"),
        F.sum(frequency).alias("all"),
        F.sum("uses").alias("uses"),
    )
    confidence_level = ceil(F.round(col("top.rate") / col("all"), 6) * _LEXICON_LEVELS)
    candidates_df = word_stats_df.filter(
        (col("uses") > 1) & (col("top.rate") * max_size * _CANDIDATES_PER_ENTRY >= 1)
    )
    top_words_df = candidates_df.orderBy(desc("top.rate"), "word").limit(max_size)
    table = top_words_df.select(
        "word", (col("top.label") * _LEXICON_LEVELS + confidence_level).alias("code")
    ).toArrow()
    table = table.sort_by("word")
    return Lexicon(table["word"].to_numpy(), table["code"].to_numpy())


def _sample_passages(
    labelled_df: DataFrame, doc_counts: list[int], limit: int
) -> pa.Table:
    """Sample training passages, choosing the document, offset and length by hash so that reruns are reproducible."""

    def hash_mod(salt: str, modulus: Column) -> Column:
        return pmod(xxhash64(lit(salt), *DOC_KEY), modulus)

    min_chars, max_chars = _PASSAGE_CHARS
    length = min_chars + hash_mod("length", lit(max_chars - min_chars))
    start = 1 + hash_mod("start", greatest(F.length("text") - length, lit(1)))
    passage = substr(concat(lit(" "), "text", lit(" ")), start, length)
    trimmed_passage = when(
        passage.rlike(r"\s\S+\s"), regexp_replace(passage, r"^\S++|\s\S++\z", "")
    ).otherwise(passage)
    priority = hash_mod("priority", lit(doc_counts).cast("array<long>")[col("label")])
    passages_df = labelled_df.filter(priority < limit).select(
        priority.alias("priority"), "label", trimmed_passage.alias("text")
    )
    return passages_df.orderBy(passages_df.columns).limit(limit).toArrow()


def _generate_training_batches(
    passages: pa.Table, lexicon: Lexicon
) -> Iterator[LabelledSequences]:
    """Yield batches of synthetic code-switched sequences indefinitely, reshuffling the passages each epoch."""
    for epoch in count():
        shuffled = passages.take(
            np.random.default_rng(epoch).permutation(len(passages))
        ).combine_chunks()
        for batch in shuffled.to_batches(_PASSAGES_PER_STEP):
            words = Words.folded(batch["text"], string.digits)
            lengths = np.add.reduceat(
                words.counts, np.arange(0, len(batch), _PASSAGES_PER_CHAIN)
            )
            yield LabelledSequences(
                _extract_features(words, lexicon),
                lengths,
                np.repeat(batch["label"].to_numpy(), words.counts),
            )
