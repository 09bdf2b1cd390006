"""Helpers for representing text spans, grouping them by document and removing them from the text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from landfall.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    run_start_mask,
)
from landfall.llm.documents import DOC_KEY, stage
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SPAN_COLUMNS = [*DOC_KEY, "start", "end"]
SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint spans over concatenated texts. ``borders`` holds the text offsets, and ends are exclusive."""

    borders: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def merging(
        cls,
        text_offsets: np.ndarray,
        row: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> Spans:
        """Merge overlapping or adjacent spans within each text."""
        order = np.argsort(start)
        row = row[order]
        start = start[order]
        max_end = np.maximum.accumulate(end[order])
        is_span_start = run_start_mask(row)
        is_span_start[1:] |= start[1:] > max_end[:-1]
        return cls(
            text_offsets,
            row[is_span_start],
            start[is_span_start],
            max_end[np.roll(is_span_start, -1)],
        )

    @classmethod
    def from_lists(cls, span_lists: pa.Array, text_offsets: np.ndarray) -> Spans:
        row = np.repeat(
            np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0)
        )
        start, end = (
            span_lists.flatten().field(name).to_numpy() + text_offsets[row]
            for name in ("start", "end")
        )
        return cls.merging(text_offsets, row, start, end)

    def to_lists(self) -> pa.Array:
        spans = pa.StructArray.from_arrays(self._within_texts(), ["start", "end"])
        return to_list_array(
            spans, np.bincount(self.row, minlength=len(self.borders) - 1)
        )

    def to_rows(self, doc_keys: np.ndarray) -> np.ndarray:
        """Return the spans as a matrix of ``SPAN_COLUMNS``, given each text's document key."""
        return np.column_stack([doc_keys[self.row], *self._within_texts()])

    def sizes(self) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(
            self.row, self.end - self.start, len(self.borders) - 1
        ).astype(np.int64)

    def cut_from(self, data: np.ndarray) -> pa.Array:
        """Return each text with its spans removed."""
        boundaries = np.concatenate(
            ([0], np.column_stack([self.start, self.end]).ravel(), [len(data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return to_binary_array(
            data[keep_mask], self.borders - sizes_to_offsets(self.sizes())
        )

    def _within_texts(self) -> list[np.ndarray]:
        return [self.start - self.borders[self.row], self.end - self.borders[self.row]]


def with_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add a ``spans`` column to keyed documents, null for documents with no spans.

    The size of each collected list depends on document length, not corpus size.
    """
    span_lists_df = spans_df.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return docs.join(stage(span_lists_df, "spans"), DOC_KEY, "left")
