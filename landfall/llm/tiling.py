"""Generates candidate pairs of sets that share a prefix shingle, without enumerating already connected pairs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from landfall.llm.documents import stage
from landfall.tuning import Limit

# Approximate number of sets per tile side when comparing sets that share a prefix shingle.
TILE_SETS = Limit("spark.landfall.llm.tileSets", 512)

_FEW_PAIRS_PER_SET = 128


@dataclass(frozen=True)
class UnconnectedPairs:
    """The ``postings`` of shingles with unconnected candidate pairs, and an upper bound on the pair ``count``.

    In every pair, one set has an ``is_early`` posting for the shingle, and one is outside the shingle's largest
    (``main``) connected component. The pairs therefore split into two cross products, or panels: early sets outside
    the main component against all sets, and early sets inside it against the sets outside it.
    ``are_few`` is true if no shingle has more than ``_FEW_PAIRS_PER_SET`` pairs per set.
    """

    postings: DataFrame
    count: float
    are_few: bool

    @classmethod
    def among(cls, postings: DataFrame) -> UnconnectedPairs:
        """Build from postings with a ``token``, an ``is_early`` flag, and a ``set`` with its ``node`` and ``root``."""
        postings = stage(postings, "postings")
        count_exprs = F.count("*").alias("sets"), count_if("is_early").alias("early")
        component_counts_df = postings.groupBy("token", "root").agg(*count_exprs)
        token_counts_df = component_counts_df.groupBy("token").agg(
            F.max(struct("sets", "root", "early")).alias("main"),
            struct(F.sum("sets").alias("sets"), F.sum("early").alias("early")).alias(
                "total"
            ),
        )
        pair_count = sum(
            rows.cast("double") * columns for rows, columns in _panel_sizes()
        )
        candidate_tokens_df = stage(token_counts_df.filter(pair_count > 0), "contested")
        total_pairs, max_pairs_per_set = (
            candidate_tokens_df.agg(
                F.sum(pair_count), F.max(pair_count / col("total.sets"))
            )
            .fillna(0)
            .first()
        )
        return cls(
            postings.join(candidate_tokens_df, "token"),
            total_pairs,
            max_pairs_per_set <= _FEW_PAIRS_PER_SET,
        )

    def pairs(self) -> DataFrame:
        """Return each candidate pair as ``set`` and ``other``, once per shingle.

        Tiling spreads frequent shingles across tasks to avoid join skew.
        """
        tile_size = TILE_SETS.of(self.postings.sparkSession)
        is_main = col("root") == col("main.root")
        axis_sizes = zip(
            ("row", "column"), zip(*_panel_sizes(), strict=True), strict=True
        )
        tile_counts = {
            axis: ceil(array(*sizes_by_panel)[col("panel")] / tile_size)
            for axis, sizes_by_panel in axis_sizes
        }

        def assign_tiles(
            postings: DataFrame, panel: Column, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            tiled_df = postings.withColumn("panel", panel).filter(
                tile_counts[replicate_axis] > 0
            )
            tiled_df = tiled_df.withColumn(
                hash_axis, pmod(xxhash64("node"), tile_counts[hash_axis])
            )
            return tiled_df.withColumn(
                replicate_axis,
                explode(sequence(lit(0), tile_counts[replicate_axis] - 1)),
            )

        left_df = assign_tiles(
            self.postings.filter("is_early"), is_main.cast("int"), "row", "column"
        )
        right_df = assign_tiles(
            self.postings,
            explode(sequence(lit(0), (~is_main).cast("int"))),
            "column",
            "row",
        )
        join_keys = ["token", "panel", "row", "column"]
        right_df = right_df.select(
            *join_keys, col("set").alias("other"), col("root").alias("other_root")
        )
        is_smaller = struct("set.size", "set.node") < struct("other.size", "other.node")
        return left_df.join(right_df.hint("merge"), join_keys).filter(
            is_smaller & (col("root") != col("other_root"))
        )


def _panel_sizes() -> list[tuple[Column, Column]]:
    non_main_count, early_non_main_count = (
        col(f"total.{field}") - col(f"main.{field}") for field in ("sets", "early")
    )
    return [
        (early_non_main_count, col("total.sets")),
        (col("main.early"), non_main_count),
    ]
