"""Pack each feed's ordered items into runs of bounded size (next-fit bin packing).

Each run boundary depends on all preceding items, but a feed's backlog may be too large for one task.
Items are therefore range-partitioned into blocks and processed in three steps:

1. Compute each block's final state for every position at which the incoming run could end.
2. Scan those summaries once to determine each block's actual entry state.
3. Split each block into runs, starting from its entry state.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from landfall.operators.ordering import BLOCK, Ordering
from landfall.scratch import materialize
from landfall.shipping import register_pickle_by_value
from landfall.sources.tables import local_table

register_pickle_by_value(__name__)

_BLOCK_KEY = ["feed_id", BLOCK]
_BLOCK_KEY_SCHEMA = f"feed_id bigint, {BLOCK} bigint"
_ENTRY_STATE_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, runs_before bigint, open_bytes bigint"


def pack_runs(items_df: DataFrame, ordering: Ordering, capacity: int) -> DataFrame:
    """Pack ``feed_id, item_name, total_bytes`` rows into runs.

    A run always includes its first item, regardless of size, and ends before the item that would take
    it over ``capacity``. Returns ``feed_id, run_no, first_item, last_item, item_count, total_bytes``.
    """
    if ordering.block is None:
        items_df = items_df.withColumn(BLOCK, lit(0).cast("long"))
        entry_states_df = local_table(items_df.sparkSession, [], _ENTRY_STATE_SCHEMA)
    else:
        items_df = materialize(
            items_df.withColumn(BLOCK, ordering.block.cast("long")), "backlog"
        )
        entry_states_df = _compute_block_entry_states(items_df, capacity)
    partial_runs_df = (
        items_df.groupBy(*_BLOCK_KEY)
        .cogroup(entry_states_df.groupBy(*_BLOCK_KEY))
        .applyInArrow(
            lambda block, entry_state: _split_block_into_runs(
                block, entry_state, capacity
            ),
            "feed_id bigint, run_no bigint, first_item string, last_item string, item_count bigint, total_bytes bigint",
        )
    )
    if ordering.block is None:
        return partial_runs_df
    return partial_runs_df.groupBy("feed_id", "run_no").agg(
        F.min("first_item").alias("first_item"),
        F.max("last_item").alias("last_item"),
        F.sum("item_count").alias("item_count"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def _compute_block_entry_states(items_df: DataFrame, capacity: int) -> DataFrame:
    """Return the number of runs already started and the open run's size for each block after a feed's first."""
    # Listings should not contain negative sizes, but if they do, a run's free space can exceed its capacity.
    max_free_bytes = capacity - (
        items_df.agg(F.sum(least("total_bytes", lit(0)))).first()[0] or 0
    )
    summaries_df = items_df.groupBy(*_BLOCK_KEY).applyInArrow(
        lambda block: _summarize_block(block, capacity, max_free_bytes),
        f"{_BLOCK_KEY_SCHEMA}, bytes bigint, breaks array<bigint>, runs array<bigint>, tails array<bigint>",
    )
    sorted_summaries_df = summaries_df.repartition("feed_id").sortWithinPartitions(
        *_BLOCK_KEY
    )
    return sorted_summaries_df.mapInArrow(
        lambda batches: _propagate_block_states(batches, capacity), _ENTRY_STATE_SCHEMA
    )


def _summarize_block(block: pa.Table, capacity: int, max_free_bytes: int) -> pa.Table:
    """Compute the block's final state for each item that could overflow the incoming run.

    ``breaks`` holds the block's prefix sums at those items. If a new run starts at one of them,
    ``runs`` gives the resulting number of runs and ``tails`` the size of the last run in bytes.
    """
    prefix_sums = list(
        accumulate(block.sort_by("item_name")["total_bytes"].to_pylist(), initial=0)
    )
    run_counts, last_run_bytes = {}, {}
    # Monotonic stack, built in reverse: the later items whose prefix sum is a new running maximum, nearest on top.
    peak_indices = []
    for index in range(len(prefix_sums) - 1, 0, -1):
        overflow_count = bisect_left(
            peak_indices,
            -(prefix_sums[index - 1] + capacity),
            key=lambda peak_index: -prefix_sums[peak_index],
        )
        if overflow_count:
            next_start = peak_indices[overflow_count - 1]
            run_counts[index], last_run_bytes[index] = (
                run_counts[next_start] + 1,
                last_run_bytes[next_start],
            )
        else:
            run_counts[index], last_run_bytes[index] = (
                1,
                prefix_sums[-1] - prefix_sums[index - 1],
            )
        while peak_indices and prefix_sums[peak_indices[-1]] <= prefix_sums[index]:
            peak_indices.pop()
        peak_indices.append(index)
    peak_indices.reverse()
    break_indices = peak_indices[
        : bisect_right(peak_indices, max_free_bytes, key=prefix_sums.__getitem__) + 1
    ]
    summary = {name: block[name][0].as_py() for name in _BLOCK_KEY} | {
        "bytes": prefix_sums[-1],
        "breaks": [prefix_sums[index] for index in break_indices],
        "runs": [run_counts[index] for index in break_indices],
        "tails": [last_run_bytes[index] for index in break_indices],
    }
    return pa.Table.from_pylist([summary])


def _propagate_block_states(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    feed_id = runs_before = open_bytes = None
    for batch in batches:
        entry_states = []
        for summary in batch.to_pylist():
            if summary["feed_id"] != feed_id:
                feed_id = summary["feed_id"]
                runs_before = 0
                first_break = 0
            else:
                entry_states.append(
                    {
                        "feed_id": feed_id,
                        BLOCK: summary[BLOCK],
                        "runs_before": runs_before,
                        "open_bytes": open_bytes,
                    }
                )
                first_break = bisect_right(summary["breaks"], capacity - open_bytes)
            if first_break < len(summary["breaks"]):
                runs_before = runs_before + summary["runs"][first_break]
                open_bytes = summary["tails"][first_break]
            else:
                open_bytes += summary["bytes"]
        if entry_states:
            yield pa.RecordBatch.from_pylist(entry_states)


def _split_block_into_runs(
    block: pa.Table, entry_state: pa.Table, capacity: int
) -> pa.Table:
    """Split one block into runs. The first and last runs may extend into adjacent blocks."""
    block = block.sort_by("item_name")
    initial_state = (
        entry_state.to_pylist()[0]
        if entry_state.num_rows
        else {"runs_before": 0, "open_bytes": 0}
    )
    run_no = initial_state["runs_before"]
    open_bytes = initial_state["open_bytes"]
    run_numbers = []
    for size in block["total_bytes"].to_pylist():
        if run_no == 0 or open_bytes + size > capacity:
            run_no, open_bytes = run_no + 1, 0
        open_bytes += size
        run_numbers.append(run_no)
    by_run = block.append_column("run_no", pa.array(run_numbers)).group_by(
        ["feed_id", "run_no"], use_threads=False
    )
    runs = by_run.aggregate(
        [
            ("item_name", "min"),
            ("item_name", "max"),
            ([], "count_all"),
            ("total_bytes", "sum"),
        ]
    )
    return runs.rename_columns(
        ["feed_id", "run_no", "first_item", "last_item", "item_count", "total_bytes"]
    )
