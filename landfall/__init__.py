"""Config-driven loading of landed files into catalog tables, on Spark."""

from landfall.config import Feed, find_feed, parse_feed, read_feed
from landfall.plans.compaction import compact_log, compact_target, superseded_folders
from landfall.plans.fleet_snapshot import take_fleet_snapshot
from landfall.plans.inspection import (
    load_history,
    partition_growth,
    read_log,
    read_quarantine,
    read_target,
    rows_of_load,
)
from landfall.plans.load import (
    catch_up_feed,
    load_rows,
    run_feed,
    run_feeds,
    run_named_feed,
)
from landfall.plans.recovery import (
    backfill_late_items,
    release_quarantined,
    repair_items,
    restart_feed,
    roll_back,
)
from landfall.plans.status import item_status, load_and_report
from landfall.results import ItemCounts, LoadResult, Outcome
from landfall.streaming.feed import start_stream, stream_feed
from landfall.workspace import Workspace

__all__ = [
    "Feed",
    "ItemCounts",
    "LoadResult",
    "Outcome",
    "Workspace",
    "backfill_late_items",
    "catch_up_feed",
    "compact_log",
    "compact_target",
    "find_feed",
    "item_status",
    "load_and_report",
    "load_history",
    "load_rows",
    "parse_feed",
    "partition_growth",
    "read_feed",
    "read_log",
    "read_quarantine",
    "read_target",
    "release_quarantined",
    "repair_items",
    "restart_feed",
    "roll_back",
    "rows_of_load",
    "run_feed",
    "run_feeds",
    "run_named_feed",
    "start_stream",
    "stream_feed",
    "superseded_folders",
    "take_fleet_snapshot",
]
