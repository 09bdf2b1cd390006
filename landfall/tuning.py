"""Size thresholds at which jobs switch execution strategy. They affect query plans, never results.

Each is a session setting, so it can be passed with ``--conf`` like any built-in Spark setting.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of keys or hashes to broadcast (tens of megabytes); larger sets are shuffled.
MAX_BROADCAST_KEYS = Limit("spark.landfall.maxBroadcastKeys", 2_000_000)

# Maximum number of feed configs to broadcast. They are wider than keys, as they may include column lists.
MAX_BROADCAST_FEEDS = Limit("spark.landfall.maxBroadcastFeeds", 50_000)

# Maximum broadcast size in bytes for tables with one row per landed file or block.
MAX_BROADCAST_BYTES = Limit("spark.landfall.maxBroadcastBytes", 256 * 1024 * 1024)

# Maximum number of names to inline in a plan as a literal filter; larger sets use a join.
MAX_LITERAL_NAMES = Limit("spark.landfall.maxLiteralNames", 10_000)

# Order-dependent operations on more rows than this are split into blocks of about this size.
ROWS_PER_BLOCK = Limit("spark.landfall.rowsPerBlock", 100_000)

# Larger change sets are repartitioned by key before a merge sorts them, with up to about this many rows per task.
ROWS_PER_SORT = Limit("spark.landfall.rowsPerSort", 512 * 1024)

# Maximum number of partition files a write task keeps open. Beyond this, it falls back to sorting its remaining rows.
MAX_OPEN_FILES = Limit("spark.landfall.maxOpenFiles", 16)

# Maximum input size in bytes for caching parsed text. Larger inputs are re-parsed on every pass.
MAX_CACHED_BYTES = Limit("spark.landfall.maxCachedBytes", 4 * 1024**3)

# Minimum size in bytes of a merged table bucket's change files before they are compacted into its base.
MIN_COMPACTION_BYTES = Limit("spark.landfall.minFoldBytes", 16 * 1024 * 1024)

# Below that size, a bucket's change files are compacted together whenever their count reaches this limit.
MAX_CHANGE_FILES = Limit("spark.landfall.maxChangeFiles", 16)
