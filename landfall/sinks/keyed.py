"""A merge-on-read table with one current row per key. The cost of a merge depends only on the size of the changes.

The table is partitioned by key bucket and layer. A merge only appends the batch's latest record per key to a delta
layer, and readers resolve the deltas against the base layer. Once a bucket's deltas grow large, they are compacted
into a new base.

Nothing is ever overwritten: compaction appends a new layer, verifies its row count, and only then drops the source
layers. Reads keep the latest record per key regardless of duplicates, so an interrupted job does not affect results.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from landfall.config import MergeConfig
from landfall.errors import CountMismatchError, TableLayoutError
from landfall.functions.sql_text import column, quote_name
from landfall.operators.changes import count_keys, latest_per_key, repartition_by_key
from landfall.sinks.partitions import cluster_by_partition, in_partitions
from landfall.sinks.table import Table
from landfall.tuning import MAX_BROADCAST_KEYS, MIN_COMPACTION_BYTES, MAX_CHANGE_FILES

BUCKET = "key_bucket"
DELETED = "is_deleted"

# A bucket's highest positive layer is its base, with one row per key. New deltas are in layer 0, older ones below 0.
LAYER = "key_layer"

KEYED_COLUMNS = (DELETED, BUCKET, LAYER)

_BUCKETING_PROPERTY = "landfall.layered_bucketing"


class _Layer(NamedTuple):
    bucket: int
    number: int


class KeyedTable:
    """A merge-on-read table. Deletes leave an ``is_deleted`` tombstone, so late older changes cannot restore a key."""

    def __init__(self, table: Table, config: MergeConfig):
        self.rule = config
        self._bucketing = json.dumps(
            {"key": config.key, "buckets": config.buckets, "key_span": config.key_span}
        )
        properties = {**table.first_properties, _BUCKETING_PROPERTY: self._bucketing}
        self.table = replace(
            table, partition_by=(BUCKET, LAYER), first_properties=properties
        )

    def current_rows(self) -> DataFrame:
        return (
            self._resolved(self.table.read(), self._layers())
            .filter(~col(DELETED))
            .drop(*KEYED_COLUMNS)
        )

    def merge(self, changes_df: DataFrame, item: Column) -> Counter:
        """Merge change records, which must all have a complete key. Replaying them leaves the current rows unchanged.

        Fails unless exactly one row was appended per changed key. Returns the appended row counts per ``item``.
        """
        is_new = not self.table.exists()
        if (
            not is_new
            and self.table.properties().get(_BUCKETING_PROPERTY) != self._bucketing
        ):
            raise TableLayoutError(
                f"{self.table.name} was not created with the bucketing {self._bucketing}"
            )
        is_deleted = coalesce(expr(self.rule.delete_when), lit(False))
        changes_df = changes_df.withColumns(
            {DELETED: is_deleted, BUCKET: self._bucket(), LAYER: lit(int(is_new))}
        )
        self.table.ensure(changes_df.schema)
        stats = count_keys(changes_df, self.rule.key)
        appended_counts = self._append_counted(
            self._winners(changes_df, stats.rows, stats.frequent), stats.keys, item
        )
        if not is_new:
            self.fold()
        return appended_counts

    def fold(self, everything: bool = False) -> tuple[int, int]:
        """Compact the deltas that reach the size or file count threshold, or all deltas if ``everything`` is set.

        Deltas are compacted into the base once they reach half its size, which limits write amplification. Until
        then, small delta files are compacted with each other. Returns the number of files and rows rewritten.
        """
        spark = self.table.spark
        layers = self._layers()
        sizes = self._sizes()
        to_base, to_delta = [], []
        for bucket_layers in layers.values():
            delta_layers = _get_delta_layers(bucket_layers)
            delta_file_count, delta_bytes = (
                sum(sizes[layer][i] for layer in delta_layers) for i in (0, 1)
            )
            base_bytes = sum(sizes[layer][1] for layer in bucket_layers) - delta_bytes
            if delta_layers and (
                everything
                or delta_bytes >= max(base_bytes / 2, MIN_COMPACTION_BYTES.of(spark))
            ):
                to_base += bucket_layers
            elif delta_file_count >= MAX_CHANGE_FILES.of(spark):
                to_delta += delta_layers
        numbers = [0, *(layer.number for layer in sizes)]
        row_count = self._fold(to_base, max(numbers) + 1, layers) + self._fold(
            to_delta, min(numbers) - 1, layers
        )
        return sum(sizes[layer][0] for layer in to_base + to_delta), row_count

    def _fold(
        self, source_layers: list[_Layer], number: int, layers: dict[int, list[_Layer]]
    ) -> int:
        if not source_layers:
            return 0
        stored = self.table.read().filter(self._is_in(source_layers))
        compacted_df = self._resolved(stored, layers).withColumn(LAYER, lit(number))
        counts = self._append_counted(
            compacted_df,
            count_keys(stored, self.rule.key).keys,
            lit(None).cast("string"),
        )
        self.table.drop_partitions(_get_layer_partitions(source_layers))
        return counts.total()

    def _append_counted(
        self, latest_df: DataFrame, key_count: int, item: Column
    ) -> Counter:
        appended_counts = self.table.append_and_count(
            cluster_by_partition(latest_df, [BUCKET]), item
        )
        if appended_counts.total() != key_count:
            raise CountMismatchError(
                str(self.table.name), key_count, appended_counts.total()
            )
        return appended_counts

    def _resolved(
        self, stored: DataFrame, layers: dict[int, list[_Layer]]
    ) -> DataFrame:
        """Deduplicate to one row per key. If the changed keys fit in a broadcast, unchanged rows are not shuffled."""
        delta_layers = [
            layer
            for bucket_layers in layers.values()
            for layer in _get_delta_layers(bucket_layers)
        ]
        if not delta_layers:
            return stored
        is_delta = (col(LAYER) <= 0) | self._is_in(
            layer for layer in delta_layers if layer.number > 0
        )
        base_df = stored.filter(~is_delta)
        delta_df = stored.filter(is_delta)
        delta_count = delta_df.count()
        if delta_count > MAX_BROADCAST_KEYS.of(self.table.spark):
            return self._winners(stored, delta_count + base_df.count())
        key_hash = xxhash64(*map(column, self.rule.key))
        hash_df = broadcast(delta_df.select(key_hash.alias("__hash")))
        matched_df, unchanged_df = (
            base_df.join(hash_df, key_hash == col("__hash"), how)
            for how in ("semi", "anti")
        )
        return unchanged_df.unionByName(
            self._winners(matched_df.unionByName(delta_df), 2 * delta_count)
        )

    def _winners(
        self, changes_df: DataFrame, row_count: int, hot_keys: Sequence[int] = ()
    ) -> DataFrame:
        """Return the latest record for each key.

        Stored rows have no ``hot_keys``: each merge adds at most one row per key, and compaction limits the total.
        """
        key, order_by = self.rule.key, self.rule.order_by
        return latest_per_key(
            repartition_by_key(changes_df, key, order_by, row_count, hot_keys),
            key,
            order_by,
        )

    def _layers(self) -> dict[int, list[_Layer]]:
        """Return each bucket's layers in ascending order."""
        partitions = self.table.spark.sql(
            f"SHOW PARTITIONS {self.table.name}"
        ).collect()
        layers = defaultdict(list)
        for layer in sorted(
            _Layer(*map(int, re.findall(r"-?\d+", name))) for (name,) in partitions
        ):
            layers[layer.bucket].append(layer)
        return layers

    def _sizes(self) -> dict[_Layer, tuple[int, int]]:
        """Return each layer's file count and size in bytes from a file listing, without opening any files."""
        reader = self.table.spark.read.option("__globPaths__", "false")
        files_df = reader.load(self.table.describe().location, "binaryFile")
        sizes = defaultdict(lambda: (0, 0))
        if LAYER in files_df.columns:
            for row in (
                files_df.groupBy(BUCKET, LAYER)
                .agg(count("*"), F.sum("length"))
                .collect()
            ):
                sizes[_Layer(*row[:2])] = row[2:]
        return sizes

    def _is_in(self, layers: Iterable[_Layer]) -> Column:
        return in_partitions(
            self.table.spark, self.table.partition_by, _get_layer_partitions(layers)
        )

    def _bucket(self) -> Column:
        """Return the bucket expression. ``key_span`` groups consecutive keys, so recent keys touch few buckets."""
        if self.rule.key_span is None:
            hash_columns = map(column, self.rule.key)
        else:
            hash_columns = [
                expr(f"{quote_name(self.rule.key[0])} DIV {self.rule.key_span}")
            ]
        return pmod(xxhash64(*hash_columns), lit(self.rule.buckets)).cast("int")


def _get_delta_layers(layers: list[_Layer]) -> list[_Layer]:
    """Return a bucket's layers, excluding its base layer."""
    return layers[:-1] if layers[-1].number > 0 else layers


def _get_layer_partitions(layers: Iterable[_Layer]) -> list[str]:
    return [f'["{layer.bucket}","{layer.number}"]' for layer in layers]
