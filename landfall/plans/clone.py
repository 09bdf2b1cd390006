"""Deep clone: an independent copy of a catalog table."""

from __future__ import annotations

from dataclasses import replace

from landfall import storage
from landfall.config import TableName
from landfall.errors import EmptySourceError, LocationOverlapError
from landfall.results import ItemCounts, LoadResult, Outcome, new_load_id
from landfall.sinks.partitions import cluster_by_partition
from landfall.sinks.table import Table


def clone_table(source_name: TableName, target: Table) -> LoadResult:
    """Overwrite the target's schema and data with the source's. The two tables share no data files.

    The target inherits the source's partitioning unless it specifies its own. Matching partitioning avoids a shuffle.
    """
    spark = target.spark
    source = Table(spark, source_name)
    if str(source.name).lower() == str(target.name).lower():
        raise LocationOverlapError(f"{source.name} cannot be cloned onto itself")
    if not source.exists():
        raise EmptySourceError(f"The source table {source.name} does not exist")
    source_metadata = source.describe()
    for location in (
        target.location,
        target.describe().location if target.exists() else None,
    ):
        if (
            location
            and source_metadata.location
            and storage.paths_overlap(spark, location, source_metadata.location)
        ):
            raise LocationOverlapError(
                f"The copy at {location} would share its files with {source.name}"
            )

    source.refresh()
    df = source.read()
    row_count = df.count()
    target = replace(
        target, partition_by=target.partition_by or source_metadata.partition_columns
    )
    same_partitioning = list(target.partition_by) == source_metadata.partition_columns
    target.redefine(
        df if same_partitioning else cluster_by_partition(df, target.partition_by),
        target.expecting(row_count),
    )
    return LoadResult(
        Outcome.WRITTEN,
        new_load_id(),
        (ItemCounts(None, rows_read=row_count, rows_loaded=row_count),),
    )
