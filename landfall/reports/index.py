"""Registry of reports by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from landfall.reports import (
    deliveries,
    drift,
    materials,
    planning,
    postings,
    progress,
    text_feeds,
)

Report = Callable[..., DataFrame]


def _by_name(*reports: Report) -> dict[str, Report]:
    return {report.__name__: report for report in reports}


# Reports that read a snapshot of all feeds.
FLEET_REPORTS = _by_name(
    planning.config_preflight,
    planning.checkpoint_watermarks,
    planning.load_plan,
    planning.catch_up_runs,
    planning.missing_target_definitions,
    planning.unclaimed_objects,
    progress.feed_backlog,
    progress.skipped_items,
    progress.stray_checkpoints,
    progress.items_changed_after_load,
    progress.load_delay_quantiles,
    progress.load_log_audit,
    deliveries.landing_item_inventory,
    deliveries.delivery_gaps,
    deliveries.file_size_forecast,
    deliveries.landing_purge_list,
    drift.schema_drift_verdicts,
    drift.schema_drift_columns,
    drift.schema_version_history,
)

# Reports that read row-level data from individual feeds.
FEED_REPORTS = _by_name(
    postings.standardize_date,
    postings.transform_chain,
    postings.quarantine_load,
    postings.date_format_census,
    postings.item_column_profile,
    postings.approx_item_key_counts,
    postings.unknown_material_references,
    postings.redelivered_items,
    postings.overtaken_changes,
    postings.count_reconcile,
    postings.control_totals,
    postings.row_reconcile,
    materials.remove_spaces,
    materials.conflicting_keys,
    materials.snapshot_changes,
    materials.snapshot_history,
    text_feeds.csv_column_types,
    text_feeds.json_field_census,
)

REPORTS = FLEET_REPORTS | FEED_REPORTS

# Reports that take a cutoff timestamp as their third argument.
REPORTS_WITH_CUTOFF = _by_name(
    deliveries.landing_purge_list, deliveries.file_size_forecast
)
