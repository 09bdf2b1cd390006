"""Reports on a CDC feed: accounting postings in ``landed_postings`` and ``stored_postings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from landfall.operators import profiling, reconcile
from landfall.operators.changes import count_out_of_order_keys
from landfall.operators.joins import NameFilter
from landfall.operators.transforms import apply_transforms, parse_transforms
from landfall.plans.inspection import read_quarantine, read_target
from landfall.plans.load import run_feed
from landfall.sources.tables import read_table, read_tables, table_path
from landfall.workspace import Workspace

KEY = ["doc_no", "doc_line"]
DATE_COLUMNS = ["posting_date", "due_date"]
TEXT_COLUMNS = [
    "record_mode",
    "material_code",
    "cost_center",
    *DATE_COLUMNS,
    "currency",
    "memo",
]

# Candidate date formats, tried in this order.
DATE_FORMATS = ["dd/MM/yyyy", "MM/dd/yyyy", "yyyyMMdd", "yyyy-MM-dd", "dd.MM.yyyy"]

STANDARDIZE_DATES = {
    "standardize_date": {
        "Column_List": DATE_COLUMNS,
        "params": {"dt_src_format": "dd/MM/yyyy", "dt_target_format": "yyyy-MM-dd"},
    }
}
CLEAN_PADDED_DATES = {
    "remove_spaces": {"Column_List": ["posting_date", "material_code", "currency"]},
    **STANDARDIZE_DATES,
}


def standardize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings with dates formatted as ``yyyy-MM-dd``. Invalid dates become null."""
    return apply_transforms(
        read_table(spark, data_dir, "stored_postings"),
        parse_transforms(STANDARDIZE_DATES),
    )


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from the landed postings and then standardize dates, so that padded dates still parse."""
    return apply_transforms(
        read_table(spark, data_dir, "landed_postings"),
        parse_transforms(CLEAN_PADDED_DATES),
    )


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of all landed postings and return each row with its destination and quarantine reasons.

    Rows with a missing key or invalid date are quarantined unchanged; valid rows go to the target
    with their dates standardized. Both tables are written to a new workspace and read back.
    """
    workspace = Workspace.create(spark)
    source = {
        "src_table": "postings",
        "src_format": "parquet",
        "src_path": table_path(data_dir, "landed_postings"),
    }
    config = {
        "extracts": {**source, "read_whole_path": True},
        "transforms": STANDARDIZE_DATES,
        "loads": {
            **workspace.loads("postings"),
            "quarantine": {"key": KEY, "bad_dates": True},
        },
    }
    run_feed(spark, config)
    empty_reasons = array().cast("array<string>")
    loaded = read_target(spark, config).withColumns(
        {"destination": lit("target"), "reasons": empty_reasons}
    )
    return loaded.unionByName(
        read_quarantine(spark, config).withColumn("destination", lit("quarantine"))
    )


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date formats in each delivery, to help choose the source format and detect format changes."""
    return profiling.count_date_formats(
        read_table(spark, data_dir, "landed_postings"), DATE_COLUMNS, DATE_FORMATS
    )


def item_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery's text columns: nulls, blanks, distinct values, lengths and most frequent value."""
    return profiling.profile_text_columns(
        read_table(spark, data_dir, "landed_postings"), TEXT_COLUMNS
    )


def approx_item_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct documents, partners and materials per delivery, plus cumulative distinct documents."""
    keys = {"docs": "doc_no", "partners": "partner_id", "materials": "material_code"}
    return profiling.estimate_key_counts(
        read_table(spark, data_dir, "landed_postings"), keys, running="docs"
    )


def unknown_material_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material codes in the postings that are missing from the latest material master extract."""
    postings, materials = read_tables(
        spark, data_dir, "landed_postings", "landed_materials"
    )
    unmatched_codes = profiling.find_unmatched_codes(
        postings, materials, "material_code"
    )
    return unmatched_codes.withColumnRenamed("reference_count", "posting_rows")


def count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed and stored row counts per logged or stored delivery to detect missing and duplicate rows."""
    landed, stored, log = read_tables(
        spark, data_dir, "landed_postings", "stored_postings", "load_log"
    )
    return reconcile.reconcile_item_counts(landed, stored, _logged_items(log))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed and stored amount totals per logged delivery and currency, for accounting sign-off."""
    return reconcile.reconcile_item_totals(
        *_read_logged_rows(spark, data_dir), amount="amount", unit="currency"
    )


def row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows of logged deliveries whose landed and stored counts differ. This also detects modified rows."""
    return reconcile.find_row_differences(*_read_logged_rows(spark, data_dir))


def redelivered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's previously delivered rows and identify any earlier delivery it exactly duplicates."""
    return reconcile.find_redeliveries(read_table(spark, data_dir, "landed_postings"))


def overtaken_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order keys per delivery: those whose change is older than one already delivered.

    If there are any, a merge must order changes by timestamp; using delivery order would overwrite newer changes.
    """
    return count_out_of_order_keys(
        read_table(spark, data_dir, "landed_postings"), KEY, "changed_at"
    )


def _read_logged_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the landed and stored rows, filtered to deliveries in the load log."""
    landed, stored, log = read_tables(
        spark, data_dir, "landed_postings", "stored_postings", "load_log"
    )
    logged_filter = NameFilter(_logged_items(log))
    return logged_filter.keep(landed, "item_name"), logged_filter.keep(
        stored, "item_name"
    )


def _logged_items(log: DataFrame) -> DataFrame:
    return log.filter("table_name = 'POSTINGS'").selectExpr("file_name AS item_name")
