"""Reports on the raw lines of text feeds: ``landed_partner_lines`` and ``landed_shipment_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.json_fields import profile_json_fields
from landfall.operators.text_types import extract_headers, infer_column_types
from landfall.sources.tables import read_table


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each partner delivery to detect type drift."""
    lines = read_table(spark, data_dir, "landed_partner_lines")
    return infer_column_types(lines, extract_headers(lines), separator="|")


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON field and type in the shipments feed, and when each was first and last seen."""
    return profile_json_fields(read_table(spark, data_dir, "landed_shipment_lines"))
