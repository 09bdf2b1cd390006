"""An isolated scratch directory and database for trial loads and jobs with no configured target."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from landfall.functions.sql_text import quote_name, quote_text
from landfall.scratch import new_scratch_path


@dataclass(frozen=True)
class Workspace:
    """A new directory under ``spark.checkpoint.dir`` and a database that stores its tables there."""

    spark: SparkSession
    root: str
    catalog: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession) -> Workspace:
        root = new_scratch_path(spark, "landfall")
        database = root.rpartition("/")[2]
        spark.sql(
            f"CREATE DATABASE {quote_name(database)} LOCATION {quote_text(root + '/tables')}"
        )
        return cls(spark, root, spark.catalog.currentCatalog(), database)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        return ".".join(map(quote_name, (self.catalog, self.database, name)))

    def loads(self, table: str, mode: str = "append", **load_params) -> dict:
        """Build the ``loads`` config section for a managed target table in this workspace."""
        return {
            "tgt_catalog": self.catalog,
            "tgt_schema": self.database,
            "tgt_table": table,
            "tgt_table_type": "managed",
            "load_params": {"mode": mode, "format": "parquet", **load_params},
        }

    def checkpoint_info(self, table: str = "load_log", **settings) -> dict:
        """Build the ``checkpoint_info`` config section for a load log table in this workspace."""
        return {
            "catalog": self.catalog,
            "schema": self.database,
            "table": table,
            "file_field": "file_name",
            "table_field": "table_name",
            **settings,
        }
