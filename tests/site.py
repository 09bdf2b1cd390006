"""A per-test landing folder and database, with helpers to populate and inspect them."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from landfall import Workspace
from landfall.config import TableName
from landfall.functions.sql_text import quote_name
from landfall.session import temporary_setting
from landfall.sinks.table import Table


def day(day_of_month: int) -> str:
    """Return the ``orders`` feed's item name for the given day of January 2024."""
    return f"orders_2024-01-{day_of_month:02}T020000.0000000Z"


class FeedEnvironment:
    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = root
        self.landing = root / "landing"
        self.landing.mkdir()
        self.workspace = Workspace.create(spark)

    def config(
        self,
        mode: str = "append",
        *,
        extracts=None,
        transforms=None,
        loads=None,
        **params,
    ) -> dict:
        """Build a config for an incremental Parquet feed from the landing folder into ``orders``, with overrides."""
        source = {
            "src_table": "orders",
            "src_format": "parquet",
            "src_path": str(self.landing),
        }
        return {
            "extracts": {
                **source,
                "checkpoint_info": self.workspace.checkpoint_info(),
                **(extracts or {}),
            },
            "transforms": transforms,
            "loads": {
                **self.workspace.loads("orders", mode, **params),
                **(loads or {}),
            },
        }

    def land(
        self, item: str, file: str | None = "part-0.parquet", /, **columns
    ) -> None:
        """Write a Parquet file in an item's folder, or as the item itself if ``file`` is None."""
        parquet.write_table(pa.table(columns), self._new_file(item, file))

    @staticmethod
    def texts(values: Iterable[str | None]) -> pa.Array:
        """Build an Arrow array that has string type even if all its values are null."""
        return pa.array(values, pa.string())

    def land_text(
        self, item: str, *lines: str, file: str | None = "part-0.txt"
    ) -> None:
        self._new_file(item, file).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
        )

    def land_unreadable(self, item: str) -> None:
        """Write a deliberately invalid Parquet file, which fails any job that opens it."""
        self.land_text(item, "this is no Parquet file", file="part-0.parquet")

    def damage(self, item: str) -> None:
        """Corrupt the first data bytes of an item's Parquet file, leaving the footer intact."""
        with (self.landing / item / "part-0.parquet").open("r+b") as file:
            file.write(b"PAR1" + b"\xff" * 30)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, replacing ``$`` with the test database name."""
        return self.spark.sql(statement.replace("$", self.workspace.database))

    def table(self, name: str = "orders") -> Table:
        return Table(
            self.spark, TableName(self.workspace.catalog, self.workspace.database, name)
        )

    def read(self, table: str = "orders") -> DataFrame:
        """Read a table with ``item_name`` as the first column, even when it is a partition column."""
        df = self.table(table).read()
        return df.select(
            *map(quote_name, sorted(df.columns, key=lambda name: name != "item_name"))
        )

    def rows(self, *columns: str, table: str = "orders") -> list:
        """Collect a table's rows as sorted tuples, or as scalars if a single column is requested."""
        df = self.read(table).select(*columns or ["*"])
        sorted_rows = [
            tuple(row) for row in df.orderBy(*range(1, len(df.columns) + 1)).collect()
        ]
        return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows

    def logged(self, *columns: str) -> list:
        return (
            self.rows("file_name", *columns, table="load_log")
            if self.table("load_log").exists()
            else []
        )

    def files(self, table: str = "orders") -> set[str]:
        return set(self.table(table).read().inputFiles())

    def _new_file(self, item: str, file: str | None) -> Path:
        path = self.landing / item / file if file else self.landing / item
        path.parent.mkdir(parents=True, exist_ok=True)
        return path


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed partway through."""


def stop(*args, **kwargs) -> None:
    raise SimulatedCrash


def require_incremental_write(df: DataFrame, output_dir: str) -> DataFrame:
    """Pass rows through one task that fails unless a part file appears under ``output_dir`` before the input ends."""
    root = Path(urlparse(output_dir).path)

    def stream_and_await_output(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).to_batches(100)
        deadline = time.monotonic() + 10
        while not any(root.rglob("part-*")):
            assert (
                time.monotonic() < deadline
            ), "the task holds all its rows before it writes any"
            time.sleep(0.05)

    return df.coalesce(1).mapInArrow(stream_and_await_output, df.schema)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(temporary_setting(spark, key, str(value)))
        yield
