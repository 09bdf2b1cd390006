"""DDL and write operations on a catalog table.

Every change goes through Spark's catalog or writer; table files are never moved or deleted directly.
Task failures and retries are therefore safe: Spark publishes files only when a job commits.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from itertools import batched, takewhile
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from landfall import storage
from landfall.config import TableName
from landfall.errors import CountMismatchError, DatabaseNotFoundError, TableLayoutError
from landfall.functions.sql_text import quote_name, quote_text
from landfall.scratch import ScratchCache
from landfall.session import temporary_setting
from landfall.sinks.partitions import (
    in_partitions,
    partition_clause,
    collect_partitions,
    unsorted_writes,
)
from landfall.sinks.watch import FileChangeDetector

_UNKNOWN_CATALOG_ERRORS = ("CATALOG_NOT_FOUND", "REQUIRES_SINGLE_PART_NAMESPACE")
_REWRITE_SUFFIX = re.compile(r"\.rewrite-[0-9a-f]{32}$")
_PLAIN_FORMATS = ("parquet", "orc")
_PARTITIONS_PER_STATEMENT = 1000

# Inserts into catalog tables read this setting from the session only, not from writer options.
_OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"

# Concurrent jobs writing to the same directory break each other's commits, so writes are serialized per table.
_TABLE_LOCKS = defaultdict(threading.RLock)

# Validates rows that have been written but not yet published, and raises if the check fails.
Verifier = Callable[[DataFrame], object]


class TableMetadata(NamedTuple):
    """A table's storage details, as reported by the catalog."""

    partition_columns: list[str]
    provider: str
    location: str | None
    external: bool
    bucketed: bool


@dataclass(frozen=True)
class Table:
    """A catalog table identified by name. The other settings apply when the table is created."""

    spark: SparkSession
    name: TableName
    format: str = "parquet"
    location: str | None = None
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    first_properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def lock(self) -> threading.RLock:
        return _TABLE_LOCKS[str(self.name).lower()]

    def has_database(self) -> bool:
        try:
            return self.spark.catalog.databaseExists(
                ".".join(map(quote_name, self.name[:2]))
            )
        except AnalysisException as error:
            if error.getCondition() in _UNKNOWN_CATALOG_ERRORS:
                return False
            raise

    def require_database(self) -> None:
        if not self.has_database():
            raise DatabaseNotFoundError(
                f"The database {self.name.catalog}.{self.name.database} does not exist"
            )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self.name))

    def read(self) -> DataFrame:
        return self.spark.table(str(self.name))

    def refresh(self) -> None:
        """Invalidate this session's cached file listing to pick up writes from other sessions."""
        if self.exists():
            self.spark.catalog.refreshTable(str(self.name))

    def describe(self) -> TableMetadata:
        entries = [
            tuple(row[:2])
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        ]

        def parse_section(title: str) -> dict[str, str]:
            remaining = (
                entries[entries.index((title, "")) + 1 :]
                if (title, "") in entries
                else []
            )
            return {
                key: value
                for key, value in takewhile(any, remaining)
                if key != "# col_name"
            }

        details = parse_section("# Detailed Table Information")
        return TableMetadata(
            partition_columns=list(parse_section("# Partition Information")),
            provider=details.get("Provider", "").lower(),
            location=details.get("Location"),
            external=details.get("Type") == "EXTERNAL",
            bucketed="Num Buckets" in details,
        )

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_properties(self, properties: Mapping[str, str]) -> None:
        if properties:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_format_properties(properties)})"
            )

    def sibling(self, suffix: str) -> Table:
        """A managed, unpartitioned table beside this one, for a job's own use."""
        name = self.name._replace(table=f"{self.name.table}_{suffix}")
        return replace(self, name=name, location=None, partition_by=())

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        columns_ddl = schema.toNullable().toDDL()
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING {quote_name(self.format)}"
        ]
        if options := self._options_for(schema):
            clauses.append(f"OPTIONS ({_format_properties(options)})")
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_name, self.partition_by))})"
            )
        if self.location:
            clauses.append(f"LOCATION {quote_text(self._qualified_location())}")
        if self.first_properties:
            clauses.append(
                f"TBLPROPERTIES ({_format_properties(self.first_properties)})"
            )
        self.spark.sql(" ".join(clauses))

    def ensure(self, schema: StructType) -> bool:
        """Create the table or add any missing columns. Return True if it is new and guaranteed to be empty."""
        with self.lock:
            if not self.exists():
                is_empty = self.location is None or not storage.exists(
                    self.spark, self.location
                )
                self.create(schema)
                return is_empty
            existing_columns = {name.lower() for name in self.read().columns}
            missing_columns = StructType(
                [
                    field
                    for field in schema
                    if field.name.lower() not in existing_columns
                ]
            )
            if missing_columns.fields:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({missing_columns.toNullable().toDDL()})"
                )
            return False

    def append(self, df: DataFrame) -> None:
        with self.lock:
            self._insert(self._aligned(df))

    def append_and_count(
        self, df: DataFrame, group_by: Column, scope: Column | str = "true"
    ) -> Counter:
        """Append rows, which must all match ``scope``, and return the appended row counts per group.

        Existing files are not opened if the format exposes file metadata.
        """
        with self.lock:
            detector = FileChangeDetector(lambda: self.read().filter(scope))
            counts_before = (
                Counter()
                if detector.sees_files
                else count_by(self.read().filter(scope), group_by)
            )
            self.append(df)
            appended_counts = count_by(
                detector.added() if detector.sees_files else self.read().filter(scope),
                group_by,
            )
        appended_counts.subtract(counts_before)
        return appended_counts

    def fill(self, df: DataFrame, verify: Verifier) -> None:
        """Populate an empty table and verify the result."""
        self.append(df)
        verify(self.read())

    def overwrite(self, df: DataFrame, verify: Verifier) -> None:
        """Replace all rows after staging and verifying the new data. The table keeps its schema and settings."""
        with self.lock:
            metadata = self.describe()
            if not self._can_be_succeeded(metadata):
                self._through_scratch(
                    self._aligned(df), verify, self._overwrite_in_place
                )
                return
            staging_table = self.sibling(uuid.uuid4().hex)
            self.spark.sql(
                f"CREATE TABLE {staging_table.name.in_catalog} LIKE {self.name.in_catalog}"
            )
            staging_table.set_properties(self.properties())
            self._hand_over(staging_table, df, verify)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, once all their new files are written.

        ``df`` may read from the table itself.
        """
        with self.lock, temporary_setting(self.spark, _OVERWRITE_MODE_CONF, "dynamic"):
            self._insert(self._aligned(df), overwrite=True)

    def redefine(self, df: DataFrame, verify: Verifier) -> None:
        """Replace the table, including its schema and settings, after staging and verifying the new data."""
        with self.lock:
            if not self.exists():
                self._redefine_in_place(df)
                verify(self.read())
            elif (
                self.location
                or self.partition_by
                or not self._can_be_succeeded(self.describe())
            ):
                self._require_home_folder()
                self._through_scratch(df, verify, self._redefine_in_place)
            else:
                staging_table = self.sibling(uuid.uuid4().hex)
                staging_table.create(df.schema)
                self._hand_over(staging_table, df, verify)

    def expecting(self, expected_count: int) -> Verifier:
        def verify(written_df: DataFrame) -> None:
            if (actual_count := written_df.count()) != expected_count:
                raise CountMismatchError(str(self.name), expected_count, actual_count)

        return verify

    def remove_where(self, condition: Column) -> None:
        """Delete the rows matching ``condition``. Rows for which it evaluates to null are kept.

        Only partitions with matching rows are affected, and those left empty are dropped rather than
        rewritten. An unpartitioned table is rewritten in full. Row counts are verified for all rewritten data.
        """
        keep_condition = ~coalesce(condition, lit(False))
        with self.lock:
            df = self.read()
            partition_columns = self.describe().partition_columns
            if not partition_columns:
                if not df.filter(condition).isEmpty():
                    self.rewrite(
                        df.filter(keep_condition),
                        self.expecting(df.filter(keep_condition).count()),
                    )
                return
            affected_partitions = collect_partitions(
                df.filter(condition), partition_columns
            )
            if affected_partitions:
                retained_df = df.filter(
                    in_partitions(self.spark, partition_columns, affected_partitions)
                    & keep_condition
                )
                partitions_to_rewrite = collect_partitions(
                    retained_df, partition_columns
                )
                if partitions_to_rewrite:
                    verify = self.expecting(retained_df.count())
                    self.overwrite_partitions(retained_df)
                    verify(
                        self.read().filter(
                            in_partitions(
                                self.spark, partition_columns, partitions_to_rewrite
                            )
                        )
                    )
                self.drop_partitions(affected_partitions - partitions_to_rewrite)

    def rewrite(
        self, df: DataFrame, verify: Verifier, late: FileChangeDetector | None = None
    ) -> str:
        """Replace all rows of an unpartitioned table with ``df``, which may read from the table itself.

        The data is written to a new sibling directory and verified there; a single catalog update then
        switches the table's location. The old directory is left intact for in-flight readers and rollback,
        and its path is returned. If ``late`` is given, the concurrent appends it detects are copied over.
        """
        with self.lock:
            metadata = self.describe()
            if metadata.external:
                raise TableLayoutError(
                    f"{self.name} must stay at its location; partition it to change it in place"
                )
            if (
                metadata.partition_columns
                or metadata.bucketed
                or metadata.provider not in _PLAIN_FORMATS
            ):
                raise TableLayoutError(
                    f"{self.name} is not a plain Parquet or ORC table and cannot be rewritten"
                )
            new_location = f"{_REWRITE_SUFFIX.sub('', metadata.location)}.rewrite-{uuid.uuid4().hex}"
            df = self._aligned(df)

            def copy_concurrent_appends() -> None:
                while late and late.has_news():
                    late.added().write.save(
                        new_location, metadata.provider, "append", **self.options
                    )

            df.write.save(new_location, metadata.provider, **self.options)
            verify(
                self.spark.read.load(
                    new_location, metadata.provider, df.schema, **self.options
                )
            )
            copy_concurrent_appends()
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {quote_text(new_location)}"
            )
            copy_concurrent_appends()
            return metadata.location

    def superseded_folders(self) -> list[str]:
        """List the sibling directories left behind by rewrites. No table of this library uses them any more."""
        parent, _, current = self.describe().location.rpartition("/")
        base = _REWRITE_SUFFIX.sub("", current)
        names = storage.list_child_names(self.spark, parent)
        return sorted(
            f"{parent}/{name}"
            for name in names
            if name != current and _REWRITE_SUFFIX.sub("", name) == base
        )

    def drop_partitions(self, partitions: Iterable[str]) -> None:
        metadata = self.describe()
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            specs = [
                partition_clause(metadata.partition_columns, partition)
                for partition in batch
            ]
            if metadata.external:
                # Dropping an external table's partition leaves its files, and a later append would expose them again.
                nulls = ", ".join(
                    ["NULL"]
                    * (len(self.read().columns) - len(metadata.partition_columns))
                )
                for spec in specs:
                    self.spark.sql(
                        f"INSERT OVERWRITE {self.name} {spec} SELECT {nulls} WHERE false"
                    )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)}")

    def _can_be_succeeded(self, meta: TableMetadata) -> bool:
        """Return whether renaming a staging table would move its files to this location. Partitions might not move."""
        is_plain = meta.provider in _PLAIN_FORMATS and not (
            meta.external or meta.partition_columns
        )
        return (
            is_plain
            and self.name.catalog.lower() == "spark_catalog"
            and not _REWRITE_SUFFIX.search(meta.location)
        )

    def _hand_over(self, staging_table: Table, df: DataFrame, verify: Verifier) -> None:
        """Populate a staging table and rename it to replace this table. The data is written only once."""
        try:
            staging_table.fill(df, verify)
        except BaseException:
            staging_table.drop()
            raise
        self.drop()
        self.spark.sql(
            f"ALTER TABLE {staging_table.name} RENAME TO {self.name.in_catalog}"
        )

    def _through_scratch(
        self, df: DataFrame, verify: Verifier, write: Callable[[DataFrame], None]
    ) -> None:
        """Stage the data in a scratch directory first, because Spark truncates a table before overwriting it."""
        with ScratchCache() as scratch:
            staged_df = scratch.write(df)
            verify(staged_df)
            write(staged_df)
        verify(self.read())

    def _overwrite_in_place(self, df: DataFrame) -> None:
        is_partitioned = bool(self.describe().partition_columns)
        with (
            temporary_setting(self.spark, _OVERWRITE_MODE_CONF, "static")
            if is_partitioned
            else nullcontext()
        ):
            self._insert(df, overwrite=True)

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        with unsorted_writes(df.sparkSession):
            df.write.insertInto(str(self.name), overwrite=overwrite)

    def _redefine_in_place(self, df: DataFrame) -> None:
        writer = df.write.format(self.format).partitionBy(*self.partition_by)
        writer = writer.options(**self._options_for(df.schema))
        if self.location:
            writer = writer.option("path", self._qualified_location())
        with unsorted_writes(df.sparkSession):
            writer.saveAsTable(str(self.name), mode="overwrite", overwriteSchema=True)
        self.set_properties(self.first_properties)

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Reorder columns to match the table's schema, filling missing metadata columns with nulls."""
        input_columns = {name.lower() for name in df.columns}
        return df.selectExpr(
            *(
                (
                    quote_name(field.name)
                    if field.name.lower() in input_columns
                    else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_name(field.name)}"
                )
                for field in self.read().schema
            )
        )

    def _options_for(self, schema: StructType) -> Mapping[str, str]:
        """Return the options for creating a table with this schema.

        The ORC reader truncates a column name at a backtick and would return nulls for that column. Positional
        matching works around this for top-level columns; there is no workaround for nested fields.
        """
        if self.format != "orc":
            return self.options
        if any("`" in field.dataType.json() for field in schema):
            raise TableLayoutError(
                f"{self.name} cannot be stored as ORC: a nested field has a backtick in its name"
            )
        positional_options = (
            {"orc.force.positional.evolution": "true"}
            if "`" in "".join(schema.names)
            else {}
        )
        return {**positional_options, **self.options}

    def _qualified_location(self) -> str:
        return storage.resolve_path(self.spark, self.location)[1].toString()

    def _require_home_folder(self) -> None:
        """Raise if a rewritten table's original directory still exists.

        Spark would drop the table and then fail to recreate it because its default location is occupied.
        """
        location = self.describe().location or ""
        base_dir = _REWRITE_SUFFIX.sub("", location)
        if (
            self.location is None
            and base_dir != location
            and storage.exists(self.spark, base_dir)
        ):
            raise TableLayoutError(
                f"{self.name} cannot be redefined until its superseded folder {base_dir} is cleared"
            )


def count_by(df: DataFrame, key: Column) -> Counter:
    return Counter(dict(df.groupBy(key).count().collect()))


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_text(key)} = {quote_text(value)}" for key, value in properties.items()
    )
