"""Exception hierarchy for load failures, so a scheduler can distinguish them by type."""

from __future__ import annotations


class LoadError(Exception):
    """Base class of all errors raised by this library."""


class ConfigError(LoadError):
    """A feed config has missing or conflicting settings."""


class ConfigNotFoundError(ConfigError):
    """No config file exists at the expected path."""


class LocationOverlapError(ConfigError):
    """The target location overlaps the source, so writing would modify source data."""


class EmptySourceError(LoadError):
    """The source does not exist, or holds nothing although something must be loaded."""


class DatabaseNotFoundError(LoadError):
    """The database of a table does not exist. Loads create tables, never databases."""


class TargetExistsError(LoadError):
    """The target already exists and the save mode does not allow writing to it."""


class TableLayoutError(LoadError):
    """A table's storage layout makes the requested change unsafe."""


class InvalidHeaderError(LoadError):
    """A header contains an empty or duplicate column name, so it cannot define a table schema."""


class MalformedLinesError(LoadError):
    """Some lines do not fit the feed's layout and there is no quarantine to take them."""


class CountMismatchError(LoadError):
    """A table's row count does not match the number of rows expected to be written."""

    def __init__(self, table: str, expected: int, actual: int, item: str | None = None):
        scope = table if item is None else f"item {item!r} in {table}"
        super().__init__(f"Expected {expected} rows of {scope}, found {actual}")
        self.item = item
        self.difference = expected - actual


class SchemaDriftError(LoadError):
    """An item's schema differs from the target's. Neither that item nor any later item is written."""

    verdict: str
    finding: str

    def __init__(
        self,
        item: str | None,
        table_column: str | None = None,
        source_column: str | None = None,
    ):
        subject = "The source" if item is None else f"Item {item!r}"
        detail = self.finding.format(
            table_column=table_column, source_column=source_column
        )
        super().__init__(
            f"{subject} {detail}. To accept the change, overwrite with overwriteSchema on."
        )
        self.item = item
        self.table_column = table_column
        self.source_column = source_column


class ColumnDroppedError(SchemaDriftError):
    verdict = "dropped"
    finding = "has fewer columns than the target"


class ColumnAddedError(SchemaDriftError):
    verdict = "added"
    finding = "has more columns than the target"


class ColumnMismatchError(SchemaDriftError):
    verdict = "mismatch"
    finding = "has a column {source_column!r} that differs in name or type from the target's {table_column!r}"


class FeedsFailedError(LoadError):
    """One or more feeds in a run failed. ``outcomes`` holds each feed's result or exception, in order."""

    def __init__(self, targets: list[str], outcomes: list):
        failures = [
            f"{name}: {error}"
            for name, error in zip(targets, outcomes)
            if isinstance(error, BaseException)
        ]
        super().__init__(
            "\n".join([f"{len(failures)} of {len(outcomes)} feeds failed", *failures])
        )
        self.outcomes = outcomes
