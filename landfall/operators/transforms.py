"""Column transforms available in a feed config, applied in the order they are listed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from landfall.errors import ConfigError
from landfall.functions.dates import ISO_DATE, is_invalid_date, reformat_date
from landfall.functions.sql_text import column
from landfall.functions.text import remove_spaces


@dataclass(frozen=True)
class Transform(ABC):
    """A row-level transform that computes string columns from the input ``columns``."""

    columns: tuple[str, ...]

    @abstractmethod
    def convert(self, value: Column) -> Column:
        """Return the transformed value for one input column."""

    @property
    def outputs(self) -> tuple[str, ...]:
        """The output column name for each input column."""
        return self.columns

    def losses(self) -> dict[str, Column]:
        """Return the conditions under which this transform nulls out a value, keyed by rejection reason."""
        return {}

    def apply(self, df: DataFrame) -> DataFrame:
        cols_by_lower_name = {name.lower(): name for name in df.columns}
        missing_cols = [
            name for name in self.columns if name.lower() not in cols_by_lower_name
        ]
        if missing_cols:
            raise ConfigError(
                f"A transform lists columns that the source does not have: {missing_cols}"
            )
        output_cols = [
            cols_by_lower_name.get(name.lower(), name) for name in self.outputs
        ]
        return df.withColumns(
            {
                output_col: self.convert(_as_string(input_col))
                for input_col, output_col in zip(self.columns, output_cols)
            }
        )


@dataclass(frozen=True)
class StandardizeDate(Transform):
    """Convert dates from the source format to the target format. Values invalid in the source format become null."""

    dt_src_format: str
    dt_target_format: str = ISO_DATE

    def convert(self, value: Column) -> Column:
        return reformat_date(value, self.dt_src_format, self.dt_target_format)

    def losses(self) -> dict[str, Column]:
        return {
            f"bad_{name}": is_invalid_date(_as_string(name), self.dt_src_format)
            for name in self.columns
        }


@dataclass(frozen=True)
class RemoveSpaces(Transform):
    """Remove all leading, inner and trailing spaces (U+0020)."""

    def convert(self, value: Column) -> Column:
        return remove_spaces(value)


@dataclass(frozen=True)
class DeriveMonth(Transform):
    """Write a date column's ``yyyy-MM`` month to the column named by ``into``; ``unknown`` if missing or invalid."""

    dt_src_format: str
    into: str

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.into,)

    def convert(self, value: Column) -> Column:
        return coalesce(
            reformat_date(value, self.dt_src_format, "yyyy-MM"), lit("unknown")
        )


TRANSFORMS: dict[str, type[Transform]] = {
    "standardize_date": StandardizeDate,
    "remove_spaces": RemoveSpaces,
}


def get_transform_entries(
    section: Mapping | Sequence[Mapping] | None,
) -> list[tuple[str, Mapping]]:
    """Return the ``(name, settings)`` pairs from a config's ``transforms`` section, in order.

    The section maps transform names to settings. It can also be a list of such mappings, so a transform can repeat.
    """
    mappings = [section] if isinstance(section, Mapping) else section or []
    return [entry for mapping in mappings for entry in mapping.items()]


def parse_transforms(
    section: Mapping | Sequence[Mapping] | None,
) -> tuple[Transform, ...]:
    return tuple(
        _parse_transform(name, settings)
        for name, settings in get_transform_entries(section)
    )


def apply_transforms(df: DataFrame, transforms: Iterable[Transform]) -> DataFrame:
    """Apply transforms in order, passing the output of each to the next."""
    for transform in transforms:
        df = transform.apply(df)
    return df


def _parse_transform(name: str, settings: Mapping) -> Transform:
    if name not in TRANSFORMS:
        raise ConfigError(f"Unknown transform {name!r}; known are {sorted(TRANSFORMS)}")
    columns = settings.get("Column_List")
    if not isinstance(columns, (list, tuple)):
        raise ConfigError(f"Transform {name!r} needs a Column_List")
    params = {
        key: value
        for key, value in (settings.get("params") or {}).items()
        if value not in (None, "")
    }
    try:
        return TRANSFORMS[name](tuple(columns), **params)
    except TypeError as error:
        raise ConfigError(f"Transform {name!r} has wrong params: {error}") from error


def _as_string(name: str) -> Column:
    return column(name).cast("string")
