"""The ``delimited`` format: unquoted delimited text, validated line by line.

Unlike Spark's CSV reader, it parses each file using its own header, tracks line numbers and reports
why a line is invalid: ``header``, ``field_count``, ``number`` or ``type``.

Read options:

``sep``             the separator, a comma by default
``header``          whether a file's first line contains the column names
``matchColumns``    ``position`` (default) or ``name``: how fields map to the declared columns
``extrasColumn``    with ``name``, a column that stores undeclared fields as ``name=value``
``inferSchema``     without a declared schema, infer types instead of reading strings
``raggedLines``     fill missing fields with nulls and drop extra ones instead of rejecting the line
``repairHeader``    make empty and duplicate header names unique instead of raising an error
``pattern.<name>``  a regular expression that a column's values must match
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from landfall.errors import ConfigError, InvalidHeaderError
from landfall.functions.fields import field_at, split_fields, parse_typed_field
from landfall.functions.text import ascii_upper
from landfall.operators.text_types import infer_column_types
from landfall.sources.batch import BLANK, Batch, Layout
from landfall.sources.lines import LineReader, TextFiles, find_first_layouts


class DelimitedReader(LineReader):
    @property
    def _separator(self) -> str:
        return self.source.option("sep") or self.source.option("delimiter") or ","

    @property
    def _header_lines(self) -> int:
        return int(self.source.flag("header"))

    def _parse(self, text: TextFiles) -> Batch:
        match_by_name = self.source.option("matchColumns", "position") == "name"
        if not self._header_lines and (match_by_name or self.source.schema is None):
            raise ConfigError(
                "Files without a header need extracts.src_schema and are matched by position"
            )
        if self.source.schema is None:
            return self._as_headed(text)
        schema = StructType.fromDDL(self.source.schema)
        return (
            self._by_name(text, schema)
            if match_by_name
            else self._by_position(text, schema)
        )

    def _by_position(self, text: TextFiles, schema: StructType) -> Batch:
        """Map fields to the declared columns by position. A header mismatch invalidates every line in the file."""
        if self._header_lines:
            lines_df = text.headed_lines(
                wrong_header=col("header") != self._separator.join(schema.names)
            )
        else:
            lines_df = text.lines.withColumn("wrong_header", lit(False))
        values, reject_reason = self._convert(
            schema, range(len(schema)), len(schema), col("wrong_header")
        )
        return self._batch(
            text, self._with_fields(lines_df), Layout.of(schema), values, reject_reason
        )

    def _by_name(self, text: TextFiles, schema: StructType) -> Batch:
        """Map fields to the declared columns by each file's header, ignoring ASCII case. Missing columns are null."""
        names = self._split("header")
        upper_names = transform(names, ascii_upper)
        declared_names = [ascii_upper(lit(name)) for name in schema.names]
        lines_df = text.headed_lines(
            width=size(names),
            places=array(
                *(
                    (array_position(upper_names, name) - 1).cast("int")
                    for name in declared_names
                )
            ),
            labels=zip_with(
                names,
                upper_names,
                lambda name, key: when(~key.isin("", *declared_names), name),
            ),
        )
        positions = [get("places", index) for index in range(len(schema))]
        values, reject_reason = self._convert(schema, positions, col("width"))
        if extras_column := self.source.option("extrasColumn"):
            pairs = zip_with(
                "labels",
                "fields",
                lambda name, value: concat(name, lit("="), _null_if_empty(value)),
            )
            values.append(array_compact(pairs))
            schema = schema.add(extras_column, ArrayType(StringType()))
        return self._batch(
            text, self._with_fields(lines_df), Layout.of(schema), values, reject_reason
        )

    def _as_headed(self, text: TextFiles) -> Batch:
        """Derive the columns from the first file's header. A different header is reported as schema drift."""
        names = self._split("header")
        output_names = (
            _deduplicate_names(names) if self.source.flag("repairHeader") else names
        )
        columns = zip_with(
            output_names,
            names,
            lambda alias, name: _column_struct(alias, col("types")[name]),
        )
        layouts_df = self._typed_headers(text).select(
            "item_name", "file_name", columns.alias("columns")
        )

        layout, *other_layouts = find_first_layouts(layouts_df)
        if len({name.lower() for name in layout.names if name}) < len(layout.names):
            raise InvalidHeaderError(
                f"The header of item {layout.item!r} has an empty or repeated name"
            )
        schema = StructType(
            [StructField(name, DataType.fromDDL(ddl)) for name, ddl in layout.columns]
        )
        values, reject_reason = self._convert(schema, range(len(schema)), len(schema))
        batch = self._batch(
            text, self._with_fields(text.lines), layout, values, reject_reason
        )
        return replace(
            batch,
            deviation=next(iter(other_layouts), None),
            file_layouts=lambda: layouts_df,
        )

    def _typed_headers(self, text: TextFiles) -> DataFrame:
        """Return the headers with a per-item ``types`` map by column name, empty unless ``inferSchema`` is set.

        Each column's type comes from the target, falling back to the first item. Later items keep that type
        if all their values are compatible, so integers in a double column do not count as schema drift.
        """
        if not self.source.flag("inferSchema"):
            return text.headers.withColumn("types", _map_literal({}))
        types_df = text.scratch.cache(
            infer_column_types(text.named_lines(), text.headers, self._separator)
        )
        first_item_df = types_df.filter(
            col("item_name") == text.headers.agg(F.min("item_name")).scalar()
        )
        known_types = dict(
            first_item_df.select("column_name", "inferred_type").collect()
        )
        known_types.update(
            (name, dtype.simpleString()) for name, dtype in self._settled_types.items()
        )
        known_type = _map_literal(known_types)[col("column_name")]
        inferred_type = col("inferred_type")
        is_compatible = (
            (known_type == "string")
            | (col("filled_values") == 0)
            | ((known_type == "double") & (inferred_type == "bigint"))
        )
        entry = struct(
            "column_name", coalesce(when(is_compatible, known_type), inferred_type)
        )
        item_types_df = types_df.groupBy("item_name").agg(
            map_from_entries(collect_list(entry)).alias("types")
        )
        return text.headers.join(item_types_df, "item_name", "left")

    def _split(self, column_name: str) -> Column:
        return split_fields(col(column_name), self._separator)

    def _with_fields(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.withColumn("fields", self._split("line_text"))

    def _convert(
        self,
        schema: StructType,
        positions: Sequence[Column | int],
        expected_field_count: Column | int,
        header_mismatch: Column | None = None,
    ) -> tuple[list[Column], Column]:
        """Return the typed value of each column and the line's first rejection reason."""
        reject_reasons = [when(col("line_text") == "", BLANK)]
        if header_mismatch is not None:
            reject_reasons.append(when(header_mismatch, "header"))
        if not self.source.flag("raggedLines"):
            reject_reasons.append(
                when(size("fields") != expected_field_count, "field_count")
            )
        values = []
        for field, position in zip(schema, positions):
            raw_value = field_at(col("fields"), position)
            pattern = self.source.option(f"pattern.{field.name}")
            if pattern is None and isinstance(field.dataType, StringType):
                values.append(raw_value)
                continue
            values.append(parse_typed_field(raw_value, field.dataType, pattern))
            reject_reason = (
                "number" if isinstance(field.dataType, NumericType) else "type"
            )
            reject_reasons.append(
                when(isnotnull(raw_value) & isnull(values[-1]), reject_reason)
            )
        return values, coalesce(*reject_reasons)


def _column_struct(name: Column, data_type: Column) -> Column:
    return struct(
        name.alias("col_name"), coalesce(data_type, lit("string")).alias("col_type")
    )


def _map_literal(entries: dict[str, str]) -> Column:
    return create_map(*(lit(part) for entry in entries.items() for part in entry)).cast(
        "map<string,string>"
    )


def _null_if_empty(value: Column) -> Column:
    return when(value != "", value)


def _deduplicate_names(names: Column) -> Column:
    """Append ``_c<position>`` to empty names and case-insensitive duplicates."""

    def make_unique(name: Column, index: Column) -> Column:
        occurrences = size(F.filter(names, lambda other: lower(other) == lower(name)))
        return when((name != "") & (occurrences == 1), name).otherwise(
            concat(name, lit("_c"), index.cast("string"))
        )

    return transform(names, make_unique)
