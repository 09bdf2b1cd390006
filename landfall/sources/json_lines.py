"""The ``json_lines`` format: one JSON object per line, validated line by line.

Unlike Spark's JSON reader, it accepts only strictly valid objects, never coerces other JSON types
to strings, tracks line numbers and reports why a line is invalid: ``malformed`` or ``type``.

With a declared schema, lines are decoded against it. With the read option ``inferSchema``, they are
decoded against the target's schema, falling back to the first item's. With neither, valid lines are
kept verbatim in the column ``value``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    col,
    concat,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from landfall.errors import ConfigError
from landfall.functions.layouts import COLUMN_LIST_TYPE, column_list_literal
from landfall.functions.strict_json import decode_json_objects, is_json_object
from landfall.operators.json_fields import count_fields_per_item
from landfall.operators.json_schema import (
    infer_schema,
    is_field_in_schema,
    with_key_variants,
)
from landfall.sources.batch import BLANK, Batch, Layout
from landfall.sources.lines import LineReader, TextFiles, find_first_layouts


class JsonLinesReader(LineReader):
    def _parse(self, text: TextFiles) -> Batch:
        if self.source.schema is not None:
            return self._decode(text, StructType.fromDDL(self.source.schema))
        if self.source.flag("inferSchema"):
            return self._infer(text)
        reject_reason = _flag_blank_line().when(
            ~is_json_object(col("line_text")), "malformed"
        )
        return self._batch(
            text,
            text.lines,
            Layout((("value", "string"),)),
            [col("line_text")],
            reject_reason,
        )

    def _decode(
        self, text: TextFiles, schema: StructType, first_item: str | None = None
    ) -> Batch:
        lines_df = decode_json_objects(text.lines, col("line_text"), schema)
        values = [col("record")[name] for name in schema.names]
        return self._batch(
            text,
            lines_df,
            Layout.of(schema, first_item),
            values,
            _flag_blank_line().otherwise(col("problem")),
        )

    def _infer(self, text: TextFiles) -> Batch:
        """Decode against the target's schema, or else the first item's. Any other field counts as an added column.

        Missing fields are not schema drift, since JSON often omits nulls. An item's layout is therefore the
        expected layout, followed by the first field that the item adds.
        """
        fields_df = text.scratch.cache(count_fields_per_item(text.named_lines()))
        first_item = fields_df.agg(F.min("item_name")).first()[0]
        target_schema = StructType(
            [StructField(*column) for column in self._settled_types.items()]
        )
        schema = target_schema or infer_schema(
            fields_df.filter(col("item_name") == first_item)
        )
        if not schema.fields:
            raise ConfigError(
                "No table can be inferred from these JSON lines; declare extracts.src_schema"
            )
        batch = self._decode(text, with_key_variants(schema, fields_df), first_item)

        first_new_field = F.min(
            when(~is_field_in_schema(schema), struct("field_path", "json_type"))
        )
        columns = concat(
            column_list_literal(batch.layout.columns),
            array_compact(array(first_new_field)).cast(COLUMN_LIST_TYPE),
        )
        layouts_df = fields_df.groupBy("item_name").agg(
            lit("").alias("file_name"), columns.alias("columns")
        )
        drifted_layouts = find_first_layouts(
            layouts_df.filter(size("columns") > len(schema))
        )
        return replace(
            batch,
            deviation=next(iter(drifted_layouts), None),
            file_layouts=lambda: layouts_df,
        )


def _flag_blank_line() -> Column:
    return when(btrim("line_text", lit(" \t")) == "", BLANK)
