"""Test strict JSON decoding against Python's parser. Test lines are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from landfall import ItemCounts, run_feed
from landfall.errors import ColumnAddedError, ConfigError
from landfall.functions.strict_json import decode_json_objects, is_json_object
from landfall.operators.json_fields import (
    profile_json_fields,
    count_fields_per_item,
    mask_json_values,
)
from landfall.operators.json_schema import infer_schema
from landfall.reports.text_feeds import json_field_census
from landfall.sources.tables import local_table, read_table
from tests.comparison import assert_same_rows
from tests.plain_json import profile_fields, decode, parse_object
from tests.site import day

SCHEMA = "id bigint, name string, dest struct<zip:string,n:bigint>, items array<struct<code:string,qty:bigint>>"
QUARANTINE = {"quarantine": {"table": "quarantine"}}

EDGE_CASE_LINES = [
    *(
        "",
        " ",
        "{}",
        " {}\t",
        "[]",
        "[{}]",
        "null",
        "17",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{},",
        "{}]",
        "{'id':1}",
    ),
    *(
        '{},{"end":1}]}',
        '{}],"x":[1',
        '{},{"end',
        '{"end":1}',
        '{"id":1,}',
        '{"x":[1,]}',
        '{"x":NaN}',
        '{"x":01}',
    ),
    *(
        '{"x":"a\tb"}',
        r'{"x":"\x"}',
        r'{"name":"\x"}',
        '{"x":tru}',
        '{"id":1}/**/',
        '{"dest":{"zip":}}',
        '{"id":1',
    ),
    *(
        f'{{"id":{value}}}'
        for value in (
            "-0",
            "2.0",
            "1e2",
            "1e999",
            '"1"',
            '""',
            "true",
            2**63 - 1,
            2**63,
            -(2**63),
        )
    ),
    *(
        f'{{"name":{value}}}'
        for value in ("1", "true", "{}", "[]", "null", '""', '" "', '"null"', "1e999")
    ),
    *(
        f'{{"dest":{value}}}'
        for value in (
            "{}",
            "[]",
            '""',
            '"{}"',
            '{"zip":1}',
            '{"zip":null,"ZIP":1}',
            "null",
        )
    ),
    *(
        f'{{"items":{value}}}'
        for value in ("[]", "{}", "[null,{}]", "[1,{}]", "[[]]", '["{}"]', '"[]"')
    ),
    '{"items":[{"qty":1.5}]}',
    *(
        '{"id":"x","id":2}',
        '{"id":2,"id":null}',
        '{"dest":5,"dest":{"n":1,"n":2}}',
        '{"ID":"x"," id":"x"}',
    ),
    '{"a.b":1,"a":{"b":1,"c":[[2.5],{"":null}]},"d":[1],"d":"x"}',
    json.dumps(
        {"name": 'quote " slash \\ both \\" é 😀 \n', "dest": {"zip": '\\" \\'}}
    ),
    '{"%s":7}' % "".join(f"\\u{ord(char):04x}" for char in "id"),
]


def generate_mutated_lines(count: int) -> list[str]:
    """Generate lines by randomly replacing, deleting or inserting characters in a valid JSON record."""
    valid_line = json.dumps(
        {
            "id": 10,
            "name": 'a"\\',
            "dest": {"zip": "1"},
            "items": [{"code": "", "qty": 2}],
            "x": [0.5],
        }
    )
    rng, lines = random.Random(1), []
    for _ in range(count):
        line = valid_line
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice(["", *'"\\{}[],: 0.e-u'])
                + line[pos + rng.randint(0, 2) :]
            )
        lines.append(line)
    return lines


def test_decoding_matches_python_parser(spark):
    lines = [*EDGE_CASE_LINES, *generate_mutated_lines(4000)]
    schema = StructType.fromDDL(SCHEMA)
    line_col = col("line")
    decoded_df = decode_json_objects(
        local_table(spark, zip(lines), "line string").repartition(4), line_col, schema
    )
    actual_df = decoded_df.select(
        line_col, is_json_object(line_col), struct("record", "problem")
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (line, parse_object(line) is not None, decode(line, schema))
            for line in lines
        ],
    )


def test_field_profile_matches_python_reference(spark, data_root):
    edge_case_rows = [
        (day(i % 9), line)
        for i, line in enumerate([*EDGE_CASE_LINES, *generate_mutated_lines(500)])
    ]
    assert_same_rows(
        profile_json_fields(
            local_table(spark, edge_case_rows, "item_name string, line_text string")
        ).collect(),
        profile_fields(edge_case_rows),
    )

    data_dir = str(data_root / "sf0.01")
    lines = (
        read_table(spark, data_dir, "landed_shipment_lines")
        .select("item_name", "line_text")
        .collect()
    )
    assert_same_rows(
        json_field_census(spark, data_dir).collect(), profile_fields(lines)
    )


def test_decodes_deeply_nested_and_very_long_lines(spark):
    nested_array = "[" * 1100 + "1.5" + "]" * 1100
    long_text = "s" * 21_000_000
    extra_fields = [
        f'"x":{nested_array}',
        '"x":' + "9" * 1100,
        f'"{"k" * 60_000}":1',
        f'"x":"{long_text}"',
    ]
    valid_lines = [f'{{{field},"id":7}}' for field in extra_fields]
    rows = [(day(1), line) for line in (*valid_lines, valid_lines[0][:-9] + "}")]
    lines_df = local_table(spark, rows, "item_name string, line_text string")
    decoded_df = decode_json_objects(
        lines_df, col("line_text"), StructType.fromDDL(SCHEMA)
    )
    assert decoded_df.select("record.id", "problem").collect() == [(7, None)] * 4 + [
        (None, "malformed")
    ]
    field_counts = {
        (row.field_path, row.json_type): row.line_count
        for row in profile_json_fields(lines_df).collect()
    }
    assert (
        field_counts["$.id", "integer"] == 4
        and field_counts["$.x" + "[]" * 1100, "number"] == 1
    )


def test_lines_with_same_structure_are_identical_after_masking(spark):
    lines = [(json.dumps({"a1": i, "b": [f'"{i}', i + 0.25]}),) for i in range(200)]
    masked_df = (
        local_table(spark, lines, "line string")
        .select(mask_json_values(col("line")))
        .distinct()
    )
    assert masked_df.collect() == [('{"a1": 0, "b": ["", 0.0]}',)]


def test_infers_schema_for_very_wide_records(spark):
    line = json.dumps({f"key{i}": i for i in range(12_000)})
    field_counts = count_fields_per_item(
        local_table(spark, [(day(1), line)], "item_name string, line_text string")
    )
    assert len(infer_schema(field_counts)) == 12_000


def test_load_enforces_declared_schema(site):
    site.land_text(
        day(1),
        '{"ok":true,"price":2,"due":"2024-01-31"}',
        " \t",
        '{"ok":"true"}',
        '{"price":',
        "{}",
    )
    extracts = {
        "src_format": "json_lines",
        "src_schema": "ok boolean, price double, due date",
    }
    result = run_feed(site.spark, site.config(extracts=extracts, loads=QUARANTINE))
    assert result.counts == (ItemCounts(day(1), 5, 2, 2, 1, 0),)
    assert site.rows("line_no", "ok", "price") == [(1, True, 2.0), (5, None, None)]
    quarantined_rows = site.rows("raw_line", "reasons", table="quarantine")
    assert quarantined_rows == [
        ('{"ok":"true"}', ["type"]),
        ('{"price":', ["malformed"]),
    ]


def test_schema_inferred_from_first_item_is_enforced_on_later_items(site):
    extracts = {"src_format": "json_lines", "read_options": {"inferSchema": True}}
    config = site.config(extracts=extracts, loads=QUARANTINE, load_until_drift=True)
    site.land_text(
        day(1),
        '{"id":1,"to":{"kg":1},"tags":["a"]}',
        '{"id":2,"to":{"kg":0.5}}',
        '{"ID":3}',
        '{"id":"x"}',
    )
    run_feed(site.spark, config)
    site.land_text(day(2), '{"Id":4,"to":{"KG":2}}')
    site.land_text(day(3), '{"id":5,"to":{"kg":1,"route":"r"}}')
    with pytest.raises(ColumnAddedError, match=day(3)):
        run_feed(site.spark, config)
    assert site.read().dtypes[3:] == [
        ("id", "bigint"),
        ("tags", "array<string>"),
        ("to", "struct<kg:double>"),
    ]
    assert site.rows("id", "to.kg") == [(1, 1.0), (2, 0.5), (3, None), (4, 2.0)]
    assert site.rows("raw_line", "reasons", table="quarantine") == [
        ('{"id":"x"}', ["type"])
    ]


def test_schema_inference_without_fields_requires_existing_target(site):
    config = site.config(
        extracts={"src_format": "json_lines", "read_options": {"inferSchema": True}},
        loads=QUARANTINE,
    )
    site.land_text(day(1), '{"id":')
    with pytest.raises(ConfigError, match="src_schema"):
        run_feed(site.spark, config)
    site.land_text(day(2), '{"id":1}')
    run_feed(site.spark, config)
    site.land_text(day(3), '{"id":')
    assert run_feed(site.spark, config).counts == (ItemCounts(day(3), 1, 0, 1, 0, 0),)
