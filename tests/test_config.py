from __future__ import annotations

import copy
import json

import pytest

from landfall import find_feed, parse_feed
from landfall.config import WriteMode, ReadMode
from landfall.errors import ConfigError, ConfigNotFoundError
from landfall.operators.transforms import DeriveMonth, RemoveSpaces, StandardizeDate

CONFIG = {
    "extracts": {
        "src_system": "erp",
        "src_database": "sales",
        "src_table": "Orders",
        "src_format": "Parquet",
        "src_path": "/landing/orders",
        "read_max": "",
        "deep_clone": "",
        "read_after_checkpoint": "",
        "read_options": {},
        "checkpoint_info": {
            "catalog": "lake",
            "schema": "ops",
            "table": "log",
            "file_field": "f",
            "table_field": "t",
        },
    },
    "transforms": {},
    "loads": {
        "tgt_catalog": "lake",
        "tgt_schema": "bronze",
        "tgt_table": "orders",
        "tgt_table_type": "Managed",
        "tgt_location": "ignored for a managed table",
        "load_params": {"mode": "Append", "format": "parquet"},
    },
}
MERGE = {"key": ["id"], "order_by": ["at"]}


def config_with_overrides(**overrides) -> dict:
    """Return a copy of ``CONFIG`` with overrides applied; ``a__b=1`` sets ``config["a"]["b"]``."""
    config = copy.deepcopy(CONFIG)
    for path, value in overrides.items():
        *sections, key = path.split("__")
        section = config
        for name in sections:
            section = section[name]
        section[key] = value
    return config


def test_defaults_to_incremental_append_to_managed_table():
    feed = parse_feed(CONFIG)
    assert (feed.source.selection, feed.target.mode, feed.target.location) == (
        ReadMode.INCREMENTAL,
        WriteMode.APPEND,
        None,
    )
    assert (feed.log.feed_key, feed.log.floor) == (
        "ORDERS",
        "orders_2023-01-01T01:01:01.1644818Z",
    )
    assert str(feed.target.name) == "`lake`.`bronze`.`orders`"


@pytest.mark.parametrize(
    ("changes", "selection"),
    [
        ({"extracts__read_max": "TRUE"}, ReadMode.NEWEST),
        ({"extracts__read_max": True}, ReadMode.NEWEST),
        (
            {"extracts__read_max": "false", "extracts__read_after_checkpoint": "true"},
            ReadMode.INCREMENTAL,
        ),
        (
            {"extracts__read_max": "true", "extracts__src_format": "delta"},
            ReadMode.SNAPSHOT,
        ),
        ({"extracts__read_whole_path": True}, ReadMode.SNAPSHOT),
        ({"extracts__deep_clone": "true", "extracts__src_path": ""}, ReadMode.CLONE),
    ],
)
def test_flags_determine_read_mode(changes, selection):
    assert parse_feed(config_with_overrides(**changes)).source.selection is selection


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"extracts__src_path": ""}, "src_path is required"),
        ({"extracts__src_table": None}, "src_table is required"),
        ({"extracts__read_max": "yes"}, "true or false"),
        (
            {"extracts__read_max": "true", "extracts__read_after_checkpoint": "true"},
            "exclude each other",
        ),
        ({"extracts__src_format": "delta"}, "no items to checkpoint"),
        ({"extracts__checkpoint_info": {}}, "needs extracts.checkpoint_info"),
        ({"extracts__max_batch_bytes": -1}, "positive integer"),
        ({"extracts__read_options": "header"}, "must be an object"),
        ({"loads__load_params__mode": "merge"}, "Unknown mode"),
        ({"loads__load_params__overwriteSchema": "true"}, "needs mode overwrite"),
        (
            {
                "loads__load_params__atomic_overwrite": True,
                "loads__tgt_table_type": "external",
            },
            "managed, unpartitioned",
        ),
        ({"loads__tgt_table_type": "view"}, "managed or external"),
        (
            {"loads__tgt_table_type": "external", "loads__tgt_location": ""},
            "tgt_location is required",
        ),
        ({"loads__merge": {"key": ["id"]}}, "order_by"),
        (
            {"loads__merge": MERGE, "loads__load_params__mode": "overwrite"},
            "need mode append",
        ),
        (
            {"loads__merge": MERGE, "loads__load_params__partition_by": "day"},
            "merge.buckets",
        ),
        ({"loads__quarantine": {"table": "ORDERS"}}, "different tables"),
        ({"transforms": {"trim": {"Column_List": ["a"]}}}, "Unknown transform"),
        ({"transforms": {"remove_spaces": {}}}, "Column_List"),
        (
            {
                "transforms": {
                    "standardize_date": {
                        "Column_List": ["a"],
                        "params": {"dt_src_format": ""},
                    }
                }
            },
            "params",
        ),
    ],
)
def test_rejects_invalid_config(changes, message):
    with pytest.raises(ConfigError, match=message):
        parse_feed(config_with_overrides(**changes))


def test_transforms_preserve_order_and_allow_duplicates():
    spaces = {"remove_spaces": {"Column_List": ["a"]}}
    dates = {
        "standardize_date": {
            "Column_List": ["a"],
            "params": {"dt_src_format": "yyyyMMdd"},
        }
    }
    month = {"column": "a", "into": "month"}
    feed = parse_feed(
        config_with_overrides(
            transforms=[spaces, dates, spaces],
            loads__load_params__partition_by_month=month,
        )
    )
    expected_transforms = (
        RemoveSpaces(("a",)),
        StandardizeDate(("a",), "yyyyMMdd"),
        RemoveSpaces(("a",)),
    )
    assert feed.transforms == (
        *expected_transforms,
        DeriveMonth(("a",), "yyyy-MM-dd", "month"),
    )
    assert feed.target.partition_by == ("month",)


def test_read_options_are_converted_to_strings():
    source = parse_feed(
        config_with_overrides(
            extracts__read_options={"Header": True, "quote": "", "maxColumns": 9}
        )
    ).source
    assert source.options == {"Header": "true", "quote": "", "maxColumns": "9"}
    assert source.flag("header")


def test_options_can_be_nested_under_options_key():
    params = {"mode": "overwrite", "options": {"overwriteSchema": "true"}}
    feed = parse_feed(
        config_with_overrides(
            extracts__read_options={"options": {"header": True}},
            loads__load_params=params,
        )
    )
    assert feed.source.options == {"header": "true"} and feed.target.overwrite_schema


def test_configs_are_found_by_system_database_and_table(tmp_path):
    folder = tmp_path / "erp" / "sales"
    folder.mkdir(parents=True)
    (folder / "orders.json").write_text(json.dumps(CONFIG))
    (folder / "broken.json").write_text('{"loads": {},}')
    assert find_feed(tmp_path, "erp", "sales", "orders") == parse_feed(CONFIG)
    with pytest.raises(ConfigNotFoundError, match="returns.json"):
        find_feed(tmp_path, "erp", "sales", "returns")
    with pytest.raises(ConfigError, match="not valid JSON"):
        find_feed(tmp_path, "erp", "sales", "broken")
