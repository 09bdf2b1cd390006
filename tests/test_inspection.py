from __future__ import annotations

import pytest

from landfall import (
    load_history,
    partition_growth,
    read_quarantine,
    rows_of_load,
    run_feed,
)
from landfall.errors import ConfigError
from tests.site import day


def test_load_history_reports_logged_and_target_row_counts(site):
    config = site.config(partition_by="item_name", loads={"quarantine": {"key": "id"}})
    assert load_history(site.spark, config).isEmpty()
    site.land(day(1), id=[1, 1, None])
    site.land(day(2), id=[2])
    run_feed(site.spark, config)
    site.sql(f"ALTER TABLE $.orders DROP PARTITION (item_name = '{day(2)}')")
    history = load_history(site.spark, config).select(
        "item_name", "rows_loaded", "rows_quarantined", "rows_in_target"
    )
    assert sorted(history.collect()) == [(day(1), 2, 1, 2), (day(2), 1, 0, 0)]
    assert read_quarantine(site.spark, config).select(
        "item_name", "reasons"
    ).collect() == [(day(1), ["no_key"])]
    with pytest.raises(ConfigError, match="no quarantine"):
        read_quarantine(site.spark, site.config())


def test_reports_added_rows_and_partition_growth_per_run(site):
    config = site.config(partition_by="region", stamp_load_id=True)
    site.land(day(1), id=[1, 2], region=["north", "south"])
    run_feed(site.spark, config)
    site.land(day(2), id=[3, 4], region=["south", None])
    site.land(day(3), id=[5], region=["south"])
    latest_run = run_feed(site.spark, config)
    assert sorted(
        row.id for row in rows_of_load(site.spark, config, latest_run).collect()
    ) == [3, 4, 5]
    growth = (
        partition_growth(site.spark, config, latest_run).orderBy("region").collect()
    )
    assert growth == [(None, 0, 1, 1, 1), ("north", 1, 0, 1, 0), ("south", 1, 2, 3, 2)]
    assert rows_of_load(site.spark, config, run_feed(site.spark, config)).isEmpty()
