from __future__ import annotations

from datetime import datetime
from itertools import product

from landfall.functions.digests import DIGEST_COLUMNS, with_digest
from landfall.sources.tables import local_table


def test_digests_match_only_for_equal_rows(spark):
    strings = [None, "", "a", "aa"]
    arrays = [None, [], [None], ["a"], [None, "a"], ["a", None]]
    structs = [
        None,
        (None,),
        (datetime(2024, 1, 1),),
        (datetime(2024, 1, 1, microsecond=1),),
    ]
    rows = list(product(strings, strings, arrays, structs))
    df = local_table(
        spark,
        rows * 2,
        "a string, `b.c` string, d array<string>, e struct<at:timestamp_ntz>",
    )
    digests = with_digest(df, df.columns).select(*DIGEST_COLUMNS).collect()
    assert digests[: len(rows)] == digests[len(rows) :]
    assert len({hash_value for digest in digests for hash_value in digest}) == 2 * len(
        rows
    )
