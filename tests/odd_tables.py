"""Small synthetic tables with edge cases for reports: nulls, duplicates, ties and near matches.

Values are sampled from small pools so that rows collide often, and each key is skewed toward one value.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

MIB = 1024 * 1024
DATES = [
    *(
        None,
        "",
        "  ",
        "\t",
        "n/a",
        "05/01/2024",
        "13/12/2023",
        "12/13/2023",
        "29/02/2024",
        "29/02/2023",
        "31/04/2024",
    ),
    *(
        "01/01/0000",
        "01/01/0001",
        "10/10/1582",
        "31/12/9999",
        "5/1/2024",
        "05/01/24",
        " 05 / 01 / 2024",
    ),
    *(
        "05/01/2024\n",
        "05/01/2024 00:00",
        "٠٥/٠١/٢٠٢٤",
        "20240105",
        "00000000",
        "2024-01-05",
    ),
    *("05.01.2024", "05x01x2024"),
]
CODES = [
    None,
    "",
    "  ",
    "M 1",
    "M1",
    " M1 ",
    "m1",
    "M\t1",
    "M\N{NO-BREAK SPACE}1",
    *(f"M{n}" for n in range(2, 25)),
]
TEXTS = [None, "", " ", "a", "A", "é", "😀", "\N{FULLWIDTH TILDE}", "line\nbreak"]
TIMES = [
    datetime(2024, 1, 5) + timedelta(days, microseconds=days % 2)
    for days in (0, 1, 2, 9, 15, 16, 27, 30, 35)
]
FLAGS = [None, "", "true", "TRUE", " true", "false", "false", "false"]
TABLES = ["a", "a", "a", "A", "b", "c", "", None]
FOLDERS = ["/in/a", "/in/a", "/in/b", "/in/b/", "/in/c"]
LAYOUTS = [
    *([("x", "int"), ("y", "string")],) * 6,
    *(
        None,
        [],
        [("x", "int")],
        [("y", "string"), ("x", "int")],
        [("X", "int"), ("y", "string")],
    ),
    *(
        [("x", "int"), ("y", None)],
        [("x", "int"), None],
        [("x", "int"), (None, None)],
        [("x", "int"), None, None],
    ),
]


def write_edge_case_tables(output_dir: Path, like: Path, seed: int) -> str:
    """Write all tables to ``output_dir``, using the schemas of the sample tables in ``like``."""
    rng = random.Random(seed)
    landed_postings = _generate_postings(rng)
    tables = {
        "landed_postings": landed_postings,
        "stored_postings": _generate_stored_postings(rng, landed_postings),
        "landed_materials": _generate_materials(rng),
        "landed_partner_lines": _generate_partner_lines(rng),
        "landing_files": _files(rng),
        "load_log": _generate_load_log(rng),
        "feed_configs": _generate_feeds(rng),
        "catalog_objects": _generate_catalog(),
        "landed_shipment_lines": _generate_shipment_lines(rng),
        "landing_markers": _generate_markers(
            rng, sorted({row[0] for row in landed_postings})
        ),
    }
    for name, rows in tables.items():
        schema = parquet.read_schema(like / f"{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        parquet.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_markers(rng: random.Random, items: list[str]) -> list[tuple]:
    """Generate success markers, some at midnight, for all but the third-last item, plus invalid markers for all."""
    folder = "/landing/erp/postings"
    incomplete_item = items[-3]
    markers = [
        (folder, item, "_SUCCESS")
        for item in [*items, "no such item"]
        if item != incomplete_item
    ]
    markers += [
        (path, item, name)
        for item in items
        for path, name in ((folder, "_success"), ("/other", "_SUCCESS"))
    ]
    return [
        (
            "/".join(marker),
            *marker,
            datetime(2024, 1, rng.choice([2, 9, 15, 15, 17, 29])),
        )
        for marker in markers
    ]


def _posting_item(day_of_month: int) -> str:
    return f"postings_2024-01-{day_of_month:02}T020000.0000000Z"


def _generate_postings(rng: random.Random) -> list[tuple]:
    pools = (
        *(
            [None, 1, 1, 1, 2, 3, 4, 5],
            [None, 10, 10, 20],
            [None, *"NUDd"],
            [None, *TIMES[:3]],
            [None, 7],
            CODES,
        ),
        *(
            TEXTS,
            DATES,
            DATES,
            [None, Decimal("9999999999999.99"), Decimal(0)],
            [None],
            TEXTS,
        ),
    )
    payloads = [tuple(map(rng.choice, pools)) for _ in range(120)]
    rows = [
        (_posting_item(rng.choice([1, 1, 1, *range(1, 9)])), *rng.choice(payloads))
        for _ in range(400)
    ]
    original_rows = [row[1:] for row in rows if row[0] == _posting_item(2)]
    timestamped_row = next(row for row in original_rows if row[3])
    shifted_row = (
        *timestamped_row[:3],
        timestamped_row[3] + timedelta(microseconds=1),
        *timestamped_row[4:],
    )
    variants = {
        f"{_posting_item(2)} copy+1": original_rows[::-1],
        _posting_item(9): original_rows,
        _posting_item(10): [*original_rows, original_rows[0]],
        _posting_item(11): [
            shifted_row if row == timestamped_row else row for row in original_rows
        ],
        "POSTINGS_2024": payloads[:3],
    }
    return rows + [
        (item, *payload)
        for item, item_rows in variants.items()
        for payload in item_rows
    ]


def _generate_stored_postings(
    rng: random.Random, landed_postings: list[tuple]
) -> list[tuple]:
    by_day = {
        day: [row for row in landed_postings if row[0] == _posting_item(day)]
        for day in range(1, 9)
    }
    modified = [(*by_day[3][0][:-1], "edited"), *by_day[3][1:]]
    unmatched = [
        (item, *rng.choice(landed_postings)[1:])
        for item in (None, None, "postings_2023-06-01")
    ]
    return [
        *by_day[1],
        *by_day[2][1:],
        *modified,
        *by_day[4],
        *by_day[4],
        *by_day[5][:3],
        *by_day[7][:5],
        *unmatched,
    ]


def _generate_materials(rng: random.Random) -> list[tuple]:
    sizes = [None, (None, None, None), (1, 2, 3), (1, None, 3)]
    pools = (
        *(
            TEXTS,
            DATES,
            [None, Decimal(1), Decimal(2)],
            [None, 0.0, -0.0, float("nan")],
            [None, False, True],
        ),
        *([None, date(2024, 1, 1)], sizes, [None, [], [None], ["a", "b"], ["b", "a"]]),
    )
    baseline = {code: tuple(map(rng.choice, pools)) for code in CODES}

    def sample_attributes(code: str | None) -> list:
        return [
            value if rng.random() < 0.9 else rng.choice(pool)
            for value, pool in zip(baseline[code], pools)
        ]

    items = [f"materials_2024-01-0{day}" for day in (1, 2, 3, 5, 6, 7)]
    rows = [
        (item, code, *sample_attributes(code))
        for item in items
        for code in rng.choices(CODES, k=55)
    ]
    return [*rows, ("materials_2024-01-04", " ", *baseline[None])]


def _generate_partner_lines(rng: random.Random) -> list[tuple]:
    default_header = "PARTNER|/BIC/ZNAME|Postal Code|COUNTRY|CREATED_ON|/BIC/ZLIMIT"
    headers = [
        default_header,
        default_header,
        default_header.lower(),
        "a|b|c",
        "a|a|A",
        "1||2024-01-01",
        "a",
        "",
    ]
    pools = [["", "1", "-007"], ["1", "2.50", "9" * 19], ["2024-02-29", ""]]
    pools += [["2023-02-29", "1.", ' "é😀', "29.02.2024"], [""]]
    rows = []
    for item, file in (
        (f"partners_{item:02}", f"f {file}+.csv")
        for item in range(12)
        for file in range(1 + item % 2)
    ):
        header = rng.choice(headers)
        column_pools = [rng.choice(pools) for _ in header.split("|")]
        lines = [
            "|".join(map(rng.choice, column_pools))
            for _ in range(rng.choice([0, 4, 4]))
        ]
        line_numbers = sorted(rng.sample(range(50), 7))
        rows += [
            (item, file, line_no, line)
            for line_no, line in zip(line_numbers, [header, *lines, "", "x|y"])
        ]
    return rng.sample(rows, len(rows))


def _generate_shipment_lines(rng: random.Random) -> list[tuple]:
    lines = [
        *(
            "",
            " \t",
            "{}",
            "null",
            "17",
            "[{}]",
            "{} {}",
            '{"shipment_id":1',
            '{"carrier":"é😀","Carrier":5}',
        ),
        *(
            '{"shipment_id":1,"doc_no":null,"dest":{"country":"XA"}}',
            '{"doc_no":"1"}',
            '{"doc_no":2.0}',
        ),
        *(
            '{"packages":[{"qty":2,"material_code":"M 1"},null]}',
            '{"packages":[1]}',
            '{"dest":1,"dest":{}}',
        ),
    ]
    files = [
        (f"shipments_{item}", f"f {file}+.json")
        for item in range(5)
        for file in range(1 + item % 2)
    ]
    rows = [
        (*file, line_no, rng.choice(lines))
        for file in files
        for line_no in rng.sample(range(50), 12)
    ]
    return [*rows, ("shipments_blank", "f", 1, "")]


def _item_name(rng: random.Random, table: str) -> str:
    timestamps = [
        f"2024-01-{day:02}T{time_of_day}"
        for day in range(1, 16)
        for time_of_day in ("020000", "02:00:00")
    ]
    edge_cases = [
        "2022-12-31T000000",
        "2023-01-01T01:01:01.1644818",
        "2024-02-30T000000_2024-02-01T000000",
    ]
    edge_cases += [
        "2024-01-03T240000",
        "2024-01-03T235960",
        "0000-01-01T000000",
        "2024-01-03T02:0000",
    ]
    return f"{rng.choice([table] * 9 + [table.upper()])}_{rng.choice([*timestamps, *edge_cases])}Z"


def _files(rng: random.Random) -> list[tuple]:
    rows = []
    for file_index in range(400):
        folder = rng.choice(FOLDERS)
        size = rng.choice(
            [0, 1, -30 * MIB, 16 * MIB, 16 * MIB, 64 * MIB, 128 * MIB, 300 * MIB]
        )
        item = _item_name(rng, folder[4])
        rows.append(
            (
                f"{folder}/{item}/{file_index}",
                folder,
                item,
                size,
                rng.choice(TIMES),
                rng.choice(LAYOUTS),
            )
        )
    file_items = [
        ("/in/silent", "x", TIMES[0], None),
        ("/in/new", "x", TIMES[-1], []),
        ("/in/a", "notes", TIMES[1], None),
    ]
    arrival_times = {
        1: TIMES[0],
        2: TIMES[5],
        3: datetime(2024, 1, 15),
        9: TIMES[-1],
        10: TIMES[5],
        11: TIMES[-1],
    }
    file_items += [
        ("/landing/erp/postings", _posting_item(day), time, None)
        for day, time in arrival_times.items()
    ]
    return rows + [
        (f"{folder}/{item}", folder, item, 5, time, schema)
        for folder, item, time, schema in file_items
    ]


def _generate_load_log(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(250):
        table = rng.choice(
            ["A", "A", "A", "A", "B", "a", " A ", "\tA", "", None, "RETIRED"]
        )
        item = min(_item_name(rng, "b" if table == "B" else "a") for _ in range(12))
        rows.append(
            (
                rng.choice([item] * 9 + [None]),
                table,
                rng.choice([None, datetime(2024, 1, 20), *TIMES]),
            )
        )
    rows += [
        (f"a_2024-01-0{day}T020000Z", "A", rng.choice(TIMES)) for day in range(1, 7)
    ]
    rows += [("zz_test", "C", TIMES[2])]
    posting_items = [_posting_item(day) for day in (1, 1, 2, 3, 4, 6)] + [
        "postings_2023-06-01",
        None,
    ]
    return [
        *rows,
        *((item, "POSTINGS", time) for item, time in zip(posting_items, TIMES)),
    ]


def _generate_feeds(rng: random.Random) -> list[tuple]:
    transforms = [
        None,
        [],
        [None],
        [("remove_spaces", ["x"], None, None)],
        [("Remove_Spaces", None, None, None)],
    ]
    pools = (
        *(
            ["erp"],
            ["main"],
            TABLES,
            ["parquet"] * 6 + ["Delta", None],
            [*FOLDERS * 2, "/in/empty", "/", None],
        ),
        *(
            FLAGS,
            FLAGS,
            FLAGS,
            transforms,
            ["lake"] * 8 + ["LAKE", None],
            ["s"] * 5 + ["t", "u"],
            [*"abcdefABC", ""],
        ),
        ["managed", "External", "external"],
        [None, "/in/a//", "/in", "/in/a/t", "/in/ab", "/out"],
        *([None, "Append", "errorifexists", "upsert"], ["parquet"], FLAGS),
    )
    return [(feed_id, *map(rng.choice, pools)) for feed_id in range(60)]


def _generate_catalog() -> list[tuple]:
    tables = [
        (f"lake.s.{name}", "managed", schema)
        for name, schema in zip("abcd", (*LAYOUTS[5:8], LAYOUTS[-2]))
    ]
    return [("lake.s", "schema", None), ("lake.u", "managed", None), *tables]
