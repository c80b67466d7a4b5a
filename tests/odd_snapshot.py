"""Generate a synthetic snapshot of edge cases: nulls, ties, duplicates and malformed text."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daylake.schema import EVENT_COLUMNS
from tests.builders import EVENT_ARROW_SCHEMA, HEADER

_TEXT = pa.string()
_LONG = pa.int64()
_FLAG = pa.bool_()
_CLOCK = pa.timestamp("us")
_LINES_SCHEMA = pa.schema({"source_file": _TEXT, "line_no": _LONG, "line_text": _TEXT})
_ARROW_SCHEMAS = {
    "shop_events": EVENT_ARROW_SCHEMA,
    "stored_events": pa.schema(
        [
            *EVENT_ARROW_SCHEMA.remove(len(EVENT_COLUMNS)),
            *(
                ("event_time_utc", _TEXT),
                ("event_time_kst", _CLOCK),
                ("partition_key", _TEXT),
            ),
        ]
    ),
    "landing_files": pa.schema(
        {
            "source_file": _TEXT,
            "is_directory": _FLAG,
            "size_bytes": _LONG,
            "modified_at": _CLOCK,
        }
    ),
    "landing_lines": _LINES_SCHEMA,
    "resent_lines": _LINES_SCHEMA,
    "load_markers": pa.schema({"marker_name": _TEXT, "created_at": _CLOCK}),
    "load_ledger": pa.schema(
        {
            "source_file": _TEXT,
            "batch_id": _LONG,
            "status": _TEXT,
            "recorded_at": _CLOCK,
        }
    ),
    "catalog_partitions": pa.schema({"partition_key": _TEXT, "registered_at": _CLOCK}),
    "erasure_requests": pa.schema(
        {"request_id": _LONG, "user_id": _LONG, "requested_at": _CLOCK}
    ),
}

_FILE_NAMES = [
    *(
        "a.csv",
        "A.CSV",
        "b c.csv",
        "x[1].csv",
        "p%20q+r.csv",
        "it's{a,b}*?.csv",
        "주문.csv",
    ),
    *(
        "plain",
        "d_csv",
        "e.csv.tmp",
        "${x}#1;=&.csv",
        "back\\slash.csv",
        " padded.csv ",
    ),
]
_SKIPPED_FILE_NAMES = ["_hidden.csv", ".dot.csv", "k=v/nested.csv", "_k=v.csv"]
_EDGE_CASE_TIMES = [
    *(
        None,
        "",
        "junk",
        "12:00:00",
        "2024-02-30 00:00:00 UTC",
        "2024-03-01 24:00:00",
        "2024-3-1",
    ),
    *("2024-03-01 00:00:00 utc", " 2024-03-01", "2024-03-01 00:00:60"),
    *("2024-03-11", "2024-03-11 UTC"),
    *("1969-12-31 23:59:59.9Z", "1988-07-01 14:00:00 UTC", "2099-12-31T23:59:59-18:00"),
    *("2024-03-10 07:00:00+18:01", "2024-03-09T17:30:00.123456789012+00:00 UTC"),
]
_COMMON_EVENT_TYPES = ["view", "cart", "purchase"]
_COLUMN_CHOICES = {
    "event_type": [
        *_COMMON_EVENT_TYPES * 4,
        "remove_from_cart",
        "VIEW",
        "cart ",
        "",
        None,
    ],
    "product_id": [*[1] * 6, *range(2, 16), -5, 0, None],
    "category_id": ["0041", "41", "7" * 19, "", None],
    "category_code": ["a", "a.b", "a.b.c", "A.b", "a..c", ".", "", "a.", " a", None],
    "brand": [
        "acme",
        " ACME ",
        "É",
        "é",
        "é",
        "가방",
        "😀",
        "￮",
        'a "b", c',
        " ",
        "",
        None,
    ],
    "price": [
        *[9.99] * 8,
        1.005,
        0.0,
        -0.0,
        -3.5,
        2e9,
        float("nan"),
        float("inf"),
        None,
    ],
    "user_id": [*[7] * 10, *range(10, 30), -1, 0, 2**40, None],
    "user_session": [
        *["hot"] * 10,
        *(f"s{n}" for n in range(20)),
        "S1",
        "",
        "x" * 3000,
        None,
    ],
}
_BAD_NUMBERS = [
    *("7.0", " 7", "+7", "-0", "1e3", "12f", "0x1F"),
    *("2147483648", "-2147483648", "$5", ".5"),
]
_HEADERS = [
    *[HEADER] * 5,
    "﻿" + HEADER.upper().replace(",", " , "),
    ",".join(reversed(EVENT_COLUMNS)),
    HEADER.replace(",", ";"),
    "brand,,event_time,brand,extra,price,a,b,c,user_id",
]


def write_empty_snapshot(output_dir: Path) -> str:
    return write_snapshot(output_dir, {})


def write_edge_case_snapshot(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    events = [
        (*_random_event(rng), rng.choice([*_FILE_NAMES, "gone.csv"]))
        for _ in range(1_500)
    ]
    events += [
        (*row[:-1], rng.choice(_FILE_NAMES)) for row in rng.choices(events, k=200)
    ]
    files = {
        name: _file(rng, name, events) for name in _FILE_NAMES + _SKIPPED_FILE_NAMES
    }
    files |= {
        "copy.csv": files["a.csv"],
        "half.csv": files["a.csv"][:40],
        "head.csv": [HEADER],
    }
    files["copy.csv"] = ["", *files["copy.csv"][1:], "\t", "," * 21_000]
    listing = [
        (name, False, 1 + len(lines), _random_boundary_time(rng))
        for name, lines in files.items()
    ]
    listing += [
        ("k=v", True, 4096, _random_boundary_time(rng)),
        ("zero.csv", False, 0, _random_boundary_time(rng)),
    ]
    resent_files = {
        name: _file(rng, name, events) for name in ("a.csv", "x[1].csv", "new.csv")
    }
    markers = ["a.csv.check", "a.csv.done", "b c.csv.old", "plain"]
    markers += ["d_csv.check", "A.check", ".check"]
    statuses = ["started", "started", "committed", "COMMITTED"]
    ledger = [
        (
            rng.choice(_FILE_NAMES[2:]),
            rng.randrange(1, 5),
            rng.choice(statuses),
            _random_boundary_time(rng),
        )
        for _ in range(30)
    ]
    partitions = [
        "null",
        "2024-03-10",
        "2024-03-11",
        "2024-03-18",
        "2023-01-01",
        "it's a/b%20=:",
    ]
    users_to_erase = [7, 7, 11, 99, None]
    tables = {
        "shop_events": events,
        "landing_files": listing,
        "landing_lines": _number_lines(
            files | {"zero.csv": files["a.csv"], "stray": files["a.csv"]}
        ),
        "resent_lines": _number_lines(resent_files | {"gone.csv": [HEADER]}),
        "load_markers": [(name, _random_boundary_time(rng)) for name in markers],
        "load_ledger": ledger + ledger[:5],
        "catalog_partitions": [(key, _random_boundary_time(rng)) for key in partitions],
        "erasure_requests": [
            (n, user, _random_boundary_time(rng))
            for n, user in enumerate(users_to_erase)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["stored_events"] = [
        (
            *row[:-1],
            None,
            rng.choice([None, _random_boundary_time(rng)]),
            rng.choice([*partitions, "", None]),
        )
        for row in events + events[:300]
    ]
    return write_snapshot(output_dir, tables)


def write_snapshot(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every snapshot table to Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in _ARROW_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_boundary_time(rng: random.Random) -> datetime:
    """Return a time within a second of a half hour near Seoul midnight, to hit exact boundaries."""
    midnight = datetime(2024, 3, 1, 15) + timedelta(
        rng.choice([-7, -6, 6, 9, 10, 16, 17, 23, 24, 28])
    )
    return midnight + timedelta(
        seconds=1_800 * rng.randrange(-7, 8) + rng.choice([-1, 0, 0, 1])
    )


def _random_event(rng: random.Random) -> tuple:
    time = (
        rng.choice(_EDGE_CASE_TIMES)
        if rng.random() < 0.1
        else f"{_random_boundary_time(rng)} UTC"
    )
    return time, *(rng.choice(_COLUMN_CHOICES[name]) for name in EVENT_COLUMNS[1:])


def _file(rng: random.Random, file_name: str, events: list[tuple]) -> list[str]:
    rows = [row[:-1] for row in events if row[-1] == file_name and rng.random() < 0.8]
    lines = [
        _random_csv_line(rng, row)
        for row in rows + [_random_event(rng) for _ in range(20)]
    ]
    return [
        rng.choice(_HEADERS),
        *lines,
        "",
        "   ",
        HEADER,
        ",,,,,,,,",
        lines[0],
        "#note\x1fx",
    ]


def _random_csv_line(rng: random.Random, row: tuple) -> str:
    fields = ["" if value is None else str(value) for value in row]
    fields = [
        '"' + text.replace('"', '\\"') + '"' if "," in text else text for text in fields
    ]
    corruption_type = rng.randrange(20)
    if corruption_type == 0:
        fields = fields[: rng.randrange(2, 9)]
    elif corruption_type == 1:
        fields.append(rng.choice(["", "42"]))
    elif corruption_type == 2:
        fields[5] = '""'
    elif corruption_type < 6:
        fields[rng.choice([2, 6, 7])] = rng.choice(_BAD_NUMBERS)
    return ",".join(fields)


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, 5 + 2 * n, line) for name in files for n, line in enumerate(files[name])
    ]
