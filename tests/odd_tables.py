"""A small synthetic test dataset with edge-case rows of every kind."""

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from outskirts.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
NULL_AND_NON_FINITE_POINTS = [
    (None, 1.0),
    (1.0, None),
    (nan, 2.0),
    (3.0, nan),
    (inf, 4.0),
    (5.0, -inf),
    (None, None),
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

# Deliberately malformed CSV lines, and unusual ones that still parse to a valid point.
INVALID_LINES = [
    *[
        "",
        "   ",
        "7",
        "1;2",
        ",",
        "1,",
        ",2",
        '"",2',
        '1," "',
        "x,y",
        "# remark, with a comma",
    ],
    *[
        "NA,1",
        "NaN,1",
        "1,inf",
        "Infinity,1",
        "1e999,1",
        "−1,2",
        "1 mm,2",
        "1d,2",
        "0x1p3,2",
    ],
    *[
        '"1,2',
        '"1,2"',
        '1",2',
        ' "1",2',
        '""1"",2',
        "\t1,2",
        "1.2.3,4",
        ".,1",
        "1e,2",
        "١,2",
    ],
    *["1,2\r", "1\n3,4", "1 2,3", "--1,2", "1_0,2", '",2', "\x001\x00,2"],
]
VALID_LINES = [
    *[
        " 12.5 ,  300 ",
        '"13","310"',
        '" 14 ",320',
        "+15,3.3e2",
        "16.,.34E+3",
        "-0,0",
        "017,350",
    ],
    *[
        "18,360,surplus",
        "19,370,",
        '20,380,"open',
        "21,390" + ",z" * 30_000,
        "1e-999,400",
    ],
    "22.1234567890123456789012345678901234567890,410",
]


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        write_parquet_file(
            folder / f"{name}.parquet", name, rows_by_table.get(name, [])
        )
    return str(folder)


def write_parquet_file(path: Path, table: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of the named table."""
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate the rows for all tables, keyed by table name."""
    rng = np.random.default_rng(7)
    group_points = _with_ids(rng, _make_grouped_rows(rng, 900))
    ids = [row[0] for row in group_points]
    centers = [
        *map(tuple, rng.uniform(-0.2, 1.2, (30, 2))),
        (0.2, 0.2),
        (0.2, 0.2),
        (nan, 0.5),
    ]
    return {
        "points": _with_ids(rng, _make_blobs(rng) + NULL_AND_NON_FINITE_POINTS),
        "start_centers": _with_ids(rng, centers),
        "group_points": group_points,
        "point_groups": [
            (1, "hot", True, 0.01, 5),
            (2, None, None, nan, 0),
            (3, "tall", False, 0.0, -1),
            (4, "tall", True, 1e-300, 1),
            (5, "line", True, 1e300, 30),
            (-6, "flat", False, inf, 2_000_000_000),
            (8, "still", True, 1e-300, 3),
            (99, "unused", True, None, None),
        ],
        "wide_points": _with_ids(rng, _make_wide_rows(rng)),
        "point_feed": _make_feed_rows(rng),
        "point_changes": _changes(rng, ids),
        "point_reviews": [
            (
                n,
                ids[rng.integers(500)],
                _make_timestamp(60 * rng.integers(3)),
                _random_label(rng),
                None,
            )
            for n in range(700)
        ],
        "plain_csv_lines": _make_csv_lines(rng, [None, "\ufeff30,300", None, None]),
        "headed_csv_lines": _make_csv_lines(
            rng, ["0,1", "\ufeffx,y", "", '"länge","höhe"']
        ),
    }


def _make_blob(
    rng: np.random.Generator, n: int, mean: tuple, stddev: tuple
) -> list[tuple]:
    return list(map(tuple, rng.normal(mean, stddev, (n, 2)).tolist()))


def _make_blobs(rng: np.random.Generator) -> list[tuple]:
    means = [(20, 200), (80, 200), (20, 800), (80, 800), (50, 500)]
    blob_points = [
        point for mean in means for point in _make_blob(rng, 160, mean, (3, 20))
    ]
    return (
        blob_points + [(21.0, 210.0)] * 400 + _make_blob(rng, 12, (50, 500), (25, 250))
    )


def _make_grouped_rows(rng: np.random.Generator, n: int) -> list[tuple]:
    groups = {
        1: _make_blob(rng, n, (50, 500), (4, 40))
        + [(58.0, 570.0)] * n
        + [(0.0, 0.0), (100.0, 1e3)],
        2: _make_blob(rng, n // 3, (30, 200), (5, 5)) + NULL_AND_NON_FINITE_POINTS,
        3: _make_blob(rng, n // 3, (80, 600), (0.5, 50)),
        4: _make_blob(rng, n // 6, (20, 800), (1.5, 15))
        + _make_blob(rng, n // 6, (30, 800), (1.5, 15)),
        5: [(x, 100 + 3 * x) for x in rng.uniform(10, 60, 40).tolist()],
        -6: [(x, 300.1) for x in rng.normal(50, 3, 40).tolist()] + [(90.0, 300.1)],
        7: [(70.1, y) for y in rng.normal(500, 30, 40).tolist()],
        8: [(33.3, 333.3)] * 70,
        9: [(1.0, 2.0)],
        10: [(5.0, 50.0), (6.0, 40.0)],
        11: [(5.0, None), (6.0, nan)],
        None: _make_blob(rng, 5, (500, 5000), (1, 1)),
        **{
            2**40 + index: _make_blob(rng, 12, (60, 400), (4, 40)) for index in range(8)
        },
    }
    return [(group, x, y) for group, points in groups.items() for x, y in points]


def _make_wide_rows(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (1, None),
        (1, []),
        (1, [1.0] * 7),
        (1, [9e9] * 200),
        (None, [2.0] * 7 + [5.0]),
    ]
    rows += [(1, [invalid_value] + [1.0] * 7) for invalid_value in (None, nan, inf)]
    for group, size in {1: 400, 2: 150, 3: 2, 4: 1}.items():
        features = rng.normal(size=(size, 1)) * rng.normal(size=7) + rng.normal(
            0, 0.1, (size, 7)
        )
        rows += [(group, [*values, 5.0]) for values in features.tolist()]
    return rows + [rows[20]] * 200


def _make_feed_rows(rng: np.random.Generator) -> list[tuple]:
    points = _make_grouped_rows(rng, 240) + [
        (77, x, y) for x, y in _make_blob(rng, 50, (300, -900), (9, 90))
    ]
    delays = [None, -90, 0, 30, 30, 30, 30, 4000, 86_400, 86_400.000001, 200_000]
    rows = []
    for row in _with_ids(rng, points):
        arrival = 3600 * int(rng.integers(80))
        delay = delays[rng.integers(len(delays))]
        rows.append(
            (
                *row,
                None if delay is None else _make_timestamp(arrival - delay),
                _make_timestamp(arrival),
            )
        )
    return rows + rows[:60] + rows[:1] * 400


def _changes(rng: np.random.Generator, ids: list[int]) -> list[tuple]:
    new_values = _make_grouped_rows(rng, 60)
    rows = [
        (
            int(rng.choice([*ids[:300], *range(-40, 0)])),
            _make_timestamp(rng.integers(3)),
            bool(rng.random() < 0.3),
            *new_values[rng.integers(len(new_values))],
        )
        for _ in range(600)
    ]
    rows = _with_ids(rng, rows)
    return rows + rows[:50]


def _make_csv_lines(rng: np.random.Generator, headers: list[str | None]) -> list[tuple]:
    texts = [f"{x},{y}" for x, y in _make_blobs(rng)] + INVALID_LINES + VALID_LINES
    lines = [
        (int(rng.random() < 0.2), texts[index]) for index in rng.permutation(len(texts))
    ]
    lines = [*enumerate(headers), *lines, (2, "40,400"), (2, "40,400"), (3, "no point")]
    lines = [
        (2**35 + file_index, text) for file_index, text in lines if text is not None
    ]
    ids = np.cumsum(rng.integers(1, 9, len(lines))) - 500
    return [(int(ids[index]), *lines[index]) for index in rng.permutation(len(lines))]


def _with_ids(rng: np.random.Generator, rows: list[tuple]) -> list[tuple]:
    ids = (rng.permutation(len(rows)) * 10_000_019).tolist()
    return [(ids[index], *rows[index]) for index in rng.permutation(len(rows))]


def _make_timestamp(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=float(seconds))


def _random_label(rng: np.random.Generator) -> bool | None:
    return [True, False, False, None][rng.integers(4)]
