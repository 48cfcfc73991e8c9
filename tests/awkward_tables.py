"""Small tables covering the edge cases their schemas allow. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from flockwise.flights import FEATURE_HEADERS, FEATURES, WIDTH
from flockwise.sources.tables import SCHEMAS

VALID_NUMBERS = [
    " 15 ",
    "+15",
    "00830",
    "1.5000e+01",
    "\t7\n",
    ".5",
    "5.",
    "-0",
    "1E2\r\n",
    "1e-400",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    " NA ",
    "na",
    "NaN",
    "inf",
    "-Infinity",
    "1e999",
    "17,5",
    "9:00",
    "１５",
    "1\u00a0",
]
INVALID_NUMBERS += [
    "1d",
    "2f",
    "0x1p3",
    "\x011",
    "1\x00",
    "1 2",
    "--1",
    ".",
    "e5",
    '"3"',
    "4\\",
    "a\nb",
]
INVALID_NUMBERS += ["1_000", "x" * 2000]

# Falls in the hour skipped by daylight saving time in the session time zone.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of table ``name``."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``folder`` as Parquet, with its rows shuffled."""
    for name, rows in tables.items():
        shuffled = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
        pq.write_table(arrow_table(name, shuffled), folder / f"{name}.parquet")
    return str(folder)


def build_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = np.random.default_rng(7)
    return {
        "flights": _flights(rng),
        "flight_points": _points(rng),
        "start_centers": _start_centers(rng),
        "sweep_centers": _sweep_centers(rng),
        "scaler_stats": _scaler_stats(),
        "embeddings": _embeddings(rng),
        "csv_lines": _csv_lines(rng),
        "vector_lines": _with_ids(_vector_lines(rng)),
        "center_lines": _with_ids(_center_lines(rng)),
        "k_lines": _with_ids(_K_LINES),
        "text_lines": [
            (i, f"log {i % 4}%/é.txt", line) for i, line in enumerate(_TEXTS * 3)
        ],
        "documents": _with_ids(_TEXTS),
    }


_K_LINES = [
    "2",
    " 3 ",
    None,
    "02",
    "",
    "0",
    "-1",
    "+2",
    "2.0",
    "3\n",
    "\t3",
    "100000",
    "2147483648",
]

_TEXTS = [
    "a b",
    "a  b",
    " a",
    "a  ",
    "",
    "  ",
    None,
    "(a,1) ,) A\tb",
    "é e\u0301\u00a0é 🛫",
    "x\ny \r\n\rz",
]
_TEXTS += ["\n", "a\r", "u\u2028v\x85w\x00", "often " * 300]


def _with_ids(values: list) -> list[tuple]:
    """Pair the values with non-contiguous IDs, starting from a negative one."""
    return [(3 * i - 4, value) for i, value in enumerate(values)]


def _make_blobs(
    rng: np.random.Generator, n_samples: int, n_features: int = WIDTH
) -> np.ndarray:
    centers = np.random.default_rng(1).uniform(0.2, 0.8, (4, n_features))
    return centers[rng.integers(4, size=n_samples)] + rng.normal(
        0, 0.12, (n_samples, n_features)
    )


def _random_load_time(rng: np.random.Generator) -> datetime:
    """Sample a load time, skipping some months and a whole quarter. About 10% fall exactly on a month boundary."""
    month = datetime(2023, int(rng.choice([1, 3, 7, 8, 12])), 1)
    return month + timedelta(
        hours=int(rng.integers(30 * 24)) if rng.random() < 0.9 else 0
    )


def _flights(rng: np.random.Generator) -> list[tuple]:
    versions = {}
    for values in np.rint(_make_blobs(rng, 240) * 100).astype(int):
        cells = [*map(str, values[:11]), "4", str(values[12])]
        versions[int(rng.integers(-5, 120)), _random_load_time(rng)] = cells
    for cells, edge_case in zip(
        versions.values(), VALID_NUMBERS + INVALID_NUMBERS, strict=False
    ):
        cells[rng.integers(11)] = edge_case
    versions[2**62, DST_GAP_TIMESTAMP] = ["50"] * 11 + ["4", "50"]
    versions[0, datetime(2024, 2, 29, 23)] = [None] * WIDTH
    carriers = ["QA", None, " qa", 'a,"b']
    rows = [
        (*key, None, carriers[key[0] % 4], None, "X\nY", None, *cells)
        for key, cells in versions.items()
    ]
    return rows + rows[:20] + [rows[100]] * 120


def _points(rng: np.random.Generator) -> list[tuple]:
    """Generate points where a third are duplicates of one vector and the first feature is constant."""
    vectors = _make_blobs(rng, 300)
    vectors[:, 0] = 0.1
    vectors[200:] = vectors[199]
    rows = []
    for i, vector in enumerate(vectors.tolist()):
        if i < 12:
            vector[i] = [None, math.nan, math.inf, -math.inf][i % 4]
        loaded_at = _random_load_time(rng)
        delays = [
            timedelta(hours=2),
            timedelta(hours=72),
            timedelta(hours=72, microseconds=1),
            timedelta(days=20),
        ]
        scheduled_at = None if i % 29 == 0 else loaded_at - delays[i % 4]
        origin = (
            ["HUB", "HUB", "HUB", None, "hub", " HUB", ""][i % 7]
            if i > 20
            else f"tiny{i // 2}"
        )
        rows.append((i * 2**33 - 2**35, loaded_at, scheduled_at, None, origin, *vector))
    rows.append((1, DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP, "QA", "HUB", *[None] * WIDTH))
    rows.append(
        (
            2,
            DST_GAP_TIMESTAMP + timedelta(hours=70.5),
            DST_GAP_TIMESTAMP - timedelta(hours=2),
            "QA",
            "HUB",
            *vectors[50],
        )
    )
    return rows


def _invalid_centers() -> list:
    return [
        None,
        [],
        [0.5] * 12,
        [0.5] * 14,
        [0.5] * 12 + [None],
        [math.nan] + [0.5] * 12,
        [0.5] * 12 + [-math.inf],
    ]


def _start_centers(rng: np.random.Generator) -> list[tuple]:
    valid = _make_blobs(rng, 5).tolist()
    return _with_ids(
        [*valid[:2], *_invalid_centers(), *valid[2:], valid[1], [40.0] * WIDTH]
    )


def _sweep_centers(rng: np.random.Generator) -> list[tuple]:
    a, b, c, d, e, f = _make_blobs(rng, 6).tolist()
    configs = [
        [a, b],
        [b, a],
        [c, d],
        [a],
        [b],
        [a, a],
        [a, b, c, *_invalid_centers()],
        [d, e, f],
    ]
    configs += [
        _invalid_centers(),
        [a, [9.0] * WIDTH, e],
        [[0.0, *a[1:]], [0.2, *a[1:]], b, c],
        [a, b, c, d, e, f],
    ]
    return [
        (config_id, *center)
        for config_id, centers in _with_ids(configs)
        for center in _with_ids(centers)
    ]


def _scaler_stats() -> list[tuple]:
    edge_cases = [
        (None, 20.0, None, 90.0),
        (50.0, math.nan, 10.0, math.inf),
        (50.0, 0.0, 5.0, 5.0),
    ]
    stats = edge_cases + [(math.inf, 0.0, 0.0, 80.0)] + [(50.0, 20.0, 10.0, 90.0)] * 8
    rows = [
        (name, *feature_stats)
        for name, feature_stats in zip(FEATURES, stats, strict=False)
    ]
    return rows + [("TaxiOut", 1.0, 1.0, 1.0, 2.0), ("gone", 1.0, 1.0, 1.0, 2.0)]


def _embeddings(rng: np.random.Generator) -> list[tuple]:
    vectors = _make_blobs(rng, 60, 64)
    vectors[:, 5] = 0.3
    embeddings = [
        *vectors.tolist(),
        vectors[0].tolist(),
        None,
        [],
        [0.0] * 63,
        [None] * 64,
        [math.nan] * 64,
    ]
    rows = [
        (i, embedding, [-1, 4, None, 7][i % 4])
        for i, embedding in enumerate(embeddings)
    ]
    return rows + [(100, [9.0] * 5 + [0.3] * 59, 99)]


def _csv_lines(rng: np.random.Generator) -> list[tuple]:
    header = ",".join(["Ref", "Carrier", *FEATURE_HEADERS, "Note"])
    valid = [
        f"R{i},QA,{','.join(map(str, rng.integers(500, size=WIDTH)))},"
        for i in range(12)
    ]
    quoted = '"", ,' + ",".join(['" 1 "'] * WIDTH) + ',""""'
    files = {
        "b.csv": [
            header,
            *valid[:4],
            valid[0],
            header,
            "",
            "   ",
            "\t",
            "short,line",
            valid[1] + ",extra",
            "," * 15,
        ],
        "a b+c%20/é:*.csv": [
            header,
            valid[4] + '"x, ""y"""',
            valid[5] + '""',
            valid[6] + " \\ ",
            valid[7] + '"a\\"',
        ],
        "_only header": [header],
        "": ["", valid[8], "#" + valid[9], quoted, valid[10].replace("QA,", "QA,x")],
        "wide.csv": [valid[11], valid[11], "," * 30_000],
    }
    rows = [
        (name, 2 * i + 1, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return [(-i, *row) for i, row in enumerate(rows)]


def _format_vectors(vectors: np.ndarray) -> list[str]:
    return [",".join(map(repr, vector)) for vector in vectors.tolist()]


def _vector_lines(rng: np.random.Generator) -> list:
    valid = _format_vectors(_make_blobs(rng, 80, 14))
    edge_cases = [
        None,
        "",
        " ",
        "7",
        valid[0] + ",",
        valid[0] + ",1",
        valid[1].replace(",", ";"),
        "1e999," * 13 + "1",
        "1d,2",
    ]
    return [*valid, valid[0], valid[2].replace(",", " , "), *edge_cases]


def _center_lines(rng: np.random.Generator) -> list:
    a, b, c = _format_vectors(_make_blobs(rng, 3))
    x, y, z = _format_vectors(_make_blobs(rng, 3, 14))
    valid = [
        f"2@{a}~{b}",
        f"2@{a}~{b}",
        f" 07 @{a}~ {c} ~{a}",
        f"1@{b}\n",
        f"3@{x}~{y}~{z}",
        f"9@{z}~{z}",
        "1@1e0,.5",
    ]
    invalid = [
        None,
        "",
        "\x02@",
        "\n@",
        "2@",
        a,
        f"k@{a}",
        f"0@{a}",
        f"\t2@{a}",
        f"2@{a}~",
        f"2@{a}~{x}",
        f"2@{a}@{b}",
    ]
    return [*invalid[:6], *valid, *invalid[6:], "2@1,NaN", "2@1e999", f"2147483648@{a}"]
