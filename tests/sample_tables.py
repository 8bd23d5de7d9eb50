"""Small input tables for every job. All rows, including the invalid ones, are synthetic."""

import math
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
CENTRES = np.array([[2.0, -3.0, 11.0], [7.0, 1.0, 9.0], [-3.0, 5.0, 5.0]])
FIRST_DAY = datetime(2025, 2, 26)
HOT_SOURCE = 7_000_000_001
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0, 4.0],
    [0.5] * 2000,
    [None, None, None],
    [2.0, None, 11.0],
    [NAN, 1.0, 9.0],
    [-3.0, INF, -INF],
    [None, NAN, 5.0],
]
EDGE_CASE_LINES = [
    None,
    "",
    " \t\r",
    "x,y,z",
    "# comment",
    "1,2",
    "1,2,3,",
    "1,,3",
    ",",
    "1 2,3",
    "1 2 3 4",
    '"1","2","3"',
    "nan,1,2",
    "1,-Infinity,2",
    "1e999 1 2",
    "1.5d,1,2",
    "0x1p3,1,2",
    "1_0,1,2",
    "３.5,1,2",
    "−1,1,2",
    "1,\u00a02,3",
    "1,2,3\x0b",
    "1,2,3\u2028",
    "1e,2,3",
    ".,1,2",
    ",".join(["1.5"] * 6000),
    " ".join(["1.5"] * 6000) + " x",
    "007.,.5,+1.099E+01",
    " 2e-05\t-3.25  11 \r",
    "2.5\r-3\r11",
    "-0.0 , 1.5 ,\t9\r",
]


def _make_blobs(rng: np.random.Generator, n: int) -> tuple[np.ndarray, np.ndarray]:
    labels = rng.choice(3, n, p=[0.45, 0.3, 0.25])
    shear = np.array([[1.4, 0.5, 0.0], [0.0, 1.2, -0.4], [0.0, 0.0, 1.0]])
    return CENTRES[labels] + rng.normal(size=(n, 3)) @ shear, labels


def _make_covariances(rng: np.random.Generator, k: int, dim: int) -> np.ndarray:
    factors = rng.normal(size=(k, dim, dim)) / math.sqrt(dim)
    return factors @ factors.mT + np.eye(dim)


def _make_mixture_row(weights: object, means: object, covs: object = None) -> dict:
    covs = [np.eye(len(means[0]))] * len(means) if covs is None else covs
    params = {"weights": weights, "means": means, "covs": covs}
    return {
        name: np.asarray(value, dtype=float).tolist() for name, value in params.items()
    }


def _make_observations(rng: np.random.Generator, n: int) -> list[dict]:
    """Generate Gaussian blobs, a third from one hot source, followed by each degenerate case."""
    x, labels = _make_blobs(rng, n)
    source_ids = np.where(rng.random(n) < 1 / 3, 0, rng.integers(1, 12, n)) + HOT_SOURCE
    samples = [
        (int(s), v.tolist(), int(label)) for s, v, label in zip(source_ids, x, labels)
    ]
    degenerate_groups = [
        [[0.1, 0.7, 9.3]] * 7,
        [CENTRES[0] + t * np.array([1.0, 2.0, -1.0]) for t in rng.normal(size=15)],
        CENTRES[1] + rng.normal(size=(20, 2)) @ rng.normal(size=(2, 3)),
        CENTRES[1] + 1e-5 * rng.normal(size=(20, 3)),
        CENTRES[0] + 1e-6 * rng.normal(size=(3, 3)),
        [CENTRES[2]],
        [[0.0, 5.0, 5.0], [-0.0, 5.0, 5.0], *[CENTRES[2]] * 3],
    ]
    for group_index, vectors in enumerate(degenerate_groups):
        samples += [
            (100 + group_index, list(map(float, vector)), 0) for vector in vectors
        ]
    samples += [(None, v.tolist(), 1) for v in rng.uniform(-12, 22, size=(25, 3))]
    samples += [(HOT_SOURCE, [-80.0, 60.0, 30.0], 7)]
    samples += [(HOT_SOURCE, vector, 2) for vector in INVALID_VECTORS]
    days = rng.choice([0, 1, 2, 3, 10, 11], len(samples))
    timestamps = [
        FIRST_DAY + timedelta(int(day), i * 613 % 86_400) for i, day in enumerate(days)
    ]
    return [
        {
            "source_id": source_id,
            "observed_at": None if i % 97 == 5 else timestamps[i],
            "features": vector,
            "label": label if i % 5 == 0 or label == 7 else None,
        }
        for i, (source_id, vector, label) in enumerate(samples)
    ]


def points(rng: np.random.Generator) -> list[dict]:
    rows = _make_observations(rng, 700)
    rows.append(rows[0] | {"observed_at": FIRST_DAY + timedelta(6), "features": None})
    return [
        {"point_id": (i - 100) * 2**33 + i // 2} | row for i, row in enumerate(rows)
    ]


def point_feed(rng: np.random.Generator) -> list[dict]:
    rows = _make_observations(rng, 500)
    before_dst_gap = datetime(2025, 3, 9, 1, 50)
    for seconds in (0, 600, 600, 1200, 1800.000001, 1900, 5000, 5100, 5500, 6000, 6400):
        observed_at = before_dst_gap + timedelta(seconds=seconds)
        rows.append(
            {
                "source_id": HOT_SOURCE,
                "observed_at": observed_at,
                "features": [9.0, 9, 19],
            }
        )
    delays = [timedelta(seconds=s) for s in (5, 5, 5, 3600, 3601, -20, 200_000)]
    events = [
        {
            "event_id": 2**40 + i,
            "source_id": row["source_id"],
            "observed_at": row["observed_at"],
            "sent_at": (row["observed_at"] or FIRST_DAY) + delays[i % len(delays)],
            "features": row["features"],
        }
        for i, row in enumerate(rows)
    ]
    return events + events[::9] + events[-20:]


def point_edits(rng: np.random.Generator, point_ids: list[int]) -> list[dict]:
    target_ids = [point_ids[0]] * 40 + rng.choice(
        [*point_ids[-15:], *point_ids[:30], 1, 2, 3], 80
    ).tolist()
    edits = [
        {
            "edit_id": 3 * 2**40 + i,
            "point_id": point_id,
            "edited_at": FIRST_DAY + timedelta(days=20, hours=int(rng.integers(4))),
            "deleted": bool(rng.random() < 0.25),
            "features": (
                INVALID_VECTORS[i % 10]
                if i % 7 == 0
                else _make_blobs(rng, 1)[0][0].tolist()
            ),
        }
        for i, point_id in enumerate(target_ids)
    ]
    return edits + edits[::6]


def _inject_degenerate_features(x: np.ndarray) -> np.ndarray:
    """Make one of the 32 features constant, one collinear and one far from zero, in place."""
    x[:, 17], x[:, 29] = 4.25, x[:, 3] + x[:, 11]
    x[:, 5] += 25e6
    return x


def make_wide_tables(rng: np.random.Generator) -> tuple[list[dict], dict[str, dict]]:
    factors = np.linalg.cholesky(_make_covariances(rng, 3, 32))
    blobs = [
        _inject_degenerate_features(
            rng.normal(size=32) + rng.normal(size=(150, 32)) @ factor.T
        )
        for factor in factors
    ]
    means = [blob.mean(axis=0) for blob in blobs]
    models = {
        "wide": _make_mixture_row(
            [0.5, 0.3, 0.2], means, [np.cov(blob.T) for blob in blobs]
        ),
        "wide_start": _make_mixture_row(
            [1 / 3] * 3, [blob[:3].mean(axis=0) for blob in blobs]
        ),
    }
    vectors = (
        np.vstack([*blobs, blobs[0][:5]]).tolist()
        + INVALID_VECTORS
        + [[1.0] * 31 + [NAN]]
    )
    return [
        {"wide_id": 2**41 + i, "features": v} for i, v in enumerate(vectors)
    ], models


def mixture_models(rng: np.random.Generator) -> dict[str, dict]:
    plane_basis = rng.normal(size=(3, 2)) * 3
    uniform_weights = [1 / 3] * 3
    return {
        "current": _make_mixture_row(
            [0.45, 0.32, 0.23], CENTRES + 0.2, _make_covariances(rng, 3, 3)
        ),
        "previous": _make_mixture_row(
            [0.25] * 4, [*CENTRES[::-1], [3, -2, 11]], _make_covariances(rng, 4, 3)
        ),
        "single": _make_mixture_row(
            [1], [[2, 0.5, 9]], 8 * _make_covariances(rng, 1, 3)
        ),
        "flat": _make_mixture_row([1], [[2, 0.5, 9]], [plane_basis @ plane_basis.T]),
        "start": _make_mixture_row(uniform_weights, CENTRES + 1),
        "start_b": _make_mixture_row(
            uniform_weights, [[-4, 4, 6], [-2, 7, 4], [4, -1, 10]]
        ),
        "start_c": _make_mixture_row(
            uniform_weights, [[8, 0, 8], [3, -4, 11], [0, -1, 11]]
        ),
        "start_pool": _make_mixture_row(
            [0.2] * 5, [*(CENTRES - 1), [0, 7, 3], [0, -5, 13]]
        ),
    }


def source_models(rng: np.random.Generator) -> list[dict]:
    rows = []
    for i, source_offset in enumerate([0] * 90 + [1, 1, 1, 2, 3, 4, 5, 5, 40]):
        k = [1, 2, 3, 4, 16][i % 5]
        weights = rng.dirichlet(np.ones(k) * 5)
        covs = _make_covariances(rng, k, 3)
        means = CENTRES[np.arange(k) % 3] + rng.normal(size=(k, 3))
        if k == 4:
            weights = [0.0, 0.3, 0.3, 0.4]
            means[2], covs[2] = means[1], covs[1]
        valid_from = FIRST_DAY + timedelta(hours=6 * int(rng.integers(2, 45)))
        keys = {
            "model_id": 2**42 + i * 37 % 101,
            "source_id": HOT_SOURCE + source_offset,
        }
        rows.append(
            keys | {"valid_from": valid_from} | _make_mixture_row(weights, means, covs)
        )
    return rows


def gaussian_specs(rng: np.random.Generator) -> list[dict]:
    mean = [2.0, 0.0, 9.0]
    cov = (5 * _make_covariances(rng, 1, 3)[0]).tolist()
    specs = [
        {
            "mean": mean,
            "cov_matrix": cov,
            "cov_diag": [NAN],
            "cov_scalar": -1.0,
            "draws": 3000,
        },
        {"mean": mean, "cov_diag": [4.0, 0.0, 9.0], "draws": 300},
        {"mean": mean, "cov_scalar": 0.0, "draws": 2},
        {"mean": mean, "cov_scalar": 7.5, "draws": 0},
        {"cov_diag": [40.0, 50.0, 60.0], "draws": -3},
        {
            "mean": mean,
            "cov_matrix": [[4.0, 99, 99], [2, 1, 99], [4, 2, 4]],
            "draws": 1025,
        },
        {"mean": mean},
        {"mean": mean, "cov_matrix": [[1.0, 0, 0], [5, 1, 0], [0, 0, 1]]},
        {"mean": mean, "cov_matrix": [[1.0, None, 0], [0, 1, 0], [0, 0, 1]]},
        {"mean": mean, "cov_matrix": [[1.0, 0, 0], None, [0, 0, 1]]},
        {"mean": [1.0, 2.0], "cov_scalar": 2.0},
        {"mean": mean, "cov_matrix": [[1.0, 0, 0], [0, 1], [0, 0, 1]]},
        {"mean": [NAN, 0.0, 0.0], "cov_diag": [1.0, 1.0]},
        {"mean": [None, 0.0, 0.0]},
        {"mean": mean, "cov_scalar": INF},
        {"mean": []},
        {"cov_matrix": []},
        {"cov_scalar": -2.0},
        {"cov_matrix": _make_covariances(rng, 1, 12)[0].tolist(), "draws": 250},
        {},
    ]
    defaults = dict.fromkeys(["mean", "cov_scalar", "cov_diag", "cov_matrix", "draws"])
    return [
        {"source_id": HOT_SOURCE + i} | defaults | spec for i, spec in enumerate(specs)
    ]


def vector_lines(rng: np.random.Generator) -> list[dict]:
    def make_lines(n: int, separator: str) -> list[str]:
        return [
            separator.join(f"{value:.4f}" for value in vector)
            for vector in _make_blobs(rng, n)[0]
        ]

    files = {
        "Field Log+1.csv": make_lines(150, ",")
        + EDGE_CASE_LINES
        + make_lines(150, ", "),
        "mesuré 100%.txt": make_lines(60, " ") * 2,
        "field log+1.csv": make_lines(40, "\t"),
        "two vectors.txt": ["0,2,9", "-0.0 2 9", "4,1,9"],
        "no vectors.txt": ["x", ""],
        "marked.txt": ["\ufeff1 2 3", "\ufeff4 5 6"],
        "semicolons.txt": [
            "1;2",
            " 3 ;\t4\r",
            "1;2;3",
            "4;5;6",
            "1;;2",
            "7",
            "\t1\t2\t",
            "1\t\t2",
        ],
    }
    long_name = "Результаты измерений датчика " * 4 + "за прошлый год.txt"
    files[long_name] = files["field log+1.csv"][:30]
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [
        {"line_id": 2**43 + 3 * i, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(lines)
    ]


def report_lines(rng: np.random.Generator) -> list[dict]:
    def make_report(k: int, dim: int, n: int) -> dict[int, str | None]:
        means = 4 * rng.normal(size=(k, dim))
        covs = _make_covariances(rng, k, dim)
        lines = [rng.dirichlet(np.ones(k) * 9).tolist()]
        lines += [
            line.tolist() for mean, cov in zip(means, covs) for line in (mean, *cov)
        ]
        for label in rng.integers(k, size=n).tolist():
            lines.append([*(means[label] + 1.5 * rng.normal(size=dim)).tolist(), label])
        return {
            line_no: ", ".join(map(str, line)) for line_no, line in enumerate(lines, 1)
        }

    invalid_lines = [
        "",
        None,
        "1, 2, 3",
        "1, 2, 3, 3",
        "1, 2, 3, -1",
        "1, 2, 3, 0.5",
        "nan, 2, 3, 0",
    ]
    reports = [
        make_report(3, 3, 300) | dict(enumerate(invalid_lines, 400)),
        make_report(2, 1, 40),
        make_report(1, 6, 30),
        make_report(5, 2, 3),
        make_report(2, 2, 0),
        make_report(2, 2, 9) | {1: "nan, 0.5"},
        make_report(2, 2, 9) | {2: None},
        make_report(2, 2, 9) | {7: "1.0, 2.0, 3.0"},
        {
            line_no: text
            for line_no, text in make_report(2, 2, 9).items()
            if line_no != 4
        },
        {
            line_no: text
            for line_no, text in make_report(2, 2, 9).items()
            if line_no > 2
        },
    ]
    rows = [
        {"report_id": 2**44 + i, "line_no": line_no, "line_text": text}
        for i, lines in enumerate(reports)
        for line_no, text in lines.items()
    ]
    return rows + rows[::4]


def make_other_tables(rng: np.random.Generator) -> dict[str, list[dict]]:
    vectors = (
        rng.normal(size=(240, 64)) + rng.normal(size=(3, 64))[rng.integers(3, size=240)]
    )
    embeddings = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()
    embeddings += [embeddings[0], *INVALID_VECTORS, [0.125] * 63 + [NAN]]
    values = [*rng.exponential(50, 400).tolist(), 900.0, None, NAN, INF]
    item_columns = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    items = (rng.random((400, 4)) * [50, 1e5, 0.1, 0.08]).tolist()
    items += [[1, None, 0, 0], [1, 5, NAN, 0]]
    return {
        "embeddings": [
            {"vec_id": i, "embedding": vector} for i, vector in enumerate(embeddings)
        ],
        "events": [
            {"event_id": i // 2, "event_type": event_type, "value": value, "user_id": i}
            for i, (value, event_type) in enumerate(
                zip(values, ["lone", *["view", "View", None] * 200])
            )
        ],
        "lineitem": [
            dict(zip(item_columns, item), l_orderkey=i // 3, l_returnflag=flag)
            for i, (item, flag) in enumerate(
                zip(items + items[:9], cycle(["A", "a", "A", None]))
            )
        ],
    }


_NARROW_TYPES = {
    "label": pa.int32(),
    "draws": pa.int32(),
    "embedding": pa.list_(pa.float32()),
}


def write_all(output_dir: Path) -> None:
    """Write every table to Parquet, with its rows in random order."""
    rng = np.random.default_rng(7)
    wide_points, wide_models = make_wide_tables(rng)
    models = mixture_models(rng) | wide_models
    tables = make_other_tables(rng) | {
        "points": points(rng),
        "point_feed": point_feed(rng),
        "wide_points": wide_points,
        "mixture_models": [
            {"model_name": name} | model for name, model in models.items()
        ],
        "source_models": source_models(rng),
        "gaussian_specs": gaussian_specs(rng),
        "vector_lines": vector_lines(rng),
        "report_lines": report_lines(rng),
    }
    tables["point_edits"] = point_edits(
        rng, [row["point_id"] for row in tables["points"]]
    )
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows).take(rng.permutation(len(rows)))
        schema = pa.schema(
            (f.name, _NARROW_TYPES.get(f.name, f.type)) for f in table.schema
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")
