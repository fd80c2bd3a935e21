"""Generate a small synthetic test dataset, much of it deliberately malformed.

The target correlates with ``p_2`` and with codes {1, 4} of ``b_38``, so models have a signal to learn.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskpanel.spec import CARD_STATEMENTS as SPEC

EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    'say "hi"',
    "x,y",
    "#1",
    "two\nlines",
    "back\\",
    "null",
    "é",
    "￮",
    "😀",
    "z" * 5000,
]
INVALID_DATES = [
    *(None, "", "2021-02-30", "2021-2-3", "2021-02-03T00"),
    *(" 2021-02-03", "2021-02-03\n", "２０２１-02-03", "9" * 999),
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.125,
    0.015,
    -2.5,
    2049.0,
    65519.0,
    65520.0,
    250000.0,
]
EDGE_CASE_SCORES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.0, -0.25, 1.5]
EDGE_CASE_LINES = [
    *(
        "",
        "\r",
        "\r\r",
        " ",
        ",",
        "id",
        "id,",
        ",1",
        '"",1',
        "id,1,",
        "id,1,2",
        "id;1",
        "customer_ID,prediction",
    ),
    *(
        "id,nan",
        "id,inf",
        "id,1e999",
        "id,1d",
        "id,0x1p3",
        "id,1_0",
        "id,١",
        "id,.",
        "id,1e",
        "id,\t1",
        "id,1\r\r",
    ),
    *(
        "id,1\r",
        "id, -.5 ",
        "id,+5.",
        "id,1E-3",
        " id ,1",
        "\ufeffid,1",
        "i\rd,1",
        "#id,1",
        "id,0." + "3" * 10_000,
    ),
    *(
        '"id","0.5"',
        '"a,b",1',
        '"a""b",1',
        'a"b,1',
        '"a"b,1',
        '"a,1',
        '"a,1"',
        '"a,"1"',
        '",1',
        '""",1',
        'id,"1',
    ),
    *(
        '"' + 'x""' * 4000 + '",1',
        '"id" ,1',
        'id, "1"',
        'id," 1 "',
        'id,"0,5"',
        "id,1",
        "id,1",
    ),
]
MODELS = ["model_a", "model_b", "model_c", "model_d"]
POOLED_ACCOUNT = "pooled"

_ARROW_TYPES = {
    "text": pa.string(),
    "byte": pa.int8(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "time": pa.timestamp("us"),
    "ints": pa.list_(pa.int32()),
}
_STATEMENT_COLUMNS = " ".join(
    [
        "load_seq:long loaded_at:time customer_id:text s_2:text",
        *(f"{name}:float" for name in SPEC.numeric + SPEC.redundant),
        *(f"{name}:int" for name in SPEC.categorical),
    ]
)
_RAW_STATEMENT_COLUMNS = " ".join(
    [
        "line_id:long file_name:text customer_ID:text S_2:text",
        *(f"{name.upper()}:float" for name in SPEC.numeric + SPEC.redundant),
        *(f"{name.upper()}:byte" for name in SPEC.categorical),
        "R_1:float R_2:byte R_3:float R_4:float",
    ]
)
TABLE_SCHEMAS = {
    "raw_statements": _RAW_STATEMENT_COLUMNS,
    "train_statements": _STATEMENT_COLUMNS,
    "test_statements": _STATEMENT_COLUMNS,
    "train_labels": "customer_id:text target:long",
    "submission_template": "customer_id:text line_id:long prediction:double",
    "test_scores": "line_id:long model_name:text customer_id:text prediction:double",
    "holdout_scores": "customer_id:text model_name:text fold:int target:byte prediction:double",
    "score_file_lines": "line_id:long file_name:text line_text:text",
    "training_log": "run_id:long fold:int boost_round:int data_split:text metric_name:text metric_value:double",
    "fold_models": "model_id:long model_kind:text fold:int tree_limit:int base_margin:float",
    "tree_nodes": (
        "model_id:long tree_no:int node_no:int node_kind:text feature:text threshold:double left_codes:ints "
        "left_no:int right_no:int gain:double leaf_value:float"
    ),
}


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to ``<folder>/<name>.parquet`` using the table's schema."""
    schema = pa.schema(
        [
            (field.split(":")[0], _ARROW_TYPES[field.split(":")[1]])
            for field in TABLE_SCHEMAS[name].split()
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, folder / f"{name}.parquet")


def write_all_tables(folder: Path) -> str:
    """Write every table in random row order and return the folder path."""
    rng = random.Random(7)
    train_labels = {
        customer: rng.random() < 0.35
        for customer in [*EDGE_CASE_IDS, *(f"train-{i}" for i in range(330))]
    }
    test_labels = {
        customer: rng.random() < 0.35
        for customer in [*EDGE_CASE_IDS, *(f"test-{i}" for i in range(40))]
    }
    template_ids = rng.sample([*test_labels, "never seen"], len(test_labels) - 2)
    model_kinds = ["categorical"] * 2 + ["numeric"] * 2
    models = [
        (2**40 + i, kind, i % 2, 3 + 4 * i, -0.5 * i)
        for i, kind in enumerate(model_kinds)
    ]
    tables = {
        "train_statements": _statements(rng, train_labels, codes=[-1, 0, 1, 2]),
        "test_statements": _statements(
            rng, test_labels, codes=[-1, 0, 2, 9, 2**31 - 1]
        ),
        "train_labels": [
            (customer, int(is_default))
            for customer, is_default in list(train_labels.items())[:-5]
        ]
        + [("no statements", 1)],
        "submission_template": [
            (customer, 3 * i - 20, None) for i, customer in enumerate(template_ids)
        ],
        "test_scores": _generate_score_lines(rng, [*test_labels, None, "unlisted"]),
        "holdout_scores": _generate_holdout_scores(
            rng, {**train_labels, "no statements": True}
        ),
        "score_file_lines": _generate_file_lines(),
        "training_log": _generate_training_log(rng),
        "fold_models": models,
        "tree_nodes": [
            node
            for model in models
            for tree_no in range(11)
            for node in _generate_tree(rng, *model[:2], tree_no)
        ],
        "raw_statements": _generate_raw_statements(rng, test_labels),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))
    return str(folder)


def _statements(
    rng: random.Random, labels: dict[str, bool], codes: list[int]
) -> list[tuple]:
    """Generate normal and degenerate histories, invalid rows, and a pooled account (hot key) with a third of all rows."""

    def random_number() -> float | None:
        return (
            rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.1 else rng.gauss(0.3, 1)
        )

    def random_attributes(is_default: bool) -> list:
        row = {name: random_number() for name in SPEC.numeric}
        row |= dict.fromkeys(SPEC.redundant, 1.0) | {
            name: rng.choice([*codes, None]) for name in SPEC.categorical
        }
        row["p_2"] = rng.gauss(0.2 if is_default else 0.8, 0.25)
        if rng.random() < 0.9:
            row["b_38"] = rng.choice([1, 4] if is_default else [0, 2, 5])
        return list(row.values())

    def iso_date(offset_days: int) -> str:
        return str(dt.date(2020, 11, 1) + dt.timedelta(offset_days))

    def constant_attributes(number: float | None, code: int | None) -> list:
        return [number] * len(SPEC.numeric + SPEC.redundant) + [code] * len(
            SPEC.categorical
        )

    rows = [
        (customer, iso_date(rng.randrange(150)), *random_attributes(is_default))
        for customer, is_default in labels.items()
        for _ in range(
            rng.choice([1, 2, 3, 3, 4, 5, 13] if len(customer) < 8 else [1, 2, 3])
        )
    ]
    rows += rng.sample(rows, 10)
    rows += [("constant", iso_date(60), *constant_attributes(0.1, 3))] * 7
    rows += [
        ("blank", iso_date(day), *constant_attributes(None, None)) for day in (0, 7, 63)
    ]
    rows += [
        ("cancelling", iso_date(day), *constant_attributes(value, 0))
        for day, value in ((1, 1.5), (2, 0.0), (95, -1.5))
    ]
    rows += [
        ("overflowing", iso_date(3), *constant_attributes(3e38, 0)),
        ("ancient", "1582-10-10", *constant_attributes(1.0, 0)),
    ]
    rows += [
        (None, date_str, *random_attributes(False)) for date_str in (iso_date(5), None)
    ]
    rows += [
        (customer, date_str, *random_attributes(False))
        for date_str in INVALID_DATES
        for customer in ("a", "only invalid")
    ]
    pooled_days = [0, 61, 61, 61, 62, 140]
    rows += [
        (POOLED_ACCOUNT, iso_date(rng.choice(pooled_days)), *random_attributes(False))
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    first_loaded_at = dt.datetime(2021, 2, 1, 2, 30)
    return [
        (2**45 * (i - 50), first_loaded_at + dt.timedelta(i * 72 // len(rows)), *row)
        for i, row in enumerate(rows)
    ]


def _generate_raw_statements(
    rng: random.Random, labels: dict[str, bool]
) -> list[tuple]:
    """Generate statements with edge-case file names and four extra columns: a copy of ``p_2``, a flag, a sparse one and an all-null one."""
    file_names = ["a", "a.b", "a/b", "B", "é *", "", "large", "large", "large"]
    return [
        (
            line_id,
            rng.choice(file_names),
            *row,
            row[2],
            rng.choice([-128, 0, 1, None]),
            row[3] if i < 3 else None,
            None,
        )
        for i, (line_id, _, *row) in enumerate(
            _statements(rng, labels, codes=[-1, 0, 1, 127])
        )
    ]


def _generate_score(
    rng: random.Random, model: str, is_default: bool = False
) -> float | None:
    """Generate a score quantized to a power-of-two step, so ties between blended scores do not depend on summation order."""
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_SCORES)
    steps = 4 if model == "model_c" else 2**30
    return round((0.7 * rng.random() + 0.3 * is_default) * steps) / steps


def _generate_score_lines(
    rng: random.Random, customers: list[str | None]
) -> list[tuple]:
    lines = [
        (model, customer, _generate_score(rng, model))
        for model in [*MODELS, "other"]
        for customer in rng.sample(customers, len(customers) - 2)
        + rng.sample(customers, 12)
    ]
    lines += [(model, customer, 0.5) for model in MODELS for customer in customers[2:7]]
    lines += [("short", customers[0], 0.1)]
    return [(7 * i, *line) for i, line in enumerate(lines)]


def _generate_holdout_scores(
    rng: random.Random, labels: dict[str, bool]
) -> list[tuple]:
    rows = [
        (
            customer,
            model,
            rng.randrange(5),
            rng.choice([int(is_default)] * 30 + [-1, None]),
            _generate_score(rng, model, is_default),
        )
        for model in MODELS
        for customer, is_default in labels.items()
        if rng.random() < 0.98
    ]
    degenerate_targets = {
        "": [0, 1, 0],
        "007": [1, 1],
        "no/defaults": [0, 0],
        "unknown": [-1],
        "all equal": [1, 0] * 7,
    }
    rows += [
        (EDGE_CASE_IDS[i], model, 0, y, 0.5)
        for model, targets in degenerate_targets.items()
        for i, y in enumerate(targets)
    ]
    return rows


def _generate_file_lines() -> list[tuple]:
    lines_by_file = {
        "a b=c.csv": ["\ufeffid,score", *EDGE_CASE_LINES],
        "007": ["", "id,2"],
        "_é": ["id,3", "id,4"],
        "bare": ["h"],
    }
    return [
        (5 * i, *row)
        for i, row in enumerate(
            (name, line) for name, lines in lines_by_file.items() for line in lines
        )
    ]


def _generate_training_log(rng: random.Random) -> list[tuple]:
    metric_values = [0.79, 0.7931, 0.794, 0.795, 0.796, 0.797, None, math.nan, math.inf]
    rows = [
        (run_id, fold, boost_round, split, metric, rng.choice(metric_values))
        for run_id in range(5)
        for fold in range(5 if run_id else 3)
        for boost_round in range(0, 1500, rng.choice([25, 50, 100]))
        for split, metric in [
            ("valid", "rank_score"),
            ("train", "rank_score"),
            ("valid", "log_loss"),
        ]
        if rng.random() < 0.8
    ]
    rows += [
        (run_id, fold, 25, "valid", "rank_score", 0.5)
        for run_id in (8, 9)
        for fold in range(5)
    ]
    return rows + rng.sample(rows, 400)


def _generate_tree(
    rng: random.Random, model_id: int, model_kind: str, tree_no: int, node_no: int = 0
) -> list[tuple]:
    """Generate a random tree, possibly a single leaf, whose node numbers may have gaps."""
    node_key = (model_id, tree_no, node_no)
    if node_no > 14 or rng.random() < 0.2:
        return [(*node_key, "leaf", "", 0.0, [], -1, -1, 0.0, rng.uniform(-0.5, 0.5))]
    if model_kind == "categorical" and rng.random() < 0.4:
        split = (
            "category",
            rng.choice(SPEC.categorical),
            0.0,
            rng.sample([-1, 0, 1, 2], rng.randrange(4)),
        )
    else:
        numeric_features = [
            rng.choice(SPEC.numeric) + suffix
            for suffix in ("", "_mean", "_min", "_max")
        ]
        feature = rng.choice([*numeric_features, "b_30"])
        split = ("numeric", feature, rng.choice([-1.0, 0.0, 0.333, 2.0]), [])
    left, right = 2 * node_no + 1, 2 * node_no + 2
    descendants = _generate_tree(
        rng, model_id, model_kind, tree_no, left
    ) + _generate_tree(rng, model_id, model_kind, tree_no, right)
    return [(*node_key, *split, left, right, rng.random(), 0.0), *descendants]
