"""Test data factories. All ids, names and addresses are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.functions.verdicts import CLASSES
from ledgerwatch.ml.features import FEATURES, SCORED_FEATURES
from ledgerwatch.schemas import TABLES

NAN = float("nan")
NOON = datetime(2025, 3, 10, 12)
MICROSECOND = timedelta(microseconds=1)

HOT_PAYER = "C0000001027"
_PAYERS = ["C0000001021", "C105", "C3", "C4", "c4", "Ç5", "C6 ", "C8", "C9"]
_BENEFICIARIES = ["B1"] * 8 + ["B2", "B7", "C3", "C4", HOT_PAYER, "", ' "B,\n9" ', None]
_AMOUNTS = [
    0.0,
    -1.0,
    -2000.0,
    0.1,
    999.99,
    1000.0,
    5000.0,
    5000.01,
    10000.0,
    19999.99,
    20000.0,
    20000.01,
    90000.0,
]
_AMOUNTS += [95000.5, 99999.99, 100000.0, 199999.99, 200000.0, 1e15, NAN, None] + [
    250.0
] * 6
_RAILS = ["UPI"] * 8 + [
    "NEFT",
    "RTGS",
    "RTGS",
    "rtgs",
    "RTGS ",
    "",
    "none",
    "unknown",
    None,
]
_STATUSES = (
    ["completed"] * 6
    + ["reversed"] * 3
    + ["initiated", "blocked", "Reversed", " reversed", "", None]
)
_IP_ADDRESSES = ["10.0.0.1"] * 8 + [
    "10.0.0.239",
    "10.0.0.240",
    "1.2.3. 0250 ",
    "999",
    "1.2.3." + "9" * 30,
    "1.240.3.",
]
_IP_ADDRESSES += [
    "1.2.3.+250",
    "1.2.3.2 50",
    "1.2.3.00239",
    "1.2.3.٢٥٠",
    "::1",
    "",
    None,
]
_FLAGS = ["Low"] * 4 + ["Medium", "High-Risk", "STR", "STR", "str", "Medium ", None]
_REASONS = [
    "sanctions_hit",
    "high_velocity",
    "high_absolute_value",
    'it\'s, "odd" é',
    "",
    None,
]
_EVENT_GAPS = [timedelta(0)] * 3 + [
    MICROSECOND,
    timedelta(minutes=1),
    timedelta(minutes=2),
    timedelta(minutes=5),
] * 2
_EVENT_GAPS += [timedelta(minutes=10), timedelta(hours=6), timedelta(hours=24)]
_ARRIVAL_DELAYS = [timedelta(seconds=2)] * 6 + [
    timedelta(0),
    timedelta(minutes=-3),
    timedelta(minutes=40),
    timedelta(hours=1),
]
_ARRIVAL_DELAYS += [
    timedelta(hours=1) + MICROSECOND,
    timedelta(days=3),
    timedelta(days=30),
]


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLES[table_name], rows), TABLES[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_payment(number: int, **fields) -> dict:
    """Build a payment that triggers no rules by default, with ``fields`` as overrides."""
    defaults = {
        "payer_id": "C1",
        "beneficiary_id": "B1",
        "amount": 12.5,
        "payment_system": "UPI",
        "status": "completed",
    }
    return {
        "tx_id": f"TX{number:04d}",
        "ts": NOON,
        "received_at": fields.get("ts", NOON),
        **defaults,
        **fields,
    }


def make_edge_case_payments(
    n_rows: int = 450, seed: int = 1, prefix: str = "TX"
) -> list[dict]:
    """Generate payments with a hot payer key, ties, exact window boundaries, duplicates, late arrivals and dirty values.

    Timestamps start within New York's 2025 daylight saving time gap.
    """
    rng = random.Random(seed)
    last_ts_by_payer, rows = {}, []
    for number in rng.sample(range(n_rows), n_rows):
        payer = HOT_PAYER if rng.random() < 0.4 else rng.choice(_PAYERS)
        gap = (
            timedelta(days=rng.choice([10, 30]))
            if rng.random() < 0.02
            else rng.choice(_EVENT_GAPS)
        )
        last_ts_by_payer[payer] = ts = (
            last_ts_by_payer.get(payer, datetime(2025, 3, 9, 2, 15)) + gap
        )
        rows.append(
            {
                "tx_id": f"{prefix}{number}",
                "ts": ts,
                "payer_id": payer,
                "beneficiary_id": rng.choice(_BENEFICIARIES),
                "amount": rng.choice(_AMOUNTS),
                "payment_system": rng.choice(_RAILS),
                "device_id": rng.choice(
                    [f"phone of {payer}", f"tablet of {payer.upper()}", "", None]
                ),
                "ip": rng.choice(_IP_ADDRESSES),
                "status": rng.choice(_STATUSES),
                "received_at": ts + rng.choice(_ARRIVAL_DELAYS),
            }
        )
    rows += rng.sample(rows, n_rows // 10) + rows[:1] * (n_rows // 5)
    rng.shuffle(rows)
    return rows


def make_random_tree(
    rng: random.Random,
    features: tuple[str, ...],
    n_outputs: int,
    max_depth: int,
    cover: int = 256,
) -> list[dict]:
    """Generate the nodes of a random decision tree that splits on values found in the synthetic payments."""
    nodes = [{"cover": cover, "depth": 0}]
    for node in nodes:
        if node["depth"] == max_depth or node["cover"] < 2 or rng.random() < 0.15:
            weights = [rng.random() for _ in range(3)]
            node["outputs"] = [weight / sum(weights) for weight in weights][
                :n_outputs
            ] or None
            continue
        feature, left_cover = rng.choice(features), rng.randrange(1, node["cover"])
        thresholds = {
            "amount": [250.0, 20000.0],
            "log_amount": [7.5],
            "hour": [2.0, 11.5],
            "det_score": [0.0, 85.0],
        }
        node.update(
            feature=feature,
            threshold=rng.choice(thresholds.get(feature, [0.5, 1.0, 3.0])),
        )
        node.update(left_node=len(nodes), right_node=len(nodes) + 1)
        nodes += [
            {"cover": child_cover, "depth": node["depth"] + 1}
            for child_cover in (left_cover, node["cover"] - left_cover)
        ]
    return nodes


def _make_model_trees(rng: random.Random) -> list[dict]:
    trees = [
        ("saved_forest", None, make_random_tree(rng, FEATURES, 3, 5)) for _ in range(5)
    ]
    trees += [
        ("saved_isolation", None, make_random_tree(rng, FEATURES, 0, 8))
        for _ in range(5)
    ]
    trees += [
        ("saved_boosted", class_name, make_random_tree(rng, SCORED_FEATURES, 1, 4))
        for class_name in (*CLASSES * 5, None)
    ]
    return [
        {
            "tree_id": tree_id,
            "model_name": model_name,
            "class_name": class_name,
            "nodes": nodes,
        }
        for tree_id, (model_name, class_name, nodes) in enumerate(trees)
    ]


def _make_rule_configs() -> list[dict]:
    def make_rule(name: str, **params: float | None) -> dict:
        return {
            "rule_name": name,
            "params": [
                {"param": key, "setting": value} for key, value in params.items()
            ]
            or None,
        }

    wide_window_rules = [
        make_rule(
            "velocity",
            velocity_count_window_minutes=1440.5,
            velocity_tx_count_threshold=2.5,
            weight=None,
        ),
        make_rule(
            "structuring",
            structuring_window_hours=1e15,
            structuring_small_amount=1000,
            no_such_setting=1,
        ),
        make_rule("reversal_loop", reversal_loop_count=2),
        make_rule("dormant_spike", dormant_spike_days=-1),
    ]
    edge_case_rules = [
        make_rule("round_number", round_multiple=0.5, weight=-10),
        make_rule("no_such_rule", weight=500),
        make_rule("time_of_day", unusual_start_hour=22, unusual_end_hour=4),
        make_rule("rtgs_small", weight=0),
        make_rule("sanctions"),
    ]
    return [
        {
            "config_version": "wide",
            "rule_list": wide_window_rules,
            "str_threshold": 150,
        },
        {
            "config_version": "it's odd",
            "rule_list": edge_case_rules,
            "high_risk_threshold": 95,
            "medium_threshold": 0,
        },
        {"config_version": "off", "rule_list": []},
    ]


def inbox_lines(*files: tuple[int, str, list[str]]) -> list[dict]:
    """Build inbox rows from (batch id, file type, lines) tuples, assigning line ids in input order."""
    lines = [
        {"batch_id": batch_id, "file_type": file_type, "line_text": text}
        for batch_id, file_type, texts in files
        for text in texts
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _make_deliveries(rng: random.Random) -> list[dict]:
    columns = [
        "timestamp",
        "tx_id",
        "payer_id",
        "amount",
        "beneficiary_id",
        "status",
        "kyc_verified",
        "last_active",
    ]
    records = [
        {
            **row,
            "timestamp": row["ts"].isoformat(),
            "tx_id": f"TX{rng.randrange(400, 520)}",
            "beneficiary_id": rng.choice(["B1", "B1", "B7", None]),
            "kyc_verified": rng.choice([True, False, None]),
            "last_active": rng.choice(
                ["2024-01-01 00:00:00", "2025-03-08T00:00:00", None]
            ),
        }
        for row in make_edge_case_payments(120, seed=3)
    ]
    csv_lines = [
        ",".join(
            "" if record[column] is None else str(record[column]) for column in columns
        )
        for record in records
    ]
    json_lines = [
        json.dumps({column: record[column] for column in columns}) for record in records
    ]
    header = ",".join(columns)
    return inbox_lines(
        (1, "csv", [header, *csv_lines[:60], "", "cut,off"]),
        (2, "jsonl", [*json_lines[60:120], "", "[]", "{}"]),
        (1, "jsonl", json_lines[120:140]),
        (3, "csv", [header]),
        (3, "jsonl", json_lines[140:]),
        (4, "jsonl", [""]),
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate a small version of every input table, with data as dirty as its constraints allow."""
    rng = random.Random(7)
    payments = make_edge_case_payments()
    last_active_times = [
        datetime(2024, 12, 9, 2, 16),
        datetime(2025, 5, 1, 12),
        datetime(2020, 1, 1),
        None,
    ]
    profiles = [
        {
            "customer_id": payer,
            "customer_name": rng.choice([' "Zoë" ', None]),
            "kyc_verified": [False, True, None][i % 3],
            "risk_tier": ["high", "low", "HIGH", "", None][i % 5],
            "created_at": last_active_times[i % 4],
            "last_active": last_active_times[i % 4],
        }
        for i, payer in enumerate([HOT_PAYER, *_PAYERS[:-2], "never pays"])
    ]

    archive_by_tx_id, archive_rows = {}, []
    for row in make_edge_case_payments(260, seed=2, prefix="TX0001000001"):
        verdict = {
            "kyc_verified": rng.choice([True, False, None]),
            "risk_tier": rng.choice(["low", " high", "", "none", None]),
            "score": rng.choice([0, 0, 0, -10, 40, 100, 100, 170, 250, 400, None]),
            "reasons": rng.choice([None, rng.choices(_REASONS, k=rng.randrange(4))]),
            "flag": rng.choice(_FLAGS),
        }
        archive_rows.append(
            archive_by_tx_id.setdefault(row["tx_id"], {**row, **verdict})
        )

    scores = []
    for tx_id in [*archive_by_tx_id, "TX not archived"]:
        for model_name in rng.sample(
            ["forest", "boosted", "another"], rng.randrange(1, 4)
        ):
            prob_str = rng.choice(
                [0.0, 0.0, 0.25, 1 / 3, 0.4, 0.5, 0.65, 1.0, round(rng.random(), 2)]
            )
            prob_normal = rng.choice([0.0, (1 - prob_str) / 2, 1 - prob_str])
            probabilities = {
                "prob_normal": prob_normal,
                "prob_str": prob_str,
                "prob_suspicious": 1 - prob_str - prob_normal,
            }
            scores.append(
                {
                    "tx_id": tx_id,
                    "model_name": model_name,
                    **probabilities,
                    "anomaly_raw": rng.choice([-0.2, 0.1, 0.37, None]),
                }
            )

    tx_ids = (
        [row["tx_id"] for row in payments] + list(archive_by_tx_id) + ["TX unknown"]
    )
    reviews = [
        {
            "flag_id": flag_id,
            "tx_id": rng.choice(tx_ids),
            "flag": rng.choice(_FLAGS),
            "flagged_at": NOON + rng.choice(_EVENT_GAPS),
        }
        for flag_id in range(700)
    ]
    watchlist_entries = [
        ("B7", "sanctions"),
        ("B7", "pep"),
        ("B7", "pep"),
        ("C9", None),
        ("absent", "pep"),
        (None, "pep"),
    ]
    return {
        "payments": payments,
        "payment_history": [
            {**row, "payment_id": int(row["tx_id"])}
            for row in make_edge_case_payments(300, 4, prefix="")
        ],
        "payer_profiles": profiles,
        "watchlist": [
            {"entry_id": entry_id, "entity_id": entity_id, "list_type": list_type}
            for entry_id, (entity_id, list_type) in enumerate(watchlist_entries)
        ],
        "inbox_lines": _make_deliveries(rng),
        "review_flags": reviews,
        "audit_archive": archive_rows,
        "model_scores": scores + scores[::7],
        "rule_configs": _make_rule_configs(),
        "model_trees": _make_model_trees(rng),
    }
