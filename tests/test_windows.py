"""Tests that sliced windows match brute-force results and mitigate data skew."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ledgerwatch.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE
from ledgerwatch.operators.history import (
    HistoryCount,
    slice_history,
    with_exposure,
    with_history_counts,
)
from ledgerwatch.operators.running import (
    Reach,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.operators.slices import SLICE_COLUMN, SliceBoundaries
from tests import made_up
from tests.compare import to_dicts

pytestmark = pytest.mark.usefixtures("small_slices")


def iter_payer_histories(rows):
    sorted_rows = sorted(
        {row["tx_id"]: row for row in rows}.values(),
        key=lambda row: (row["ts"], row["tx_id"]),
    )
    for index, row in enumerate(sorted_rows):
        yield row, [
            earlier
            for earlier in sorted_rows[: index + 1]
            if earlier["payer_id"] == row["payer_id"]
        ]


def brute_force_count(spec, row, history):
    window_rows = history[-spec.among_last :] if spec.among_last else history
    if spec.within is not None:
        window_rows = [
            other
            for other in window_rows
            if row["ts"] - other["ts"] <= timedelta(microseconds=spec.within)
        ]
    for name in spec.same:
        window_rows = [
            other
            for other in window_rows
            if row[name] is not None and other[name] == row[name]
        ]
    return sum(
        spec.where == "true" or other["status"] == "reversed" for other in window_rows
    )


@pytest.mark.parametrize("seed", [11, 12])
def test_history_counts_match_brute_force(spark, seed):
    reversed_filter = "status = 'reversed'"
    specs = [
        HistoryCount(),
        HistoryCount(within=0),
        HistoryCount(within=10 * MICROS_PER_MINUTE),
        HistoryCount(reversed_filter, within=30 * MICROS_PER_DAY),
        HistoryCount(within=MICROS_PER_DAY, same=("beneficiary_id",)),
        HistoryCount(reversed_filter, same=("beneficiary_id", "payment_system")),
        HistoryCount(reversed_filter, among_last=1),
        HistoryCount(reversed_filter, among_last=50),
    ]
    rows = made_up.make_edge_case_payments(seed=seed)
    result = to_dicts(
        with_history_counts(made_up.create_input_df(spark, "payments", rows), specs)
    )
    expected = {
        row["tx_id"]: [brute_force_count(spec, row, history) for spec in specs]
        for row, history in iter_payer_histories(rows)
    }
    assert len(result) == len(expected)
    assert {
        row["tx_id"]: [row[spec.name] for spec in specs] for row in result
    } == expected


def test_tx_id_breaks_timestamp_ties_in_slices_and_counts(spark):
    payments = made_up.create_input_df(
        spark, "payments", [made_up.make_payment(number) for number in range(200)]
    )
    recent_count = HistoryCount(within=MICROS_PER_MINUTE)
    assert SliceBoundaries.sample(payments, ["payer_id"], ["ts", "tx_id"]).has_cuts
    result = with_history_counts(payments, [recent_count]).orderBy("tx_id").collect()
    assert [row[recent_count.name] for row in result] == list(range(1, 201))


def test_exposure_keeps_precision_after_huge_amount_leaves_window(spark):
    amounts = [1e300, 0.1, 0.2, None, -0.3, 7.0] * 10
    rows = [
        made_up.make_payment(n, ts=made_up.NOON + timedelta(days=n), amount=value)
        for n, value in enumerate(amounts)
    ]
    result = (
        with_exposure(
            made_up.create_input_df(spark, "payments", rows), 2 * MICROS_PER_DAY
        )
        .orderBy("tx_id")
        .collect()
    )
    for index, row in enumerate(result):
        window = amounts[max(index - 2, 0) : index + 1]
        non_null_amounts = [value for value in window if value is not None]
        assert (row.n_in_span, row.max_in_span) == (len(window), max(non_null_amounts))
        assert row.amount_in_span == pytest.approx(
            math.fsum(non_null_amounts), rel=1e-12
        )


def test_running_aggregates_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold {n % 40}"]),
            n,
            rng.choice([None, -4, 1, n]),
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    aggregates = {
        f"{name}_{frame.value}": RunningAggregate(name, "value", frame)
        for name in ("sum", "max")
        for frame in Reach
    }
    result = to_dicts(
        with_running_aggregates(
            df, SliceBoundaries.sample(df, ["key"], ["place"]), **aggregates
        )
    )

    assert len(result) == len(rows)
    for row in result:
        index = row["place"]
        frames = {
            "before": range(index),
            "through": range(index + 1),
            "after": range(index + 1, 400),
            "whole": range(400),
        }
        for frame, indices in frames.items():
            values = [
                value
                for key, n, value in rows
                if key == row["key"] and n in indices and value is not None
            ]
            assert (row[f"sum_{frame}"], row[f"max_{frame}"]) == (
                (sum(values), max(values)) if values else (None, None)
            )


def test_skewed_key_is_sliced_evenly(spark, configure):
    configure({"spark.sql.shuffle.partitions": "128"})
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id % 5000) AS key", "id")
    boundaries = SliceBoundaries.sample(df, ["key"], ["id"])
    max_slice_size = (
        df.groupBy("key", boundaries.number()).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 1000


@pytest.mark.parametrize("micros_apart", [0, 1000])
def test_overlap_rows_from_burst_do_not_skew_slices(spark, configure, micros_apart):
    configure({"spark.sql.shuffle.partitions": "32"})
    burst_df = spark.range(60_000).selectExpr(
        "STRING(id) AS tx_id",
        "'C1' AS payer_id",
        "STRING(id % 5000) AS beneficiary_id",
        f"TIMESTAMP_NTZ'2025-03-01' + INTERVAL {micros_apart} MICROSECONDS * id AS ts",
    )
    sliced_df, _ = slice_history(
        burst_df,
        [
            HistoryCount(within=10 * MICROS_PER_MINUTE),
            HistoryCount(within=MICROS_PER_DAY, same=("beneficiary_id",)),
        ],
    )
    sizes = [size for _, size in sliced_df.groupBy(SLICE_COLUMN).count().collect()]
    assert max(sizes) < sum(sizes) / 64


def test_heavily_duplicated_payment_is_deduplicated_before_shuffle(spark):
    rows = [made_up.make_payment(number) for number in range(200)] + [
        made_up.make_payment(77)
    ] * 2000
    sliced_df, _ = slice_history(
        made_up.create_input_df(spark, "payments", rows), [HistoryCount()]
    )
    assert sliced_df.filter("tx_id = 'TX0077'").count() == 1


@pytest.mark.parametrize("n_payers", [1, 4000])
def test_history_count_parallelism_scales_with_input_size(spark, monkeypatch, n_payers):
    monkeypatch.setattr("ledgerwatch.operators.history.ROWS_PER_TASK", 50)
    payments = spark.range(8000).selectExpr(
        "format_string('%04d', id) AS tx_id",
        f"STRING(id % {n_payers}) AS payer_id",
        "TIMESTAMP_NTZ'2025-03-01' AS ts",
    )
    result = (
        with_history_counts(payments, [HistoryCount()])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert {int(row.tx_id): row[HistoryCount().name] for row in result} == {
        n: n // n_payers + 1 for n in range(8000)
    }
    assert max(Counter(row.task for row in result).values()) < 800


def test_history_count_rejects_invalid_arguments():
    with pytest.raises(ValueError, match="among_last"):
        HistoryCount(within=MICROS_PER_MINUTE, among_last=5)
    with pytest.raises(ValueError, match="negative"):
        HistoryCount(within=-1)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_slice_predicate_matches_assigned_slice_number(spark, small_slices, keys):
    df = spark.range(150).selectExpr(
        "IF(id < 140, id % 2, id) AS key", "nullif(id % 7, 3) AS at", "STRING(id) AS id"
    )
    boundaries = SliceBoundaries.sample(df, keys, ["at", "id"])
    slice_numbers = range(len(boundaries.cut_hashes) + 3)
    assert boundaries.has_cuts
    for assigned_slice, *membership in df.select(
        boundaries.number(), *map(boundaries.holds, slice_numbers)
    ).collect():
        assert membership == [number == assigned_slice for number in slice_numbers]
