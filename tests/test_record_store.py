"""Tests that indexed record store queries match a full scan while reading only a small part of the store."""

import random
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, spark_partition_id

from ledgerwatch import cli, triage
from ledgerwatch.errors import MissingInputError
from ledgerwatch.operators import substrings
from ledgerwatch.plans import lookback, rule_runs
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources import record_store
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.record_store import RecordStore
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.sorted_table import FileLayout, SortedTable
from tests import made_up
from tests.made_up import NOON, make_payment

SMALL_LAYOUT = FileLayout(file_rows=1500, group_rows=100)
EDGE_CASE_IDS = [
    "",
    "a",
    "50%_off",
    "Zoë ÅB",
    "aaaaaaaaaaaaaaaaaaaa",
    "x-0123456789abcdef",
    "y-0123456789abcdef",
    "😀 1",
]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(5)
    payers = ["HOT7"] * 25 + [f"C{n:03d}" for n in range(40)] + EDGE_CASE_IDS
    timestamps = [NOON + timedelta(seconds=rng.randrange(900)) for _ in range(3000)]
    rows = [
        make_payment(n, ts=ts, payer_id=rng.choice(payers))
        for n, ts in enumerate(timestamps)
    ]
    rows += [{**make_payment(0), "tx_id": tx_id} for tx_id in EDGE_CASE_IDS]
    return sorted(rows, key=lambda row: (row["ts"], row["tx_id"]))


@pytest.fixture(scope="module")
def store(spark, records, tmp_path_factory, small_slices):
    with_duplicates_df = made_up.create_input_df(
        spark, "audit_archive", records[::-1] + records[::9]
    )
    return RecordStore.of(
        with_duplicates_df,
        "first",
        Outputs(spark, tmp_path_factory.mktemp("store")),
        SMALL_LAYOUT,
    )


def find_matching_row_numbers(records, text):
    search_text = text.strip(" ").lower()
    ids = [(row["tx_id"].lower(), row["payer_id"].lower()) for row in records]
    return [
        row_no
        for row_no, (tx_id, payer_id) in enumerate(ids, 1)
        if search_text in tx_id or search_text in payer_id
    ]


def count_scanned_rows(df):
    """Execute the query and return the total number of rows output by its scan nodes."""

    def sum_scan_rows(node):
        if "AdaptiveSparkPlan" in node.nodeName():
            return sum_scan_rows(node.executedPlan())
        if "QueryStage" in node.nodeName():
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def test_pages_match_global_sort_order(store, records):
    for page_no in (0, 1, 2, 30, 31, 61, 62):
        page = store.page(page_no)
        expected = [
            (n, row["tx_id"])
            for n, row in enumerate(records, 1)
            if (n + 49) // 50 == page_no
        ]
        assert [(row.row_no, row.tx_id) for row in page.collect()] == expected
        assert (
            len(page.inputFiles()) <= 2
            and count_scanned_rows(store.page(page_no)) <= 2 * SMALL_LAYOUT.group_rows
        )


def test_lookup_scans_one_row_group_and_none_for_unknown_id(store, records):
    for row_no in (1, 1500, 1501, len(records)):
        record_df = store.record(records[row_no - 1]["tx_id"])
        assert 0 < count_scanned_rows(record_df) <= SMALL_LAYOUT.group_rows and [
            row.row_no for row in record_df.collect()
        ] == [row_no]
    id_index = SortedTable.open(store.folder / "ids")
    assert count_scanned_rows(id_index.at(["TX1234"])) == SMALL_LAYOUT.group_rows
    assert (
        count_scanned_rows(id_index.at(["TX1234x"])) == 0
        and store.record("tx1234").isEmpty()
    )


def test_search_matches_full_scan_including_short_and_common_terms(
    spark, store, records, monkeypatch
):
    monkeypatch.setattr(record_store, "MAX_FETCHED", 100)
    texts = ["", " ", "7", "t7", " HOT7 ", "x01", "tx2999", "%", "_", "ë å"]
    texts += ["a" * 15, "x-0123456789abcdef", "0hot", "😀"]
    results = run_concurrently(
        spark, *[lambda text=text: store.search(text).collect() for text in texts]
    )
    assert [sorted(row.row_no for row in rows) for rows in results] == [
        find_matching_row_numbers(records, text) for text in texts
    ]


def test_selective_search_scans_few_index_rows_and_records(store):
    ngram_index = SortedTable.open(store.folder / "grams")
    assert (
        ngram_index.all().count()
        > 200 * SMALL_LAYOUT.group_rows
        >= 100 * count_scanned_rows(ngram_index.starting_with("2999"))
    )
    assert count_scanned_rows(store.search("2999")) <= SMALL_LAYOUT.group_rows


def test_batch_substring_search_matches_full_scan(spark, store, records):
    ids = [
        text.lower()
        for text in (*EDGE_CASE_IDS, "TX0012", "HOT7", "C007", "TX0012C007")
    ]
    texts = sorted(
        {
            text[start:end].strip(" ")
            for text in ids
            for start, end in combinations(range(len(text) + 1), 2)
        }
    )
    searches = materialize(
        spark.createDataFrame([(text,) for text in texts], "search_text string")
    )
    matches = dict(
        store.search_all(searches)
        .groupBy("search_text")
        .agg(collect_list("row_no"))
        .collect()
    )
    assert [sorted(matches.get(text, [])) for text in texts] == [
        find_matching_row_numbers(records, text) for text in texts
    ]


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_search_parallelism_scales_with_index_size(
    spark, store, records, monkeypatch, max_broadcast
):
    monkeypatch.setattr(substrings, "GRAMS_PER_TASK", 500)
    monkeypatch.setattr(substrings, "MAX_BROADCAST_TEXTS", max_broadcast)
    searches = materialize(spark.createDataFrame([("0",)], "search_text string"))
    matches_df = store.search_all(searches).withColumn("task", spark_partition_id())
    per_task = matches_df.groupBy("task").agg(collect_list("row_no")).collect()
    assert sorted(
        row_no for _, row_numbers in per_task for row_no in row_numbers
    ) == find_matching_row_numbers(records, "0")
    assert max(len(row_numbers) for _, row_numbers in per_task) < len(records) / 20


def test_lookback_reuses_store_until_archive_changes(spark, tmp_path):
    archive = [
        make_payment(n, ts=NOON - timedelta(minutes=n), payer_id=f"C{n % 2}")
        for n in range(60)
    ]
    watchlist = [
        {"entry_id": n, "entity_id": text}
        for n, text in enumerate([" TX0003 ", "c1", "  ", "zz", None])
    ]
    data_dir = made_up.write_tables(
        tmp_path / "data", audit_archive=archive * 2, watchlist=watchlist
    )
    store_dir = str(tmp_path / "store")
    tx0003_match = (1, 1, "TX0003", 57, 2)
    with pytest.raises(MissingInputError, match="no record store"):
        lookback.stored_page(spark, store_dir, 1)

    assert cli.main(["index_archive", data_dir, store_dir]) == 0
    files = set(tmp_path.rglob("*.parquet"))
    assert sorted(
        map(
            tuple,
            lookback.archive_lookback_search(spark, data_dir, store_dir).collect(),
        )
    ) == [
        ("", 60, 2, "TX0059", 1, 1),
        ("0003", *tx0003_match),
        ("03", 11, 2, "TX0039", 21, 1),
        ("c1", 30, 1, "TX0059", 1, 1),
        ("tx0003", *tx0003_match),
        ("zz", 0, 0, None, None, None),
    ]
    assert (
        set(tmp_path.rglob("*.parquet")) == files
        and cli.main(["stored_page", store_dir, "2"]) == 0
    )

    made_up.write_tables(tmp_path / "data", audit_archive=archive[:7])
    assert lookback.index_archive(spark, data_dir, store_dir).count() == 7


def test_indexed_audit_trail_preserves_hit_metadata(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path / "data", payments=[make_payment(1), make_payment(2, amount=100000.5)]
    )
    rule_runs.rule_engine_audit(spark, data_dir, str(tmp_path))
    assert lookback.index_audit_trail(spark, str(tmp_path)).count() == 2
    (hit,) = (
        lookback.stored_record(spark, str(tmp_path), "TX0002").first().rules_triggered
    )
    assert hit.metadata.toPython() == {"amount": 100000.5}


def test_early_pages_use_top_k_and_match_full_sort(spark, monkeypatch, capsys):
    df = spark.range(0, 230, 1, 5).selectExpr("id * 7 % 230 AS value")
    order = [col("value")]
    top_k_pages = [triage.paginate(df, order, 50, page_no) for page_no in (0, 1, 5)]
    top_k_pages[1].explain()
    plan = capsys.readouterr().out
    assert (
        "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
        and "parquet" not in plan
    )
    monkeypatch.setattr(triage, "MAX_TOP_ROWS", -1)
    assert [page.collect() for page in top_k_pages] == [
        triage.paginate(df, order, 50, n).collect() for n in (0, 1, 5)
    ]
    assert tuple(top_k_pages[2].collect()[-1]) == (230, 5, 229)
