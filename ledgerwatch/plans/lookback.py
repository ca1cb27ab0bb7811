"""Index audit records once and reuse the index for lookback searches, lookups and pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerwatch import schemas
from ledgerwatch.operators.substrings import normalize_search_text
from ledgerwatch.session import configured, get_task_count
from ledgerwatch.sources import outputs
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.record_store import PAGE_ROWS, RecordStore
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables, fingerprint_files

# A record matches dozens of short search terms, and the distinct payer count needs a hash table entry for each.
_RECORDS_PER_TASK = 20_000


def _open_archive_store(tables: Tables, store_dir: str | None) -> RecordStore:
    records = tables.read("audit_archive")
    version = tables.version("audit_archive")
    return RecordStore.of(records, version, Outputs(tables.spark, store_dir))


def archive_lookback_search(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Search the archive for every watchlist ID and its 2-, 4- and 6-character suffixes.

    Returns each search term's match count and distinct payer count, and the ID, row number and page of its first match.
    The archive is first indexed in ``store_dir`` if needed.
    """
    tables = Tables(spark, data_dir)
    ids = tables.read("watchlist", where="entity_id IS NOT NULL").select(
        normalize_search_text("entity_id").alias("id")
    )
    id_variants = ids.selectExpr(
        "explode(array(id, right(id, 2), right(id, 4), right(id, 6))) AS search_text"
    )
    search_terms = materialize(id_variants.distinct())
    store = _open_archive_store(tables, store_dir)
    agg_exprs = (
        "count(*) AS n_matches",
        "count(DISTINCT payer_id) AS n_payers",
        "min(row_no) AS row_no",
    )
    n_tasks = max(store.all().count() // _RECORDS_PER_TASK, get_task_count(spark))
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    with configured(spark, small_partition_conf):
        match_stats = materialize(
            store.search_all(search_terms)
            .groupBy("search_text")
            .agg(*map(expr, agg_exprs))
        )
    return search_terms.join(
        match_stats.join(store.all(), "row_no"), "search_text", "left"
    ).selectExpr(
        "search_text",
        "nvl(n_matches, 0) AS n_matches",
        "nvl(n_payers, 0) AS n_payers",
        "tx_id AS first_tx_id",
        "row_no AS first_row_no",
        f"(row_no - 1) DIV {PAGE_ROWS} + 1 AS first_page_no",
    )


def index_archive(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Assign row numbers and index the audit archive in ``store_dir`` if needed, and return the first page."""
    return _open_archive_store(Tables(spark, data_dir), store_dir).page(1)


def index_audit_trail(spark: SparkSession, run_dir: str) -> DataFrame:
    """Index a rule engine audit trail if needed, using ``run_dir`` as the store, and return the first page."""
    out = Outputs(spark, run_dir)
    version = fingerprint_files(spark, out.require(outputs.RULE_AUDIT).path)
    return RecordStore.of(
        out.read(outputs.RULE_AUDIT, schemas.RULE_AUDIT), version, out
    ).page(1)


def stored_record(spark: SparkSession, store_dir: str, tx_id: str) -> DataFrame:
    """Look up an indexed record by ID, scanning a bounded part of the store."""
    return RecordStore.open(Outputs(spark, store_dir)).record(tx_id)


def stored_page(spark: SparkSession, store_dir: str, page_no: int) -> DataFrame:
    """Return a page of 50 indexed records, oldest first, scanning a bounded part of the store."""
    return RecordStore.open(Outputs(spark, store_dir)).page(page_no)


def stored_search(spark: SparkSession, store_dir: str, text: str) -> DataFrame:
    """Find all indexed records whose payment or payer ID contains ``text``, even for short or common substrings."""
    return RecordStore.open(Outputs(spark, store_dir)).search(text)
