"""Helpers for building and loading small test corpora. All text defined here is synthetic."""

import random
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in "aeiouäé"
    for c in ("", "n", "ro", "lit", "ß")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "\x00",
    "a\u00a0b c",
    "😀 漢字",
    "12 34 !!",
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate a text of `n_words` random vocabulary words."""
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after `n_edits` random word insertions or replacements."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(1, 3)
        )
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame from the given rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its `doc_id`."""
    return table(spark, list(enumerate(texts)))


def read_sample_table(data_dir: str, name: str = "documents") -> pa.Table:
    """Read a sample Parquet file as an Arrow table."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_sample_texts(data_dir: str) -> dict[int, str]:
    """Return the sample document texts keyed by `doc_id`."""
    return {
        row["doc_id"]: row["text"] for row in read_sample_table(data_dir).to_pylist()
    }


def run_named_sql(name: str, **tables: pa.Table) -> list[dict]:
    """Run a packaged SQL query in DuckDB against the given tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name, arrow_table in tables.items():
            connection.register(table_name, arrow_table)
        result = connection.sql(
            (files("ledgerwatch.llm") / "sql" / f"{name}.sql").read_text()
        )
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
