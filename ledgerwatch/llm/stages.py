"""Pipeline stages that turn raw documents into training tokens. Each stage consumes the output of the previous one.

Every stage but the last preserves its input columns, whatever their names. Empty input produces empty output. Texts
are processed in full, regardless of length. Duplicate rows are treated identically unless a stage says otherwise.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    length,
    row_number,
    struct,
    to_json,
)

from ledgerwatch.llm.jaccard import jaccard_components
from ledgerwatch.llm.jobs import GOOD_QUALITY_THRESHOLD, read_table, plan_standard_mix
from ledgerwatch.llm.quality import fit_knn_quality_model, with_quality_score
from ledgerwatch.llm.repeats import remove_spans_as_text, with_repeated_spans
from ledgerwatch.llm.tokenizing import Tokenizer


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose k-nearest-neighbour quality score meets the threshold. Null and blank texts are dropped.

    If none of the documents has a label, only null and blank texts are dropped.
    """
    model = fit_knn_quality_model(docs, read_table(spark, data_dir, "labels"))
    score_col = _temp_column_name()
    return (
        with_quality_score(docs, model, score_col)
        .filter(col(score_col) >= GOOD_QUALITY_THRESHOLD)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    If several rows share that ``doc_id``, keep the first when ordered by text and then by the other columns serialized
    as JSON. Rows with a null ``doc_id`` are all kept, and texts without words never count as near-duplicates.
    """
    duplicate_ids = (
        jaccard_components(docs, width=5, threshold=0.8)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    tiebreaker = to_json(struct(docs.colRegex("`(?!text$).*`")))
    rank_col = _temp_column_name()
    window_spec = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("text"), tiebreaker
    )
    # Rank before the join so that each task shuffles only its first row per doc_id.
    ranked_df = docs.filter("doc_id IS NOT NULL").withColumn(
        rank_col, row_number().over(window_spec)
    )
    deduplicated_df = (
        ranked_df.filter(col(rank_col) == 1)
        .drop(rank_col)
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated_df)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove from ``text`` every 50-byte substring found in an earlier document, and update ``n_chars`` if present.

    Documents whose entire text is repeated are dropped. Null and empty texts are left unchanged.
    """
    spans_col = _temp_column_name()
    annotated_df = with_repeated_spans(docs, 50, column=spans_col)
    is_fully_repeated = expr(
        f"exists({spans_col}, span -> span.end - span.start = octet_length(text))"
    )
    cleaned_df = (
        annotated_df.filter(~is_fully_repeated)
        .withColumn("text", remove_spans_as_text("text", spans_col))
        .drop(spans_col)
    )
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents, emitting each zero to three times, so that the sources reach their target weights.

    Documents without words are dropped. A source's sampling cutoff may fall within a group of duplicate rows, in which
    case only some of them get an extra copy.
    """
    return plan_standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text yields null IDs and a token count of 0."""
    return (
        Tokenizer(spark)
        .encode(docs)
        .withColumn("n_tokens", expr("bigint(nvl(array_size(token_ids), 0))"))
    )
