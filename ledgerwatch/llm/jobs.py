"""Jobs that run each corpus operator on a full table in a data directory and summarize the result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sha2,
)

from ledgerwatch.llm.embedding_dedup import find_near_duplicate_vectors
from ledgerwatch.llm.filter_audit import CorpusFilter, audit_filters
from ledgerwatch.llm.hard_negatives import mine_hard_negatives
from ledgerwatch.llm.host_rules import SYMBOL_PATTERN, evaluate_host_quality
from ledgerwatch.llm.html_templates import infer_templates, extract_main_text
from ledgerwatch.llm.jaccard import jaccard_components
from ledgerwatch.llm.language_id import fit_tagger, with_language
from ledgerwatch.llm.language_model import LanguageModelConfig, score_documents
from ledgerwatch.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from ledgerwatch.llm.quality import fit_knn_quality_model, with_quality_score
from ledgerwatch.llm.repeats import remove_spans_as_bytes, with_repeated_spans
from ledgerwatch.llm.text import WORD_PATTERN
from ledgerwatch.llm.token_files import TokenFiles
from ledgerwatch.llm.token_ids import TextEncoder, resolve_tokenizer_path
from ledgerwatch.llm.tokenizing import Tokenizer
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.scratch import new_scratch_path

GOOD_QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds``. False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with cyclic source weights 1, 2, 3. Ten symbol runs per 1,000 bytes halve a document's weight."""
    quality = 1 / (
        1
        + 100
        * regexp_count("text", lit(f"{SYMBOL_PATTERN}+"))
        / (octet_length("text") + 1)
    )
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), quality)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and check that its token ids decode to the original text."""
    encoded = Tokenizer(spark, model_path).encode(
        read_table(spark, data_dir, "documents"), verify=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(nvl(array_size(token_ids), 0)) AS n_tokens",
        "token_ids",
        "round_trip",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing every 50-byte substring that occurs in an earlier document."""
    return with_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 50
    ).select(
        "doc_id",
        expr("bigint(nvl(octet_length(text), 0)) AS n_bytes"),
        expr(
            "aggregate(repeated, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        expr("bigint(size(repeated)) AS n_spans"),
        sha2(remove_spans_as_bytes("text", "repeated"), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, infer_templates(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard source mix."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report()


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    max_symbols: int = LanguageModelConfig.max_symbols,
) -> DataFrame:
    """Train a language model on six of seven folds and compute every document's log10 probability.

    The ``max_symbols`` most frequent words each get an embedding. The rest share one but keep their exact counts.
    """
    scores = score_documents(
        read_table(spark, data_dir, "documents"),
        ~held_out(7),
        LanguageModelConfig(max_symbols),
    )
    return scores.withColumn("is_training", ~col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language tagger on three of four folds and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    tagged = with_language(
        docs.select("doc_id", "text"), fit_tagger(docs.filter(~held_out(4)))
    )
    return tagged.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate documents by the quality rules and their host's failure rate. Base rules cover length and repetition."""
    base_failed = expr(
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed"
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_host_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *metric_columns,
        base_failed,
        "kept",
        "host_failure_rate",
        "host_rejected",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and keep one per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on three of four folds of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_knn_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    predicted = (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    return with_quality_score(docs, model).select(
        "doc_id", held_out(4).alias("held_out"), "score", predicted
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source, the documents removed by each ordering of five filters, and how many are good or toxic.

    A: under 50 words. B: under 65% distinct words. C: over 5% uppercase. D: contains a symbol. E: exact duplicate of
    an earlier text.
    """
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0).alias(
        "words"
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text", words
    )
    filters = {
        "A": expr("size(words) < 50"),
        "B": expr("100L * size(array_distinct(words)) < 65L * size(words)"),
        "C": expr("100L * regexp_count(text, '[A-Z]') > 5L * length(text)"),
        "D": col("text").rlike("[#$%&*|]"),
        "E": CorpusFilter.EXACT_COPY,
    }
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit_filters(docs, filters, col("source"), labels, separator="")


def token_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
    by_word: bool = True,
    end_id: int = 2,
) -> DataFrame:
    """Write all token ids to flat binary files, then read back each document's offset, length and checksum.

    Set ``by_word=False`` for a tokenizer that encodes whitespace. Without ``out_dir``, the files go to scratch storage
    that lasts for the session.
    """
    encoder = TextEncoder(
        resolve_tokenizer_path(tokenizer_path, "word_bpe_49k.json").read_text(
            encoding="utf-8"
        ),
        by_word,
    )
    output_location = Location(spark, out_dir) if out_dir else new_scratch_path(spark)
    files = TokenFiles.write(
        read_table(spark, data_dir, "documents"), encoder, end_id, output_location
    )
    return files.documents(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine positives and hard negatives for every 100th embedding, with every 7th label shifted to the next class."""
    noisy_label = expr("IF(vec_id % 7 = 0, (label + 1L) % 10, label)")
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "label", noisy_label
    )
    return mine_hard_negatives(embeddings, col("vec_id") % 100 == 0)
