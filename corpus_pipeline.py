"""Corpus preprocessing pipeline: quality filtering, two deduplication stages, source mixing and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm import stages
from ledgerwatch.llm.jobs import read_table
from ledgerwatch.llm.shards import materialize_compressed
from ledgerwatch.sources.scratch import release

STAGES = [
    ("quality_filter", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("source_mix", stages.mix_sources),
    ("tokenize", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, using its ``labels`` table to train the quality filter.

    Each stage's output is written as Parquet to the shared checkpoint directory and released once the next stage has
    consumed it.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        docs = materialize_compressed(stage(spark, docs, sf_dir))
        release(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs
