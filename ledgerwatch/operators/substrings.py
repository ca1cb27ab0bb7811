"""Case-insensitive substring search using an inverted n-gram index.

Each character position in a row's text fields produces a *posting*. Its ``gram`` is the trigram at that position plus
the next few characters. IDs use a small alphabet, so every trigram is frequent; the extra characters split its posting
list, and sorted postings serve a search with one range scan. The last two positions produce grams shorter than a
trigram to support short search texts.

The index only returns candidates. Each is verified against the source row.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    lower,
    right,
    trim,
)

from ledgerwatch.operators.joins import lookup
from ledgerwatch.session import repartition_with_min_tasks

# A trigram plus the characters that follow it.
NGRAM_LENGTH = 3 + 9

MAX_BROADCAST_TEXTS = 1_000_000

# Each task verifies the candidates produced by this many n-gram prefixes.
GRAMS_PER_TASK = 2_000_000


def normalize_search_text(text: Column | str) -> Column:
    """Trim and lowercase a search text for matching."""
    return lower(trim(text))


def contains_text(columns: Sequence[str], text: Column) -> Column:
    """Return whether any of the given columns contains the normalized search text."""
    return reduce(or_, [lower(name).contains(text) for name in columns])


def ngram_probe_prefix(text: Column) -> Column:
    """Return the n-gram prefix used to look up candidates. Long texts use their suffix, where IDs differ most."""
    return right(text, lit(NGRAM_LENGTH))


def build_ngram_postings(
    df: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Return each row's distinct ``gram`` values with its ID. Empty strings yield an empty gram; nulls yield none."""
    ngrams_expr = f"transform(sequence(1, greatest(length(text), 1)), place -> substring(text, place, {NGRAM_LENGTH}))"
    texts_expr = (
        f"array_compact(array({', '.join(f'lower({name})' for name in columns)}))"
    )
    return df.selectExpr(
        f"explode(array_distinct(flatten(transform({texts_expr}, text -> {ngrams_expr})))) AS gram",
        id_col,
    )


def match_substrings(
    searches: DataFrame,
    index: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Return each row once per ``search_text`` it contains. ``searches`` must be materialized and normalized.

    N-grams are truncated to each probe length and joined to the probes, so the cost scales with the index size and the
    number of matches rather than the product of searches and rows.
    """
    probes = searches.select(
        "search_text", ngram_probe_prefix(col("search_text")).alias("probe")
    )
    probe_lengths, n_texts = probes.agg(
        collect_set(length("probe")), count("*")
    ).first()
    # Some short grams occur in most rows. Both hash joins stream them, whereas a sort-merge join would sort them.
    probes = probes.hint(
        "broadcast" if n_texts <= MAX_BROADCAST_TEXTS else "shuffle_hash"
    )
    prefixes = (
        index.withColumn("n_chars", explode(lit(probe_lengths).cast("array<int>")))
        .filter("n_chars <= length(gram)")
        .selectExpr("left(gram, n_chars) AS probe", id_col)
    )
    candidates = lookup(prefixes, probes, "probe", "inner").select(
        id_col, "search_text"
    )
    # The deduplication and the join share a partitioning, so the candidates are shuffled only once.
    n_tasks = index.count() * len(probe_lengths) / GRAMS_PER_TASK
    unique_candidates = repartition_with_min_tasks(
        candidates.repartition(id_col), n_tasks, id_col
    ).distinct()
    return unique_candidates.join(df, id_col).filter(
        contains_text(columns, col("search_text"))
    )
