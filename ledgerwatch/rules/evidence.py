"""Rule evidence stored as a VARIANT value, so that each rule can use its own schema in a shared audit trail.

A *path* is a dot-separated sequence of field names and zero-based array indices, e.g. ``matches.0.list_type``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    exists,
    expr,
    flatten,
    get,
    is_variant_null,
    left,
    lit,
    parse_json,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from ledgerwatch.sources.formats import TIMESTAMP_OPTIONS
from ledgerwatch.sources.scratch import materialize_and_measure

Scalar = str | float | bool | None

# Path step that matches any array index.
INDEX_WILDCARD = "*"

_SQL_TYPES = {"number": "double", "text": "string", "boolean": "boolean"}


def to_evidence_variant(fields: Mapping[str, Column]) -> Column:
    """Pack named columns of any type, including arrays, maps and structs, into a VARIANT object, preserving nulls.

    The JSON round trip matches the value read back from a stored audit trail and supports types that a cast rejects.
    """
    evidence_struct = struct(
        *[lit(value).alias(name) for name, value in fields.items()]
    )
    return parse_json(
        to_json(evidence_struct, {**TIMESTAMP_OPTIONS, "ignoreNullFields": "false"})
    )


def _variant_type(value: Column) -> Column:
    """Classify a VARIANT as null, boolean, number, nested or text.

    Dates, timestamps and binary values are classified as text, matching how the audit trail stores them.
    """
    schema = schema_of_variant(value)
    type_by_prefix = {
        "VOID": "null",
        "BOOL": "boolean",
        "OBJE": "nested",
        "ARRA": "nested",
    }
    type_by_prefix |= dict.fromkeys(("BIGI", "DECI", "DOUB", "FLOA"), "number")
    type_map = create_map(
        *[lit(text) for pair in type_by_prefix.items() for text in pair]
    )
    return when(
        value.isNotNull(), coalesce(type_map[left(schema, lit(4))], lit("text"))
    )


def _apply_path_step(values: Column, step: str) -> Column:
    def select_children(value: Column) -> Column:
        items = coalesce(try_variant_get(value, "$", "array<variant>"), array())
        if step == INDEX_WILDCARD:
            return items
        field_value = try_variant_get(value, "$", "map<string, variant>")[step]
        return array(
            coalesce(field_value, get(items, int(step)))
            if step.isdecimal()
            else field_value
        )

    return array_compact(flatten(transform(values, select_children)))


def extract_path_values(evidence: Column, path: str) -> Column:
    """Return an array of the values at ``path``. It has at most one element unless the path has a ``*`` wildcard."""
    return reduce(_apply_path_step, path.split("."), array(evidence))


def _scalar_type(value: Scalar) -> str:
    if value is None:
        return "null"
    return (
        "boolean"
        if isinstance(value, bool)
        else "text" if isinstance(value, str) else "number"
    )


def to_scalar_columns(value: Scalar) -> dict[str, Column]:
    """Convert a scalar to the type and value columns that ``flatten_evidence`` produces."""
    value_type = _scalar_type(value)
    value_cols = {
        f"{kind}_value": lit(value if kind == value_type else None).cast(sql_type)
        for kind, sql_type in _SQL_TYPES.items()
    }
    return {"value_type": lit(value_type), **value_cols}


def _variant_equals(value: Column, expected: Scalar) -> Column:
    if expected is None:
        return is_variant_null(value)
    kind = _scalar_type(expected)
    return when(
        _variant_type(value) == kind, value.cast(_SQL_TYPES[kind]) == lit(expected)
    )


def has_evidence(rule_name: str, path: str, expected: Scalar) -> Column:
    """Check whether an audit record has a hit for ``rule_name`` with the value ``expected`` at ``path``.

    The comparison is type-sensitive: the string ``"7"`` does not match the number 7.
    """

    def is_matching_hit(hit: Column) -> Column:
        has_value = exists(
            extract_path_values(hit["metadata"], path),
            lambda value: _variant_equals(value, expected),
        )
        return (hit["name"] == rule_name) & has_value

    return exists("rules_triggered", is_matching_hit)


def flatten_evidence(
    audit: DataFrame, fields: Sequence[str] = ("tx_id",), positions: bool = True
) -> DataFrame:
    """Flatten evidence to one row per scalar at any depth, with the record's ``fields``, ``rule_name`` and ``path``.

    ``value_type`` indicates which of ``number_value``, ``text_value`` and ``boolean_value`` holds the value. Nulls are
    included; empty arrays and objects produce no rows. If ``positions`` is false, array indices in paths are replaced
    with ``*``. Each iteration explodes one level and processes only the values that are still nested.
    """
    array_index = col("pos").cast("string") if positions else lit(INDEX_WILDCARD)
    hits = audit.select(*fields, expr("explode(rules_triggered) AS hit"))
    nested = hits.selectExpr(
        *fields,
        "hit.name AS rule_name",
        "STRING(NULL) AS path",
        "hit.metadata AS nested",
    )
    children = audit.sparkSession.tvf.variant_explode(col("nested").outer())
    value_cols = {
        f"{kind}_value": (kind, col("value").cast(sql_type))
        for kind, sql_type in _SQL_TYPES.items()
    }
    value_cols["nested"] = ("nested", col("value"))
    levels, n_nested = [], None
    while n_nested != 0:
        exploded = nested.lateralJoin(children).withColumn(
            "value_type", _variant_type(col("value"))
        )
        level, metrics = materialize_and_measure(
            exploded.select(
                *fields,
                "rule_name",
                concat_ws(".", "path", coalesce("key", array_index)).alias("path"),
                "value_type",
                *[
                    when(col("value_type") == kind, value).alias(name)
                    for name, (kind, value) in value_cols.items()
                ],
            ),
            n_nested=count("nested"),
        )
        levels.append(level.filter("value_type <> 'nested'").drop("nested"))
        nested = level.filter("value_type = 'nested'").select(nested.columns)
        n_nested = metrics["n_nested"]
    return reduce(DataFrame.union, levels)


def build_evidence_catalog(audit: DataFrame) -> DataFrame:
    """Profile the searchable evidence: counts and numeric range per ``rule_name``, ``path`` and ``value_type``.

    Array indices in paths are replaced with ``*``. A path with mixed value types has one row per type.
    """
    scalars = flatten_evidence(audit, positions=False)
    value = when(
        col("value_type") != "null", struct(*[f"{kind}_value" for kind in _SQL_TYPES])
    )
    return scalars.groupBy("rule_name", "path", "value_type").agg(
        expr("count(*) AS n_values"),
        expr("count(DISTINCT tx_id) AS n_records"),
        count_distinct(value).alias("n_distinct"),
        expr("min(number_value) AS min_number"),
        expr("max(number_value) AS max_number"),
    )


def find_shared_evidence(audit: DataFrame, min_payers: int = 2) -> DataFrame:
    """Find non-empty text values shared by at least ``min_payers`` payers under the same rule and path.

    Payers are counted rather than joined pairwise, so even a value shared by most records produces a single row.
    """
    text_values = flatten_evidence(
        audit, ("tx_id", "payer_id", "ts"), positions=False
    ).filter("text_value <> ''")
    value_stats = text_values.groupBy("rule_name", "path", "text_value").agg(
        expr("count(DISTINCT payer_id) AS n_payers"),
        expr("count(DISTINCT tx_id) AS n_records"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )
    return value_stats.filter(col("n_payers") >= min_payers)
