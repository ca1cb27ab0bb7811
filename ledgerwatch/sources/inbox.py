"""Parse raw lines from CSV and JSON Lines delivery files into typed payment records.

Each line is parsed independently, so a single large file parallelizes as well as any other input.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    split,
    transform,
    trim,
)

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.functions import parsing
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.ranking import get_latest_per_key
from ledgerwatch.operators.running import with_position
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.scratch import materialize

# Maps each output column to its (source field name, field type).
_FIELDS = {
    "tx_id": ("tx_id", "text"),
    "ts": ("timestamp", "time"),
    "payer_id": ("payer_id", "text"),
    "beneficiary_id": ("beneficiary_id", "text"),
    "amount": ("amount", "number"),
    "payment_system": ("payment_system", "text"),
    "status": ("status", "text"),
    "kyc_verified": ("kyc_verified", "boolean"),
    "last_active": ("last_active", "time"),
}
RECORD_FIELDS = tuple(_FIELDS)

_FIELD_PARSERS = {
    "text": parsing.non_empty,
    "time": parsing.strict_timestamp,
    "number": parsing.strict_number,
    "boolean": parsing.strict_boolean,
}
_JSON_STRING_TYPES = ("text", "time")

_FILE_NAME_PATTERN = r"([0-9]*)\.(csv|jsonl)$"
_MAX_FILE_LINES = 40_000_000_000


def read_file_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``.csv`` and ``.jsonl`` files into a DataFrame with one row per line.

    The batch ID is the file name's numeric suffix, as in ``payments-20250430120000.csv``, or 0 if there is none.
    Line IDs increase by batch and by position within each file, and remain stable when later batches are added.
    """
    file_names = {}
    for name in Location(spark, input_dir).names():
        if match := re.search(_FILE_NAME_PATTERN, name):
            if int(match[1] or 0) >= 2**63:
                raise InvalidInputError(
                    f"the delivery number of {name} in {input_dir} does not fit 64 bits"
                )
            existing_name = file_names.setdefault((int(match[1] or 0), match[2]), name)
            if existing_name != name:
                raise InvalidInputError(
                    f"{existing_name} and {name} in {input_dir} belong to the same delivery"
                )
    if not file_names:
        raise MissingInputError(f"no .csv or .jsonl file in {input_dir}")

    def extract_from_file_name(group: int) -> Column:
        return regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, group)

    lines_df = materialize(
        spark.read.text(input_dir, pathGlobFilter="*.{csv,jsonl}").select(
            concat(lit("0"), extract_from_file_name(1)).cast("long").alias("batch_id"),
            extract_from_file_name(2).alias("file_type"),
            expr("_metadata.file_block_start AS block"),
            expr("monotonically_increasing_id() AS turn"),
            expr("value AS line_text"),
        )
    )
    indexed_df = with_position(
        lines_df,
        SliceBoundaries.sample(lines_df, ["batch_id", "file_type"], ["block", "turn"]),
    )
    file_ranks = [(*file_key, rank) for rank, file_key in enumerate(sorted(file_names))]
    files_df = spark.createDataFrame(
        file_ranks, "batch_id long, file_type string, file_no long"
    )
    joined_df = lookup(
        indexed_df, materialize(files_df), ["batch_id", "file_type"], "inner"
    )
    line_id_expr = f"file_no * {_MAX_FILE_LINES} + position AS line_id"
    return materialize(
        joined_df.selectExpr(line_id_expr, "batch_id", "file_type", "line_text")
    )


def select_delivery_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per batch with the selected file type (CSV preferred), a fallback flag and the CSV header.

    The result is materialized so that Spark knows its size and can join it to the lines without shuffling them.
    """
    csv_line_id = "IF(file_type = 'csv', line_id, NULL)"
    files_df = lines_df.groupBy("batch_id").agg(
        expr(f"min({csv_line_id}) AS header_id"),
        expr(f"min_by(line_text, {csv_line_id}) AS header"),
        expr("bool_or(file_type = 'jsonl') AS has_jsonl"),
    )
    exprs = (
        "nvl2(header_id, 'csv', 'jsonl') AS chosen_type",
        "header_id IS NOT NULL AND has_jsonl AS has_fallback",
    )
    return materialize(files_df.selectExpr("batch_id", *exprs, "header_id", "header"))


def _validate_records(
    lines_df: DataFrame, is_well_formed: Column, raw_cols: Mapping[str, Column]
) -> DataFrame:
    typed_cols = {
        name: _FIELD_PARSERS[field_type](col(name))
        for name, (_, field_type) in _FIELDS.items()
    }
    typed_df = lines_df.withColumns(
        {"_well_formed": is_well_formed, **raw_cols}
    ).withColumns(typed_cols)
    reason = """CASE WHEN _well_formed IS NOT TRUE THEN 'malformed'
                     WHEN tx_id IS NULL OR ts IS NULL OR payer_id IS NULL THEN 'missing_field' END"""
    return typed_df.withColumn("reject_reason", expr(reason)).selectExpr(
        "line_id",
        "batch_id",
        "reject_reason",
        *[
            f"IF(reject_reason IS NULL, {name}, NULL) AS {name}"
            for name in RECORD_FIELDS
        ],
        "IF(reject_reason IS NULL, NULL, line_text) AS rejected_text",
    )


def parse_csv_lines(
    lines_df: DataFrame, files_df: DataFrame | None = None
) -> DataFrame:
    """Parse each non-empty CSV data line into a record, or a ``reject_reason`` and the raw text if invalid.

    Field positions come from each file's header. Pass ``files_df`` to reuse a ``select_delivery_files`` result.
    """
    lines_df = lines_df.filter("file_type = 'csv'")
    header = col("header")
    header_fields = coalesce(parsing.split_csv_line(header), split(header, ","))
    field_positions_df = (
        (select_delivery_files(lines_df) if files_df is None else files_df)
        .withColumn(
            "names",
            transform(
                header_fields, lambda name: trim(parsing.unquote_csv_field(trim(name)))
            ),
        )
        .selectExpr(
            "batch_id",
            "header_id",
            "size(names) AS _n_fields",
            *[
                f"INT(array_position(names, '{key}')) - 1 AS _at_{name}"
                for name, (key, _) in _FIELDS.items()
            ],
        )
    )
    split_df = (
        lookup(
            lines_df.filter("line_text <> ''"), field_positions_df, "batch_id", "inner"
        )
        .filter("line_id <> header_id")
        .withColumn("_fields", parsing.split_csv_line(col("line_text")))
    )
    raw_cols = {
        name: parsing.unquote_csv_field(expr(f"get(_fields, _at_{name})"))
        for name in _FIELDS
    }
    return _validate_records(split_df, expr("size(_fields) = _n_fields"), raw_cols)


def parse_json_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty JSON line into a record, or a ``reject_reason`` and the raw text if invalid."""
    parsed_df = lines_df.filter("file_type = 'jsonl' AND line_text <> ''").withColumn(
        "_object",
        parsing.parse_json_values(
            col("line_text"), [key for key, _ in _FIELDS.values()]
        ),
    )
    raw_cols = {}
    for name, (key, field_type) in _FIELDS.items():
        value = col(f"_object.{key}")
        raw_cols[name] = (
            parsing.extract_json_string(value)
            if field_type in _JSON_STRING_TYPES
            else value
        )
    return _validate_records(parsed_df, expr("_object IS NOT NULL"), raw_cols)


def parse_chosen_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse only the selected file for each batch in ``files_df``, the result of ``select_delivery_files``."""
    json_batches_df = files_df.filter("chosen_type = 'jsonl'").select("batch_id")
    json_lines_df = lookup(lines_df, json_batches_df, "batch_id", "left_semi")
    return parse_csv_lines(lines_df, files_df).unionByName(
        parse_json_lines(json_lines_df)
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return parsed_df.filter("reject_reason IS NULL").select(
        "line_id", "batch_id", *RECORD_FIELDS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and reject reason."""
    rejected_df = parsed_df.filter("reject_reason IS NOT NULL")
    return rejected_df.selectExpr(
        "line_id", "batch_id", "reject_reason", "rejected_text AS line_text"
    )


def get_latest_records(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each payment, which supersedes all earlier ones."""
    return get_latest_per_key(get_accepted_records(parsed_df), ["tx_id"], "line_id")
