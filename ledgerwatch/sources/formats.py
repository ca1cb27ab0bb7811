"""Reader and writer options for lossless CSV, JSON Lines and Parquet round trips.

The format is inferred from the output name's extension: ``.csv``, ``.jsonl`` or ``.parquet``.
"""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from ledgerwatch.errors import InvalidInputError

_FORMATS = {"csv": "csv", "jsonl": "json", "parquet": "parquet"}
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **TIMESTAMP_OPTIONS},
    "json": {**TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "parquet": {},
}
_READ_OPTIONS = {
    # Use a sentinel nullValue so that unquoted empty fields are read as null and quoted ones as empty strings.
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": "\uffff",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def _infer_format(name: str) -> str:
    extension = name.rpartition(".")[2]
    if extension not in _FORMATS:
        raise InvalidInputError(
            f"{name}: the name must end in one of {', '.join(_FORMATS)}"
        )
    return _FORMATS[extension]


def create_writer(name: str, df: DataFrame) -> DataFrameWriter:
    """Create a writer for ``df``, inferring the format from the extension of ``name``."""
    file_format = _infer_format(name)
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def create_reader(
    name: str, spark: SparkSession, external: bool = False, multi_line: bool = True
) -> DataFrameReader:
    """Create a reader for ``create_writer`` output that fails on malformed records instead of returning nulls.

    Set ``external`` for files that may come from other tools and use any line ending. CSV files are splittable only
    with ``multi_line`` disabled, which requires that no field contains a line break.
    """
    file_format = _infer_format(name)
    options = {
        key: value
        for key, value in _READ_OPTIONS[file_format].items()
        if not (external and key == "lineSep")
    }
    return spark.read.format(file_format).options(
        **options, multiLine=multi_line and file_format == "csv"
    )


def has_multiline_fields(name: str, spark: SparkSession, path: str) -> bool:
    """Return whether the CSV at ``path`` has multiline fields, detected by lines with an odd number of quotes."""
    has_unbalanced_quotes = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    return (
        _infer_format(name) == "csv"
        and not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
    )
