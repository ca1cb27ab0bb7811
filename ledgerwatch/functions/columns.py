"""General column helpers: defaults, missing values, argmax and list formatting."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    concat,
    element_at,
    expr,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ledgerwatch.errors import InvalidInputError

# Results smaller than this are floating-point noise and are reported as zero.
NOISE_FLOOR = 1e-9


def with_default_columns(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Add any columns missing from ``df``, using the SQL expressions in ``defaults``."""
    existing_columns = set(df.columns)
    missing_columns = {
        name: expr(sql_expr)
        for name, sql_expr in defaults.items()
        if name not in existing_columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def find_first_column(df: DataFrame, names: Iterable[str]) -> str | None:
    """Return the first of ``names`` that is a column of ``df``, matching case-insensitively as Spark does."""
    existing_columns = {column.lower() for column in df.columns}
    return next((name for name in names if name.lower() in existing_columns), None)


def require_columns(df: DataFrame, schema: str, source: str) -> None:
    """Validate ``df`` against ``schema``, raising a single error that lists every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise InvalidInputError(f"{source}: {'; '.join(errors)}")


def nan_as_null(name: str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so a NaN amount would pass any lower-bound check."""
    return expr(f"nanvl({name}, NULL) AS {name}")


def null_as(name: str, text: str = "none") -> Column:
    """Replace nulls in a string column with ``text``, for use as a report key."""
    return coalesce(name, lit(text)).alias(name)


def zero_below_noise_floor(value: Column) -> Column:
    """Replace values whose magnitude is below ``NOISE_FLOOR`` with zero."""
    return when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)


def argmax_name(names: Sequence[str], values: Column) -> Column:
    """Return the name at the index of the array's maximum. Ties resolve to the first."""
    return element_at(
        lit(list(names)), array_position(values, array_max(values)).cast("int")
    )


def format_list_as_string(name: str) -> Column:
    """Format a string array as ``['a', 'b']``, because CSV does not support arrays. Null elements are skipped."""
    quoted = transform(name, lambda item: concat(lit("'"), item, lit("'")))
    return concat(lit("["), array_join(quoted, ", "), lit("]"))
