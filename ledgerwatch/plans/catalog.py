"""Registry of jobs by name, with their reference SQL queries."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerwatch.plans import (
    alerts,
    behaviour,
    bundles,
    cases,
    datasets,
    end_to_end,
    evaluation,
    evidence,
    exports,
    ingestion,
    lookback,
    networks,
    reporting,
    risk_tables,
    rule_runs,
    scoring,
    screening,
    streams,
    training,
)

_MODULES = (
    ingestion,
    screening,
    rule_runs,
    evidence,
    alerts,
    behaviour,
    networks,
    datasets,
    scoring,
    evaluation,
    reporting,
    cases,
    lookback,
    exports,
    risk_tables,
    streams,
    bundles,
    training,
    end_to_end,
)
_SQL_DIR = files("ledgerwatch.plans") / "sql"


def _get_required_params(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]


def discover_commands(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first required parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _get_required_params(function)[:1] == ["spark"]
    }


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the commands whose only required parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for name, job in discover_commands(*modules).items()
        if _get_required_params(job) == ["spark", "data_dir"]
    }


COMMANDS = discover_commands(*_MODULES)
JOBS = discover_jobs(*_MODULES)


def list_jobs_with_sql() -> list[str]:
    """List the jobs that have a reference SQL query."""
    return [name for name in JOBS if (_SQL_DIR / f"{name}.sql").is_file()]


def load_reference_sql(name: str) -> str:
    """Load a job's DuckDB query, written for clarity rather than scale. ``{other}`` inlines ``other.sql``."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]\w+)}", lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
