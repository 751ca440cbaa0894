"""Reference definitions of job results, written as plain DuckDB SQL over the input tables.

Each definition is named after its job and stored in the `sql` directory next to the job's module. Definitions favour
readability over scalability, and the tests validate the Spark jobs against them. `{{name}}` is a placeholder for a
shared SQL fragment from `operators/sql`.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_FRAGMENT_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"


def _get_job_sql_file(job: Callable) -> Traversable:
    return _get_sql_file(job.__module__.rpartition(".")[0], job.__name__)


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder with its SQL fragment, wrapped in parentheses."""
    return _FRAGMENT_PLACEHOLDER.sub(
        lambda match: f"(\n{expand_sql_fragments(_get_sql_file('txnrisk.operators', match[1]).read_text('utf-8'))})",
        sql,
    )


def has_definition(job: Callable) -> bool:
    return "." in job.__module__ and _get_job_sql_file(job).is_file()


def sql_definition(job: Callable) -> str:
    return expand_sql_fragments(_get_job_sql_file(job).read_text("utf-8"))
