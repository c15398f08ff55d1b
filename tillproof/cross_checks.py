"""Plain SQL statements of what the jobs return, for checking them with DuckDB on small data.

A job's statement lies in the ``sql`` folder beside its module and assumes the job's default parameters. It
takes the most literal way to the result and shares no code with the job. ``(@name)`` stands for the result of
another statement in that folder.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_file(job: Callable, name: str | None = None) -> Traversable:
    return (
        files(job.__module__.rpartition(".")[0]) / "sql" / f"{name or job.__name__}.sql"
    )


def has_cross_check(job: Callable) -> bool:
    """Whether SQL can state the result of ``job``."""
    in_package = "." in job.__module__
    return in_package and _get_sql_file(job).is_file()


def with_shared_ctes(statement: str) -> str:
    """Make ``payments``, ``tenders``, ``report`` and the other shared terms available to a statement."""
    terms = (files("tillproof.ledger") / "sql" / "shared_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"WITH\n{terms}SELECT * FROM (\n{statement}\n)"


def cross_check_sql(job: Callable) -> str:
    """The complete statement for ``job``, over views named like the input tables."""

    def statement(name: str) -> str:
        text = _get_sql_file(job, name).read_text(encoding="utf-8")
        return re.sub(r"\(@(\w+)\)", lambda used: f"({statement(used[1])})", text)

    return with_shared_ctes(statement(job.__name__))
