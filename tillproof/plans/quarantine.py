"""Quarantine invalid rows so that none are silently dropped from a report."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillproof.errors import InputError
from tillproof.functions import (
    computed_once,
    is_blank,
    named,
    union_all,
    without_apostrophes,
)
from tillproof.functions.money import NUMBER_PATTERN, TOKEN_PATTERN
from tillproof.ledger.providers import PROVIDERS, Provider
from tillproof.session import run_concurrently, new_shared_dir
from tillproof.sinks.tables import write_table
from tillproof.sources.tables import read_table, require_columns


@dataclass(frozen=True)
class QualityCheck:
    """A data quality check that reports ``problem`` for ``column`` when the SQL ``condition`` is true."""

    column: str
    problem: str
    condition: str


def _amount_check(column: str, free_text: bool = False) -> QualityCheck:
    is_parseable = f"{column} RLIKE r'{NUMBER_PATTERN}'"
    if free_text:
        is_parseable = f"{without_apostrophes(column)} RLIKE r'{TOKEN_PATTERN}'"
    return QualityCheck(
        column, "bad_amount", f"NOT ({is_blank(column)} OR {is_parseable})"
    )


def _provider_checks(provider: Provider) -> list[QualityCheck]:
    checks = [
        QualityCheck(
            provider.terminal_column, "missing_key", f"{provider.terminal()} IS NULL"
        )
    ]
    if provider.date_forms:
        checks.append(
            QualityCheck(provider.date_column, "bad_date", f"{provider.time()} IS NULL")
        )
    return checks + [
        _amount_check(column, provider.free_text_amounts)
        for column in provider.amount_columns
    ]


def _export_checks(name_column: str, amount_column: str) -> list[QualityCheck]:
    return [
        QualityCheck(name_column, "missing_key", is_blank(name_column)),
        _amount_check(amount_column),
    ]


CHECKS = {feed: _provider_checks(provider) for feed, provider in PROVIDERS.items()} | {
    "journal_export": _export_checks("source_short_name", "balance_sum"),
    "pos_export": _export_checks("site_name", "collection_amt"),
}


def with_problems(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Validate raw rows, adding a ``problems`` array and a ``verdict`` of accepted or quarantined."""
    require_columns(raw_df, table_name, [check.column for check in CHECKS[table_name]])
    problem_exprs = (
        f"""if({check.condition}, array(named_struct('source_column', '{check.column}',
               'raw_value', {check.column}, 'problem', '{check.problem}')), array())"""
        for check in CHECKS[table_name]
    )
    return computed_once(
        raw_df, "problems", f"concat({', '.join(problem_exprs)})"
    ).selectExpr("*", "if(size(problems) = 0, 'accepted', 'quarantined') AS verdict")


def quarantine_bad_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each file feed into accepted and quarantined rows, and count validation failures by raw value.

    Each table is written once, to ``<output_dir>/<table>/verdict=...``, so the two partitions always add up
    to the input. A quarantined row keeps its raw values and lists all its problems.
    """
    output_dir = output_dir or new_shared_dir(spark, "validated")

    def validate_and_write(table_name: str) -> DataFrame:
        validated = with_problems(read_table(spark, data_dir, table_name), table_name)
        quarantined = write_table(
            validated, f"{output_dir}/{table_name}", "verdict"
        ).filter("verdict = 'quarantined'")
        return quarantined.selectExpr(
            f"'{table_name}' AS source_table", "inline(problems)"
        )

    failures = union_all(
        run_concurrently(
            spark, *(partial(validate_and_write, table_name) for table_name in CHECKS)
        )
    )
    return failures.groupBy(*failures.columns).agg(*named(cells="count(*)"))


def quarantine_unparseable_dates(
    invalid_date_rows: DataFrame, output_dir: str, strict: bool = False
) -> None:
    """Keep the provider rows whose date is ``unreadable`` in ``<output_dir>/unreadable_dates``.

    With ``strict``, raise an error if the date of one of them is not merely blank.
    """
    quarantined = write_table(invalid_date_rows, f"{output_dir}/unreadable_dates")
    if strict and (
        example := quarantined.filter(f"NOT {is_blank('raw_date')}").first()
    ):
        raise InputError(
            f"Feed {example.feed} has an unreadable date: {example.raw_date!r}"
        )
