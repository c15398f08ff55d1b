"""Assign a business day to each delivered file. Journal, split card and export records have no date column."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillproof.errors import InputError
from tillproof.filesystem import staging_folder
from tillproof.functions import (
    day_in_name,
    literal,
    named,
    one_of,
    union_all,
    with_columns,
)
from tillproof.ledger.payments import get_provider_payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.session import new_shared_dir
from tillproof.sinks.status import recorded_run
from tillproof.sinks.tables import write_table
from tillproof.sources.landing import landed_files
from tillproof.sources.layouts import UNDATED_FEEDS
from tillproof.sources.records import read_files, records

_DATED_FEEDS = [feed for feed, provider in PROVIDERS.items() if provider.date_forms]
_DAY_COLUMNS = "file_day, content_day, named_day"


@dataclass(frozen=True)
class FileNameDateOffsets:
    """Per-feed number of ``days`` to subtract from a file name's date to get the business day; 0 if not listed."""

    days: dict[str, int] = field(default_factory=dict)


def assign_file_days(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    stated_days: str | None = None,
    naming_lags: FileNameDateOffsets = FileNameDateOffsets(),
    strict: bool = False,
) -> DataFrame:
    """Assign a business day to every delivered file except terminal lists, and flag missing or conflicting dates.

    An explicit day takes precedence, either from ``stated_days`` (a CSV file or table of ``file_path`` and
    ``business_day``) or from a date directory. The fallbacks are the most frequent day in the file's records (the
    latest on a tie), then the date in the file name. ``conflict`` is true if these disagree. The mapping is written
    to ``<output_dir>/file_days``, which the file-based reports accept as ``file_days``. With ``strict``, an undated
    file from a feed without record dates fails the run after the mapping is written.
    """
    output_dir = output_dir or new_shared_dir(spark, "file-days")
    offset_exprs = (
        f"if(feed = {literal(feed)}, {int(days)}, 0)"
        for feed, days in naming_lags.days.items()
    )
    filename_day = (
        f"date_sub({day_in_name('file_path')}, {' + '.join(offset_exprs) or 0})"
    )
    with recorded_run(spark, output_dir) as status, staging_folder(
        spark
    ) as staging_dir:
        files = landed_files(
            spark, landing_dir, file_days=stated_days, days_from_names=False
        ).filter("feed <> 'master'")
        contents = write_table(read_files(files, _DATED_FEEDS), staging_dir, "section")
        with_filename_days = with_columns(
            files.filter("piece = 0"), named_day=filename_day
        )
        assignments = with_filename_days.join(
            _infer_content_days(contents), "file_path", "left"
        ).selectExpr(
            "file_path",
            "feed",
            "named_day",
            "content_day",
            f"coalesce({_DAY_COLUMNS}) AS business_day",
            """CASE WHEN file_day IS NOT NULL THEN 'stated' WHEN content_day IS NOT NULL THEN 'content'
                    WHEN named_day IS NOT NULL THEN 'name' ELSE 'undated' END AS basis""",
            f"(least({_DAY_COLUMNS}) <> greatest({_DAY_COLUMNS})) IS TRUE AS conflict",
        )
        day_mapping = write_table(
            assignments.hint("rebalance"), f"{output_dir}/file_days"
        )
        undated_count, conflict_count, unresolved_path = day_mapping.selectExpr(
            "count_if(basis = 'undated')",
            "count_if(conflict)",
            f"min(file_path) FILTER (WHERE basis = 'undated' AND {one_of('feed', UNDATED_FEEDS)})",
        ).first()
        status.message = f"{undated_count} file(s) have no day, and {conflict_count} have conflicting days."
        if strict and unresolved_path:
            raise InputError(f"{status.message} State one for {unresolved_path}.")
    return day_mapping


def _infer_content_days(contents: DataFrame) -> DataFrame:
    dated_payments = union_all(
        get_provider_payments(
            PROVIDERS[feed], records(contents, feed), file_path="file_path"
        )
        for feed in _DATED_FEEDS
    )
    day_counts = dated_payments.groupBy("file_path", "business_day").count()
    return day_counts.groupBy("file_path").agg(
        *named(content_day="max(struct(count, business_day)).business_day")
    )
