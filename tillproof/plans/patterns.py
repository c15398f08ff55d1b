"""Find recurring patterns in discrepancies not explained by terminal listings, duplicates or fees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.functions import named, total, with_columns
from tillproof.ledger.bookings import get_tenders_with_reference, with_site_store
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.report import (
    REPORT_TABLES,
    STORE_DAY_KEYS,
    build_trading_days_report,
)
from tillproof.operators.running import with_row_number
from tillproof.operators.skew import lookup
from tillproof.plans.differences import explain_differences
from tillproof.plans.matching import get_first_settlements, with_paid_store
from tillproof.session import checkpoint
from tillproof.sources.tables import Tables, read_tables

_SIGNATURE_KEYS = ["symptom", "channel", "direction"]
_PATTERN_KEYS = [*_SIGNATURE_KEYS, "scope", "store", "office", "business_day"]

# A feed present on at least this share of a store's days is expected, so its absence is flagged.
_DOMINANT_SHARE = 0.75


def discrepancy_pattern_discovery(
    spark: SparkSession, data_dir: str, min_repeats: int = 3, within_days: int = 3
) -> DataFrame:
    """Group unexplained discrepancies into patterns and rank them by the amount at stake.

    Each store day is assigned the first matching ``symptom``, with the feed or tender type as its ``channel``:

    - ``silent_feed``: there is a shortfall and a feed that is usually present for the store has no data.
    - A cause found by reference matching, if it accounts for at least half of the amount:
      ``missing_payment``, ``paid_elsewhere`` (under another store or none), ``paid_for_another_store``,
      ``paid_another_day``, ``amount_differs`` or ``not_booked_as_card``.
    - ``reversal``: the store has an offsetting amount within ``within_days``.
    - ``neighbour_offset``: another store in the same office has an offsetting amount that day.
    - ``mixed``: none of the above.

    A symptom that occurs at least ``min_repeats`` times across an office's stores on one day is an
    ``office_day`` pattern. Otherwise, one that occurs that often in a single store is a ``store`` pattern.
    The rest are ``scattered``. Every unexplained store day belongs to exactly one pattern.
    """
    discrepancies = diagnose(read_tables(spark, data_dir, *REPORT_TABLES), within_days)
    return rank_patterns(checkpoint(discrepancies), min_repeats)


def diagnose(tables: Tables, within_days: int) -> DataFrame:
    """Return each store day that has an ``unexplained`` amount, along with its ``office`` and symptom."""
    report = build_trading_days_report(
        tables, **{f"has_{feed}": f"{feed}_total IS NOT NULL" for feed in PROVIDERS}
    )
    missing_feed_exprs = (
        f"if(NOT has_{feed} AND avg(int(has_{feed})) OVER (PARTITION BY store) >= {_DOMINANT_SHARE}, '{feed}', NULL)"
        for feed in PROVIDERS
    )
    explained = explain_differences(
        with_columns(report, silent_feed=f"coalesce({', '.join(missing_feed_exprs)})"),
        tables,
    )
    offices = (
        tables["sites"]
        .groupBy(*named(store="shrtname"))
        .agg(*named(office="min_by(parent_code, site_code)"))
    )
    discrepancies = (
        explained.filter("unexplained <> 0")
        .join(_find_candidate_causes(tables), STORE_DAY_KEYS, "left")
        .join(offices, "store", "left")
    )
    best_cause_expr = "array_min(transform(clues, clue -> struct(abs(unexplained - clue.effect) AS rest, clue.cause)))"

    def has_offsetting_amount(window: str) -> str:
        return f"min(unexplained) OVER ({window}) <> max(unexplained) OVER ({window})"

    reversal_window = f"""PARTITION BY store, abs(unexplained) ORDER BY unix_date(business_day)
        RANGE BETWEEN {within_days} PRECEDING AND {within_days} FOLLOWING"""
    office_day_window = "PARTITION BY office, business_day, abs(unexplained)"
    finding_expr = f"""CASE
        WHEN silent_feed IS NOT NULL AND unexplained > 0 THEN array('silent_feed', silent_feed)
        WHEN 2 * best_clue.rest <= abs(unexplained) THEN best_clue.cause
        WHEN {has_offsetting_amount(reversal_window)} THEN array('reversal', 'any')
        WHEN office IS NOT NULL AND {has_offsetting_amount(office_day_window)} THEN array('neighbour_offset', 'any')
        ELSE array('mixed', 'any') END"""
    return with_columns(
        with_columns(discrepancies, best_clue=best_cause_expr), finding=finding_expr
    ).select(
        *STORE_DAY_KEYS,
        "office",
        "unexplained",
        *named(
            symptom="finding[0]",
            channel="finding[1]",
            direction="if(unexplained > 0, 'short', 'over')",
        ),
    )


def _find_candidate_causes(tables: Tables) -> DataFrame:
    """List the causes found by reference matching per store day, each with its ``effect`` on the difference.

    The list has at most one entry per symptom and channel.
    """
    settlements = with_paid_store(
        get_first_settlements(tables, "fee"), tables["terminal_master"]
    )
    joined = lookup(
        get_tenders_with_reference(tables["pos_tender"]), settlements, ["txn_ref"]
    )
    enriched = with_columns(
        with_site_store(joined, tables["sites"]), gross="paid_amount + coalesce(fee, 0)"
    )
    # A mismatched tender emits one row for the store day where it was booked and one for where it was paid.
    effects = enriched.selectExpr("""stack(2,
            store, business_day, coalesce(feed, mopdesc),
            CASE WHEN NOT is_card THEN NULL
                 WHEN feed IS NULL THEN 'missing_payment'
                 WHEN store IS DISTINCT FROM paid_store THEN 'paid_elsewhere'
                 WHEN business_day <> paid_day THEN 'paid_another_day'
                 WHEN amount <> gross THEN 'amount_differs' END,
            amount - if(store = paid_store AND business_day = paid_day, gross, 0),

            paid_store, paid_day, feed,
            CASE WHEN NOT is_card THEN 'not_booked_as_card'
                 WHEN store IS DISTINCT FROM paid_store THEN 'paid_for_another_store'
                 WHEN business_day <> paid_day THEN 'paid_another_day' END,
            0 - gross
        ) AS (store, business_day, channel, symptom, effect)""")
    causes = (
        effects.dropna()
        .groupBy(*STORE_DAY_KEYS, "symptom", "channel")
        .agg(*named(effect="sum(effect)"))
    )
    cause_list_expr = "collect_list(struct(effect, array(symptom, channel) AS cause))"
    return causes.groupBy(*STORE_DAY_KEYS).agg(*named(clues=cause_list_expr))


def rank_patterns(discrepancies: DataFrame, min_repeats: int) -> DataFrame:
    """Assign each diagnosed discrepancy to one pattern and rank the patterns by descending amount at stake."""
    office_day_keys = [*_SIGNATURE_KEYS, "office", "business_day"]
    office_day_patterns = (
        discrepancies.groupBy(*office_day_keys)
        .agg(*named(outbreak=f"count(*) >= {min_repeats}"))
        .filter("outbreak")
    )
    scope_expr = f"""CASE WHEN outbreak THEN 'office_day'
        WHEN count_if(outbreak IS NULL) OVER (PARTITION BY store, {', '.join(_SIGNATURE_KEYS)}) >= {min_repeats}
        THEN 'store' ELSE 'scattered' END"""
    scoped = with_columns(
        lookup(discrepancies, office_day_patterns, office_day_keys), scope=scope_expr
    ).select(
        *_SIGNATURE_KEYS,
        "scope",
        "unexplained",
        *named(
            case_store="store",
            case_day="business_day",
            store="if(scope = 'store', store, NULL)",
            office="if(scope = 'scattered', NULL, office)",
            business_day="if(scope = 'office_day', business_day, NULL)",
        ),
    )
    patterns = scoped.groupBy(*_PATTERN_KEYS).agg(
        *named(
            store_days="count(*)",
            stores="count(DISTINCT case_store)",
            first_day="min(case_day)",
            last_day="max(case_day)",
            net_amount=total("unexplained"),
            amount_at_stake=total("abs(unexplained)"),
        )
    )
    return with_row_number(
        patterns, "place", F.desc("amount_at_stake"), *_PATTERN_KEYS
    ).select("place", *patterns.columns)
