"""Reconcile booked against received card amounts, per store and business day.

All six feeds are unioned as *movements* on an *account*: a terminal, a site or, in the journal, the store
name. Movements are pre-aggregated by account and day before any lookup, so high-volume stores do not skew
the join. Conditional aggregation then pivots the feeds into columns without outer joins.
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame

from tillproof.functions import (
    cents,
    from_cents,
    money,
    named,
    one_of,
    union_all,
    with_columns,
)
from tillproof.ledger.bookings import (
    CARD_LABELS,
    CardLabels,
    get_card_postings,
    get_exported_card_tenders,
    get_card_tenders,
    get_site_store_lookup,
)
from tillproof.ledger.payments import payments, get_provider_rows
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.terminals import get_always_reported_stores, get_terminal_routes
from tillproof.operators.days import cross_join_days
from tillproof.session import checkpoint
from tillproof.sources.tables import Tables

MissingLedgerPolicy = Literal["mask", "zero"]

LOOKUP_TABLES = ("terminal_master", "sites")
MOVEMENT_TABLES = (*PROVIDERS, "pos_tender", "journal_export")
REPORT_TABLES = (*MOVEMENT_TABLES, *LOOKUP_TABLES)

FEEDS = ("pos", "journal", *PROVIDERS)
FEED_TOTAL_COLUMNS = tuple(f"{feed}_total" for feed in FEEDS)
STORE_DAY_KEYS = ["business_day", "store"]

# Booked minus received for a report row, even where a missing ledger masks its difference to 0.
DIFFERENCE_EXPR = money("pos_total + journal_total - received_total")


def get_movements(
    tables: Tables,
    *details: str,
    day: date | None = None,
    labels: CardLabels = CARD_LABELS,
) -> DataFrame:
    """Return every payment, card tender and card posting as ``feed, account, business_day, amount``."""
    received_df = (
        payments(tables, *details, day=day)
        .withColumnRenamed("terminal", "account")
        .drop("paid_at")
    )
    return received_df.unionByName(
        get_ledger_movements(tables, *details, day=day, labels=labels)
    )


def get_movements_with_invalid_dates(
    tables: Tables, day: date | None = None, labels: CardLabels = CARD_LABELS
) -> DataFrame:
    """Return the movements plus the provider rows with an invalid date, for ``aggregate_and_split_invalid``."""
    received_df = (
        get_provider_rows(tables, day)
        .withColumnRenamed("terminal", "account")
        .drop("paid_at")
    )
    return union_all(
        [received_df, get_ledger_movements(tables, day=day, labels=labels)]
    )


def get_ledger_movements(
    tables: Tables,
    *details: str,
    day: date | None = None,
    labels: CardLabels = CARD_LABELS,
) -> DataFrame:
    """Return the POS and journal movements, using the POS export instead of the POS database if available."""
    common_columns = ("business_day", "amount", *details)
    if "pos_export" in tables:
        pos_df = get_exported_card_tenders(
            tables["pos_export"], day, labels
        ).withColumnRenamed("store", "account")
    else:
        pos_df = with_columns(
            get_card_tenders(tables["pos_tender"], day, labels),
            account="CAST(admsite_code AS STRING)",
        )
    postings_df = get_card_postings(tables["journal_export"], day, labels)
    return pos_df.selectExpr("'pos' AS feed", "account", *common_columns).union(
        postings_df.selectExpr("'journal' AS feed", "store AS account", *common_columns)
    )


def map_accounts_to_stores(
    movements_df: DataFrame, lookups: Tables, split_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``entries`` and ``cents`` by account and day, then join each ``store`` and its ``times`` multiplier.

    Unmatched amounts are kept with a null store, since their dates still count as business days.
    """
    routes_df = get_terminal_routes(lookups["terminal_master"]).withColumnRenamed(
        "terminal", "account"
    )
    if "pos_export" in lookups:
        store_keyed_feeds = ["journal", "pos"]
    else:
        store_keyed_feeds = ["journal"]
        site_route_exprs = (
            "'pos' AS feed",
            "CAST(admsite_code AS STRING) AS account",
            "store",
            "1L AS times",
        )
        routes_df = routes_df.unionByName(
            get_site_store_lookup(lookups["sites"]).selectExpr(*site_route_exprs)
        )
    accounts_df = movements_df.groupBy(
        "account", "feed", "business_day", *split_by
    ).agg(*named(entries="count(*)", cents=f"sum({cents('amount')})"))
    return with_columns(
        accounts_df.join(routes_df, ["account", "feed"], "left"),
        store=f"if({one_of('feed', store_keyed_feeds)}, account, store)",
        times="coalesce(times, 1)",
    )


def aggregate_by_store_day(
    movements_df: DataFrame, lookups: Tables, split_by: Sequence[str] = ()
) -> DataFrame:
    """Sum movements per store and day, in cents: one column per feed, null where a feed lacks the store.

    Partial totals from different parts of the input can be unioned and passed to ``build_full_report``.
    """
    return _pivot_by_feed(
        map_accounts_to_stores(movements_df, lookups, split_by),
        *STORE_DAY_KEYS,
        *split_by,
    )


def _pivot_by_feed(accounts_df: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = {
        f"{feed}_total": f"sum(if(feed = '{feed}', cents * times, NULL))"
        for feed in FEEDS
    }
    return accounts_df.groupBy(*keys).agg(*named(**agg_exprs))


def _get_placeholder_accounts(master_df: DataFrame) -> DataFrame:
    """Return undated, zero-amount accounts for the stores that are reported even without activity."""
    return get_always_reported_stores(master_df).selectExpr(
        "*", "0L AS cents", "1L AS times"
    )


def to_report(
    totals_df: DataFrame,
    missing_ledger: MissingLedgerPolicy = "mask",
    **extra_exprs: str,
) -> DataFrame:
    """Convert totals to report rows without nulls, adding ``received_total`` and ``difference``.

    A store missing from either ledger gets a difference of 0 under ``"mask"``, the agreed business rule, and
    its actual difference under ``"zero"``. ``extra_exprs`` are SQL over the totals, where missing feeds are null.
    """
    if missing_ledger not in ("mask", "zero"):
        raise ValueError(
            f"missing_ledger must be 'mask' or 'zero', not {missing_ledger!r}"
        )
    amount_exprs = {name: f"coalesce({name}, 0)" for name in FEED_TOTAL_COLUMNS}
    received_expr = " + ".join(amount_exprs[f"{feed}_total"] for feed in PROVIDERS)
    booked_expr = "pos_total + journal_total"
    if missing_ledger == "zero":
        booked_expr = f"{amount_exprs['pos_total']} + {amount_exprs['journal_total']}"
    amount_exprs |= {
        "received_total": received_expr,
        "difference": f"coalesce({booked_expr} - ({received_expr}), 0)",
    }
    keys = [name for name in STORE_DAY_KEYS if name in totals_df.columns]
    return totals_df.filter("store IS NOT NULL").select(
        *keys,
        *named(
            **{name: from_cents(expr) for name, expr in amount_exprs.items()},
            **extra_exprs,
        ),
    )


def build_daily_report(
    tables: Tables,
    day: date,
    missing_ledger: MissingLedgerPolicy = "mask",
    labels: CardLabels = CARD_LABELS,
) -> DataFrame:
    """Build the report for one business day, with one row per store."""
    return build_report_from_movements(
        get_movements(tables, day=day, labels=labels), tables, missing_ledger
    )


def build_report_from_movements(
    movements_df: DataFrame,
    lookups: Tables,
    missing_ledger: MissingLedgerPolicy = "mask",
) -> DataFrame:
    """Build the report from one day's movements."""
    accounts_df = union_all(
        [
            map_accounts_to_stores(movements_df, lookups),
            _get_placeholder_accounts(lookups["terminal_master"]),
        ]
    )
    return to_report(_pivot_by_feed(accounts_df, "store"), missing_ledger)


def build_full_report(totals_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Build the report for every day in the partial totals, including idle stores. Reads ``totals_df`` twice."""
    idle_stores_df = cross_join_days(
        _pivot_by_feed(_get_placeholder_accounts(master_df), "store"), totals_df
    )
    agg_exprs = named(**{name: f"sum({name})" for name in FEED_TOTAL_COLUMNS})
    return to_report(
        union_all([totals_df, idle_stores_df]).groupBy(*STORE_DAY_KEYS).agg(*agg_exprs)
    )


def build_all_days_report(tables: Tables) -> DataFrame:
    """Build the report for every business day, with one row per day and store."""
    return build_full_report(
        checkpoint(aggregate_by_store_day(get_movements(tables), tables)),
        tables["terminal_master"],
    )


def build_trading_days_report(tables: Tables, **extra_exprs: str) -> DataFrame:
    """Like ``build_all_days_report``, but omit the all-zero rows of idle stores to save a pass and a shuffle."""
    return to_report(
        aggregate_by_store_day(get_movements(tables), tables), **extra_exprs
    )


def get_unbalanced_stores(report_df: DataFrame) -> DataFrame:
    """Return the stores in a daily report that are ``short`` (more booked than received) or ``over``."""
    return report_df.filter("difference <> 0").selectExpr(
        "store", "difference", "if(difference > 0, 'short', 'over') AS direction"
    )
