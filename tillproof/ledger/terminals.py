"""Map provider terminals to stores using the manually maintained terminal master."""

from pyspark.sql import DataFrame

from tillproof.functions import blank_to_null, literal, named, one_of
from tillproof.ledger.providers import PROVIDERS
from tillproof.operators.skew import lookup
from tillproof.sources.tables import require_columns

# Terminal ids are scoped to a feed, so the join key needs both columns.
TERMINAL_KEYS = ["feed", "terminal"]

COUNTS_EVERY_LISTING_EXPR = one_of(
    "feed", [p.name for p in PROVIDERS.values() if p.counts_every_listing]
)

_IS_IGNORED_STORE_EXPR = " OR ".join(
    f"feed = {literal(feed)} AND {one_of('store', provider.ignored_stores)}"
    for feed, provider in PROVIDERS.items()
)
_VALID_STORE_EXPR = f"if({_IS_IGNORED_STORE_EXPR}, NULL, store)"


def get_listings(master_df: DataFrame) -> DataFrame:
    """Return the terminal master rows, with blank terminals and stores converted to null."""
    require_columns(
        master_df, "terminal_master", ["row_no", "feed", "terminal", "store"]
    )
    return master_df.selectExpr(
        "row_no",
        "feed",
        f"{blank_to_null('terminal')} AS terminal",
        f"{blank_to_null('store')} AS store",
    )


def _get_provider_listings(master_df: DataFrame) -> DataFrame:
    return get_listings(master_df).filter(
        f"terminal IS NOT NULL AND {one_of('feed', PROVIDERS)}"
    )


def get_home_stores(master_df: DataFrame) -> DataFrame:
    """Return each listed terminal's home ``store``, taken from its first listing even if null."""
    return (
        _get_provider_listings(master_df)
        .groupBy(*TERMINAL_KEYS)
        .agg(*named(store="min_by(store, row_no)"))
    )


def with_home_store(df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Add the home ``store`` by joining on feed and terminal; null if there is none."""
    return lookup(df, get_home_stores(master_df), TERMINAL_KEYS)


def filter_with_home_store(df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Add the home ``store`` and keep only the rows that have one."""
    return lookup(
        df,
        get_home_stores(master_df).filter("store IS NOT NULL"),
        TERMINAL_KEYS,
        "inner",
    )


def get_terminal_routes(master_df: DataFrame) -> DataFrame:
    """Return the report's terminal-to-store mapping: ``feed, terminal, store, times``.

    ``times`` is the multiplier for that store's amounts. Amounts mapped to a null store are not reported.
    """
    route_key = named(
        own_route=f"if({COUNTS_EVERY_LISTING_EXPR}, {_VALID_STORE_EXPR}, NULL)"
    )
    return (
        _get_provider_listings(master_df)
        .groupBy("terminal", "feed", *route_key)
        .agg(
            *named(
                store=f"min_by({_VALID_STORE_EXPR}, row_no)",
                times=f"if({COUNTS_EVERY_LISTING_EXPR}, count(*), 1)",
            )
        )
        .drop("own_route")
    )


def count_terminal_routes(master_df: DataFrame) -> DataFrame:
    """Count how often each listed terminal's payments are ``paired`` with a listing and ``reported`` for a store."""
    agg_exprs = named(paired="sum(times)", reported="sum(if(store IS NULL, 0, times))")
    return get_terminal_routes(master_df).groupBy(*TERMINAL_KEYS).agg(*agg_exprs)


def get_always_reported_stores(master_df: DataFrame) -> DataFrame:
    """Return ``feed, store`` for the listings whose store is reported even on days without a payment."""
    feeds = [
        feed for feed, provider in PROVIDERS.items() if provider.reports_idle_stores
    ]
    valid_df = get_listings(master_df).filter(
        f"{one_of('feed', feeds)} AND {_VALID_STORE_EXPR} IS NOT NULL"
    )
    return valid_df.select("feed", "store")
