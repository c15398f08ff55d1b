"""Store and site reports: name corrections, stores linked by shared terminals, and hierarchy rollups."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.functions import folded, is_blank, literal, money, named, union_all
from tillproof.ledger.bookings import get_card_tenders, get_site_store_lookup
from tillproof.ledger.providers import ERROR_STORE
from tillproof.ledger.terminals import TERMINAL_KEYS, get_listings
from tillproof.operators.components import connected_components
from tillproof.operators.edit_distance import fuzzy_join
from tillproof.operators.hierarchy import subtree_sums
from tillproof.operators.skew import lookup
from tillproof.session import checkpoint
from tillproof.sources.tables import read_table, read_tables

# The column holding manually entered store names in each table.
_STORE_NAME_COLUMNS = {
    "terminal_master": "store",
    "journal_export": "source_short_name",
    "pos_export": "site_name",
}


def store_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a site for each unmatched store name, since a misspelling is reported as a separate store.

    The suggestion is the closest site name within an edit distance of two, ignoring case and surrounding spaces.
    """
    tables = read_tables(spark, data_dir, *_STORE_NAME_COLUMNS, "sites")
    raw_names = union_all(
        tables[table].selectExpr(f"{col} AS store")
        for table, col in _STORE_NAME_COLUMNS.items()
    )
    entered_names = raw_names.filter(f"NOT {is_blank('store')}").selectExpr(
        "store", "false AS is_site"
    )
    names = checkpoint(
        entered_names.union(
            get_site_store_lookup(tables["sites"]).selectExpr("store", "true")
        )
        .groupBy("store")
        .agg(*named(is_site="any(is_site)", text=folded("store")))
    )
    unmatched_names = names.filter("NOT is_site").select("store", "text")
    sites = names.filter("is_site").groupBy("text").agg(*named(suggestion="min(store)"))
    best_matches = (
        fuzzy_join(unmatched_names, sites)
        .join(sites.withColumnRenamed("text", "right_text"), "right_text")
        .groupBy(*named(text="left_text"))
        .agg(*named(best="min(struct(edits, suggestion))"))
    )
    return lookup(unmatched_names, best_matches, ["text"]).select(
        "store", "best.suggestion", "best.edits"
    )


def linked_store_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores that share terminals, directly or transitively, and so must be reconciled together.

    Each group is named after its first store in code point order.
    """
    listings = get_listings(read_table(spark, data_dir, "terminal_master")).filter(
        f"store <> {literal(ERROR_STORE)}"
    )
    with_terminal = listings.filter("terminal IS NOT NULL")
    # Linking each of a terminal's stores to the first one gives the same connected components as linking all pairs.
    hubs = (
        with_terminal.groupBy(*TERMINAL_KEYS)
        .agg(*named(hub="min(store)", last="max(store)"))
        .filter("hub <> last")
    )
    components = connected_components(
        lookup(with_terminal, hubs, TERMINAL_KEYS, "inner").select("store", "hub")
    )
    group_sizes = components.groupBy(*named(group_name="root")).agg(
        *named(others="count(*)")
    )
    members = (
        listings.select("store")
        .distinct()
        .join(components.withColumnRenamed("node", "store"), "store", "left")
        .selectExpr("store", "coalesce(root, store) AS group_name")
    )
    return lookup(members, group_sizes, ["group_name"]).selectExpr(
        "store", "group_name", "coalesce(others, 0) + 1 AS group_size"
    )


def site_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up card tenders through the site hierarchy, from annexes and stores to their parent offices."""
    tables = read_tables(spark, data_dir, "pos_tender", "sites")
    site_totals = (
        get_card_tenders(tables["pos_tender"])
        .groupBy(*named(site_code="admsite_code"))
        .agg(*named(tenders="count(*)", amount="sum(amount)"))
    )
    measures = {
        "covered_sites": "1L",
        "tenders": "coalesce(tenders, 0)",
        "amount": "coalesce(amount, 0)",
    }
    sites = tables["sites"].join(site_totals, "site_code", "left")
    totals = subtree_sums(
        sites.select(*named(node="site_code", parent="parent_code", **measures)),
        list(measures),
    )
    return totals.selectExpr(
        "node AS site_code", "covered_sites", "tenders", f"{money('amount')} AS amount"
    )
