"""Reconciliation controls that detect dropped amounts, misparsed amounts and uncounted booking labels."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillproof.defaults import BUSINESS_DAY
from tillproof.functions import (
    blank_to_null,
    folded,
    from_cents,
    literal,
    money,
    named,
    number,
    plain_number,
    total,
    union_all,
)
from tillproof.ledger.bookings import (
    CARD_LABELS,
    CardLabels,
    get_exported_card_tenders,
    get_card_tenders,
)
from tillproof.ledger.payments import payments, get_provider_payments
from tillproof.ledger.providers import PROVIDERS, Provider
from tillproof.ledger.report import (
    REPORT_TABLES,
    STORE_DAY_KEYS,
    get_movements,
    map_accounts_to_stores,
)
from tillproof.ledger.terminals import (
    TERMINAL_KEYS,
    get_home_stores,
    count_terminal_routes,
)
from tillproof.plans.totals import till_totals
from tillproof.sources.tables import read_tables, require_columns


def control_totals(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Compute each feed's total after the day filter, the lookup join and the aggregation by store.

    The ``joined`` stage drops unknown terminals and sites, and duplicate listings inflate its total. The
    ``grouped`` stage drops blank stores.
    """
    tables = read_tables(
        spark, data_dir, *PROVIDERS, "terminal_master", "pos_tender", "sites"
    )
    amount_agg = named(amount="sum(amount)")
    terminal_totals = payments(tables, day=day).groupBy(*TERMINAL_KEYS).agg(*amount_agg)
    site_totals = (
        get_card_tenders(tables["pos_tender"], day)
        .groupBy(*named(feed="'pos'"), "admsite_code")
        .agg(*amount_agg)
    )
    site_counts = tables["sites"].selectExpr(
        "site_code AS admsite_code",
        "1 AS paired",
        "if(shrtname IS NULL, 0, 1) AS reported",
    )
    # A feed without any rows still gets its three totals.
    all_feeds = spark.sql(
        f"SELECT explode(array({', '.join(map(literal, [*PROVIDERS, 'pos']))})) AS feed"
    )
    accounts = union_all(
        [
            terminal_totals.join(
                count_terminal_routes(tables["terminal_master"]), TERMINAL_KEYS, "left"
            ),
            site_totals.join(site_counts, "admsite_code", "left"),
            all_feeds,
        ]
    )
    stages = {
        "filtered": total("amount"),
        "joined": total("amount * paired"),
        "grouped": total("amount * reported"),
    }
    return (
        accounts.groupBy("feed")
        .agg(*named(**stages))
        .unpivot("feed", list(stages), "stage", "total")
    )


def report_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's report totals by terminal, site and journal name.

    ``amount`` is the account's total, and ``reported`` is the amount that the report attributes to the store.
    """
    tables = read_tables(spark, data_dir, *REPORT_TABLES)
    amount_columns = named(
        amount=from_cents("cents"), reported=from_cents("cents * times")
    )
    accounts = map_accounts_to_stores(get_movements(tables), tables).filter(
        "store IS NOT NULL"
    )
    return accounts.select(
        *STORE_DAY_KEYS, "feed", "account", "entries", *amount_columns
    )


def unmapped_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per terminal, the provider payments excluded from the report because they map to no store."""
    tables = read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
    aggregations = {
        "payments": "count(*)",
        "amount": total("amount"),
        "first_day": "min(business_day)",
        "last_day": "max(business_day)",
    }
    reason = "CASE WHEN terminal IS NULL THEN 'no_terminal' WHEN paired IS NULL THEN 'unlisted' ELSE 'no_store' END"
    return (
        payments(tables)
        .groupBy(*TERMINAL_KEYS)
        .agg(*named(**aggregations))
        .join(count_terminal_routes(tables["terminal_master"]), TERMINAL_KEYS, "left")
        .filter("coalesce(reported, 0) = 0")
        .select(*TERMINAL_KEYS, *named(reason=reason), *aggregations)
    )


def misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per feed and store, the amounts whose parsed value differs from their face value.

    The cause is classified as a thousands separator, a sign dropped by the wallet parsing rule, or other.
    """
    tables = read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
    misparsed_cells = union_all(
        _find_misparsed_cells(provider, tables[feed])
        for feed, provider in PROVIDERS.items()
    )
    terminal_totals = misparsed_cells.groupBy(*TERMINAL_KEYS, "cause").agg(
        *named(cells="count(*)", counted="sum(counted)", plain="sum(plain)")
    )
    return (
        terminal_totals.join(
            get_home_stores(tables["terminal_master"]), TERMINAL_KEYS, "left"
        )
        .groupBy("feed", "store", "cause")
        .agg(
            *named(
                cells="sum(cells)",
                counted_amount=total("counted"),
                plain_amount=total("plain"),
            )
        )
    )


def _find_misparsed_cells(provider: Provider, raw_df: DataFrame) -> DataFrame:
    require_columns(raw_df, provider.name, provider.required_columns)
    parsed_value = provider.counted("cell")
    face_value = plain_number("cell")
    cells = raw_df.selectExpr(
        "*", f"explode(array({', '.join(provider.amount_columns)})) AS cell"
    )
    cause = "CASE WHEN contains(cell, ',') THEN 'comma' WHEN contains(cell, '-') THEN 'sign' ELSE 'other' END"
    return get_provider_payments(
        provider,
        cells.filter(f"{face_value} <> {parsed_value}"),
        counted=parsed_value,
        plain=face_value,
        cause=cause,
    )


def booking_label_coverage(
    spark: SparkSession, data_dir: str, labels: CardLabels = CARD_LABELS
) -> DataFrame:
    """Sum booked amounts per tender and ledger label, and flag whether the report counts each label.

    A ``near_miss`` matches a card label only if case and leading or trailing spaces are ignored.
    """
    tables = read_tables(spark, data_dir, "pos_tender", "pos_export", "journal_export")
    columns_by_table = {
        "pos_tender": named(booking_label="mopdesc", amount="baseamt"),
        "pos_export": named(
            booking_label=blank_to_null("mop"), amount=number("collection_amt")
        ),
        "journal_export": named(
            booking_label=blank_to_null("ledger"),
            entry_type=blank_to_null("entry_type_long"),
            amount=number("balance_sum"),
        ),
    }
    bookings = union_all(
        tables[name].select(*named(source_table=literal(name)), *columns)
        for name, columns in columns_by_table.items()
    )

    def is_card(normalize: Callable[[str], str]) -> str:
        def matches(column: str, expected: str) -> str:
            return f"{normalize(column)} = {normalize(literal(expected))}"

        tender_condition = (
            " OR ".join(matches("booking_label", name) for name in labels.tender_types)
            or "false"
        )
        journal_condition = f"{matches('booking_label', labels.ledger)} AND {matches('entry_type', labels.entry_type)}"
        return f"if(source_table = 'journal_export', {journal_condition}, {tender_condition})"

    status = f"CASE WHEN {is_card(str)} THEN 'counted' WHEN {is_card(folded)} THEN 'near_miss' ELSE 'other' END"
    return bookings.groupBy("source_table", "booking_label", "entry_type").agg(
        *named(status=status, row_count="count(*)", amount=total("amount"))
    )


def pos_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the till export with the till database per store and day, to validate a switch between sources."""
    tables = read_tables(spark, data_dir, "pos_tender", "sites", "pos_export")
    database_totals = till_totals(
        get_card_tenders(tables["pos_tender"]), tables["sites"]
    )
    exported_tenders = get_exported_card_tenders(tables["pos_export"]).filter(
        "store IS NOT NULL"
    )
    joined_totals = database_totals.selectExpr(
        *STORE_DAY_KEYS, "amount AS database_amount"
    ).join(
        exported_tenders.groupBy(*STORE_DAY_KEYS).agg(
            *named(export_amount=total("amount"))
        ),
        STORE_DAY_KEYS,
        "full",
    )
    comparison_columns = named(
        difference=money("coalesce(database_amount, 0) - coalesce(export_amount, 0)"),
        status="""CASE WHEN export_amount IS NULL THEN 'database_only'
                       WHEN database_amount IS NULL THEN 'export_only'
                       WHEN database_amount = export_amount THEN 'equal'
                       ELSE 'differs' END""",
    )
    return joined_totals.select("*", *comparison_columns)
