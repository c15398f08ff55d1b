"""Store bookings: card tenders from the POS system and card postings from the journal."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from tillproof.functions import blank_to_null, literal, money, number, one_of
from tillproof.operators.skew import lookup
from tillproof.sources.tables import require_columns


@dataclass(frozen=True)
class CardLabels:
    """Labels that identify card bookings. Matching is exact, including case and whitespace."""

    tender_types: tuple[str, ...] = ("Credit Card", "Paytm_EDC_1")
    ledger: str = "Credit Card Receivable"
    entry_type: str = "POS Journal"


CARD_LABELS = CardLabels()

_DAY_AND_AMOUNT_EXPRS = (
    "CAST(billdate AS DATE) AS business_day",
    f"{money('coalesce(baseamt, 0)')} AS amount",
)


def get_card_tenders(
    pos_tender_df: DataFrame, day: date | None = None, labels: CardLabels = CARD_LABELS
) -> DataFrame:
    """Return POS card tenders that have a bill date, adding ``business_day`` and a non-null ``amount``."""
    require_columns(
        pos_tender_df, "pos_tender", ["admsite_code", "mopdesc", "baseamt", "billdate"]
    )
    date_filter = "billdate IS NOT NULL"
    if day:
        day_start = datetime.combine(day, time())
        date_filter = f"billdate >= {literal(day_start)} AND billdate < {literal(day_start + timedelta(days=1))}"
    return pos_tender_df.filter(
        f"{date_filter} AND {one_of('mopdesc', labels.tender_types)}"
    ).selectExpr("*", *_DAY_AND_AMOUNT_EXPRS)


def get_tenders_with_reference(
    pos_tender_df: DataFrame, labels: CardLabels = CARD_LABELS
) -> DataFrame:
    """Return POS tenders of any type that have a bill date and a transaction reference.

    Adds the same columns as ``get_card_tenders``, plus ``is_card``.
    """
    is_card = f"{one_of('mopdesc', labels.tender_types)} IS TRUE AS is_card"
    return pos_tender_df.filter(
        "billdate IS NOT NULL AND txn_ref IS NOT NULL"
    ).selectExpr("*", *_DAY_AND_AMOUNT_EXPRS, is_card)


def get_site_store_lookup(sites_df: DataFrame) -> DataFrame:
    """Map each named site's ``admsite_code`` to its ``store``. Sites that share a name map to the same store."""
    require_columns(sites_df, "sites", ["site_code", "shrtname"])
    return sites_df.filter("shrtname IS NOT NULL").selectExpr(
        "site_code AS admsite_code", "shrtname AS store"
    )


def with_site_store(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add ``store`` by joining on ``admsite_code``. It is null for unknown sites."""
    return lookup(df, get_site_store_lookup(sites_df), ["admsite_code"])


def filter_with_site_store(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add ``store`` by joining on ``admsite_code``, dropping unmatched rows."""
    return lookup(df, get_site_store_lookup(sites_df), ["admsite_code"], "inner")


def get_card_postings(
    journal_df: DataFrame, day: date | None = None, labels: CardLabels = CARD_LABELS
) -> DataFrame:
    """Return journal vouchers for card payments, adding ``store``, ``business_day`` and ``amount``."""
    required_columns = [
        "source_short_name",
        "ledger",
        "entry_type_long",
        "balance_sum",
        "file_day",
    ]
    postings_df = require_columns(
        journal_df, "journal_export", required_columns
    ).filter(
        f"ledger = {literal(labels.ledger)} AND entry_type_long = {literal(labels.entry_type)}"
    )
    return _normalize_export_rows(postings_df, "source_short_name", "balance_sum", day)


def get_exported_card_tenders(
    export_df: DataFrame, day: date | None = None, labels: CardLabels = CARD_LABELS
) -> DataFrame:
    """Return card tenders from the POS export, adding ``store``, ``business_day`` and ``amount``."""
    require_columns(
        export_df, "pos_export", ["site_name", "mop", "collection_amt", "file_day"]
    )
    tenders_df = export_df.filter(one_of("mop", labels.tender_types))
    return _normalize_export_rows(tenders_df, "site_name", "collection_amt", day)


def _normalize_export_rows(
    df: DataFrame, store_column: str, amount_column: str, day: date | None
) -> DataFrame:
    if day:
        df = df.filter(f"file_day = {literal(day)}")
    return df.selectExpr(
        "*",
        f"{blank_to_null(store_column)} AS store",
        "file_day AS business_day",
        f"coalesce({number(amount_column)}, 0) AS amount",
    )
