"""Normalize raw provider rows into a common payment schema."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillproof.functions import (
    blank_to_null,
    cents,
    computed_once,
    from_cents,
    literal,
    may_be_on,
    money,
    named,
    number,
    plain_number,
    union_all,
)
from tillproof.ledger.providers import CARD_NET, PROVIDERS, Provider
from tillproof.operators.slices import explode_range
from tillproof.session import checkpoint
from tillproof.sources.tables import Tables, require_columns

_RAW_JSON_OPTIONS = "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


def _fee_expr(provider: Provider) -> str:
    if not provider.gross_column:
        return money("NULL")
    return money(
        f"{number(provider.gross_column)} - {number(provider.amount_columns[0])}"
    )


def _charged_amount_expr(provider: Provider) -> str:
    amount_exprs = (
        f"coalesce({plain_number(name)}, {provider.counted(name)})"
        for name in provider.amount_columns
    )
    gross_expr = number(provider.gross_column) if provider.gross_column else "NULL"
    return money(f"coalesce({gross_expr}, {' + '.join(amount_exprs)})")


_DETAIL_EXPRS: dict[str, Callable[[Provider], str]] = {
    "txn_ref": lambda provider: blank_to_null("txn_ref"),
    "received_at": lambda provider: "received_at",
    "fee": _fee_expr,
    "charged": _charged_amount_expr,
}


def payments(tables: Tables, *details: str, day: date | None = None) -> DataFrame:
    """Return one payment per raw row with a valid date, for every provider in ``tables``.

    The columns are ``feed, terminal, business_day, paid_at, amount`` and any of these ``details``:

    - ``txn_ref``: the transaction reference shared with the POS, null if blank.
    - ``received_at``: when the row reached head office.
    - ``fee``: the provider's fee, null if unknown.
    - ``charged``: the amount the customer paid before fees, with signs and commas parsed as in ordinary numbers.
    """
    return union_all(
        get_provider_payments(
            provider,
            tables[feed],
            day,
            **{name: _DETAIL_EXPRS[name](provider) for name in details},
        )
        for feed, provider in PROVIDERS.items()
        if feed in tables
    )


def get_provider_payments(
    provider: Provider, raw_df: DataFrame, day: date | None = None, **extra_exprs: str
) -> DataFrame:
    """Return one provider's payments for ``day`` or all days, adding ``extra_exprs`` (SQL over its raw columns)."""
    require_columns(raw_df, provider.name, provider.required_columns)
    if day and provider.date_forms:
        raw_df = raw_df.filter(
            may_be_on(provider.date_text(), provider.date_forms, day)
        )
    day_filter = f"business_day = {literal(day)}" if day else "business_day IS NOT NULL"
    return _normalize_provider_rows(provider, raw_df, extra_exprs).filter(day_filter)


def get_provider_rows(tables: Tables, day: date | None = None) -> DataFrame:
    """Return the payments for ``day`` or all days, plus the rows with an invalid date.

    Invalid rows have a null ``business_day`` and retain their raw values.
    """
    provider_dfs = []
    for feed, provider in PROVIDERS.items():
        if feed in tables:
            raw_df = require_columns(tables[feed], feed, provider.required_columns)
            columns_sql = ", ".join(f"`{name}`" for name in raw_df.columns)
            raw_exprs = {
                "raw_date": f"if(_time IS NULL, CAST({provider.date_column} AS STRING), NULL)",
                "raw_row": f"if(_time IS NULL, to_json(struct({columns_sql}), {_RAW_JSON_OPTIONS}), NULL)",
            }
            provider_dfs.append(_normalize_provider_rows(provider, raw_df, raw_exprs))
    df = union_all(provider_dfs)
    return (
        df.filter(f"business_day IS NULL OR business_day = {literal(day)}")
        if day
        else df
    )


def get_invalid_date_rows(df: DataFrame) -> DataFrame:
    """Return the invalid-date rows from ``get_provider_rows``: ``feed``, ``raw_date`` and the raw row as JSON."""
    return df.filter("business_day IS NULL").select("feed", "raw_date", "raw_row")


def aggregate_and_split_invalid(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Sum ``amount`` by feed, ``key`` and day and split out invalid-date rows, in one pass over the provider rows."""
    group_keys = ["feed", key, "business_day"]
    agg_exprs = named(amount=from_cents(f"sum({cents('amount')})"), copies="count(*)")
    agg_df = checkpoint(df.groupBy(*group_keys, "raw_date", "raw_row").agg(*agg_exprs))
    invalid_df = explode_range(
        agg_df.filter("business_day IS NULL"), "1L", "copies", "copy"
    )
    return agg_df.filter("business_day IS NOT NULL").select(
        *group_keys, "amount"
    ), get_invalid_date_rows(invalid_df)


def _normalize_provider_rows(
    provider: Provider, raw_df: DataFrame, extra_exprs: dict[str, str]
) -> DataFrame:
    if provider.date_forms:
        parsed_df = computed_once(raw_df, "_time", provider.time())
    else:
        parsed_df = raw_df.selectExpr("*", f"{provider.date_column} AS _time")
    return parsed_df.selectExpr(
        f"{literal(provider.name)} AS feed",
        f"{provider.terminal()} AS terminal",
        "CAST(_time AS DATE) AS business_day",
        (
            "_time AS paid_at"
            if provider.has_times
            else "CAST(NULL AS TIMESTAMP_NTZ) AS paid_at"
        ),
        f"{provider.amount()} AS amount",
        *(f"{expression} AS {name}" for name, expression in extra_exprs.items()),
    )


def get_charge_lines(card_net_df: DataFrame) -> DataFrame:
    """Return card payments with a non-null terminal, card token, gross amount and reference.

    A *charge* is a distinct row of the result: duplicate deliveries of a line count as one charge.
    """
    lines_df = get_provider_payments(
        CARD_NET,
        computed_once(card_net_df, "_gross", number(CARD_NET.gross_column)),
        card_token=blank_to_null("card_token"),
        gross_amount="_gross",
        txn_ref=blank_to_null("txn_ref"),
    )
    return lines_df.select(
        "terminal", "card_token", "paid_at", "gross_amount", "txn_ref"
    ).dropna()
