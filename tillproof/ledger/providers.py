"""Feed formats and terminal mapping rules for each payment provider."""

from dataclasses import dataclass

from tillproof.functions import (
    blank_to_null,
    money,
    number,
    parse_time,
    token_sum,
    without_apostrophes,
)

# Error value left by a failed spreadsheet lookup (#N/A) in the store column of the terminal master.
ERROR_STORE = "0x2a"


@dataclass(frozen=True)
class Provider:
    """Configuration for one provider's feed. The methods return Spark SQL expressions over its raw columns.

    Attributes:
        name: The feed name, also used as its table name.
        date_forms: Accepted formats of the date column; empty if it is already a date.
        quoted_columns: Key and date columns whose apostrophes are removed.
        free_text_amounts: Whether amounts are parsed as token sums rather than numbers.
        gross_column: The column with the amount before fees, if the provider deducts any.
        counts_every_listing: Whether a terminal's payments count once per listing. Otherwise only the first
            listing is used, even if its store is blank.
        reports_idle_stores: Whether every listed store is reported, with 0 if it has no payments.
        ignored_stores: Store names treated as blank in this provider's listings.
    """

    name: str
    terminal_column: str
    date_column: str
    amount_columns: tuple[str, ...]
    date_forms: tuple[str, ...] = ()
    quoted_columns: tuple[str, ...] = ()
    free_text_amounts: bool = False
    gross_column: str | None = None
    counts_every_listing: bool = False
    reports_idle_stores: bool = False
    ignored_stores: tuple[str, ...] = ()

    @property
    def required_columns(self) -> tuple[str, ...]:
        return (self.terminal_column, self.date_column, *self.amount_columns)

    @property
    def has_times(self) -> bool:
        return any("h" in date_format for date_format in self.date_forms)

    def terminal(self) -> str:
        """Return SQL for the untrimmed terminal id; null if it is blank or contains only apostrophes."""
        terminal_expr = blank_to_null(self.terminal_column)
        if self.terminal_column not in self.quoted_columns:
            return terminal_expr
        return f"nullif({without_apostrophes(terminal_expr)}, '')"

    def date_text(self) -> str:
        """Return SQL for the date column, cleaned for parsing."""
        is_quoted = self.date_column in self.quoted_columns
        return without_apostrophes(self.date_column) if is_quoted else self.date_column

    def time(self) -> str:
        """Return SQL for the payment timestamp: midnight for date-only values, null if parsing fails."""
        return parse_time(self.date_text(), self.date_forms)

    def counted(self, column: str) -> str:
        """Return SQL for one amount column's contribution to the payment; never null."""
        return (
            token_sum(column)
            if self.free_text_amounts
            else f"coalesce({number(column)}, 0)"
        )

    def amount(self) -> str:
        """Return SQL for the payment amount; never null."""
        return money(" + ".join(map(self.counted, self.amount_columns)))


CARD_NET = Provider(
    name="card_net",
    terminal_column="tid",
    date_column="tran_date",
    amount_columns=("net_amount",),
    date_forms=("Y-M-D h:m:s", "M/D/Y h:m:s", "Y-M-D"),
    quoted_columns=("tid",),
    gross_column="gross_amount",
)
CARD_SPLIT = Provider(
    name="card_split",
    terminal_column="terminal_number",
    date_column="file_day",
    amount_columns=("domestic_amt", "intnl_amt"),
    counts_every_listing=True,
    reports_idle_stores=True,
    ignored_stores=(ERROR_STORE,),
)
FINANCE = Provider(
    name="finance",
    terminal_column="supplier_id",
    date_column="invoice_date",
    amount_columns=("invoice_amt",),
    date_forms=("D/M/Y",),
    quoted_columns=("invoice_date",),
    counts_every_listing=True,
)
WALLET = Provider(
    name="wallet",
    terminal_column="original_mid",
    date_column="transaction_date",
    amount_columns=("amount",),
    date_forms=("D-M-Y h:m:s",),
    quoted_columns=("original_mid", "transaction_date"),
    free_text_amounts=True,
)

PROVIDERS = {
    provider.name: provider for provider in (CARD_NET, CARD_SPLIT, FINANCE, WALLET)
}
TIMED_FEEDS = tuple(name for name, provider in PROVIDERS.items() if provider.has_times)
