"""Row-by-row test data builder for a small synthetic retail chain."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.tables import write_tables


def january_date(day):
    """Return the date for a day number, where 1 is 1 January 2024 and 0 is 31 December 2023."""
    return date(2023, 12, 31) + timedelta(day)


def january_timestamp(day, hour=12, seconds=0):
    return datetime(2023, 12, 31) + timedelta(day, seconds, hours=hour)


class RetailChainBuilder:
    """Builds the input tables for a retail chain.

    Each store has one site under a shared parent office and one card terminal named after the store.
    By default, rows have no arrival delay.
    """

    def __init__(self, *stores):
        self.codes = {store: code for code, store in enumerate(stores)}
        self.stores = stores
        self.rows = defaultdict(list)
        for store, code in self.codes.items():
            self.rows["sites"].append(
                {"site_code": code, "shrtname": store, "parent_code": 900}
            )
            self.listing(store, store)

    def listing(self, terminal, store, feed="card_net"):
        master_rows = self.rows["terminal_master"]
        master_rows.append(
            {
                "row_no": len(master_rows),
                "feed": feed,
                "terminal": terminal,
                "store": store,
            }
        )

    def tender(self, store, day, amount, txn_ref=None, hour=12, seconds=0, **overrides):
        """Add a card tender on its own bill and return the tender ID."""
        tender_id = len(self.rows["pos_tender"])
        billed_at = january_timestamp(day, hour, seconds)
        row = {
            "tender_id": tender_id,
            "bill_id": tender_id,
            "admsite_code": self.codes[store],
            "txn_ref": txn_ref,
        }
        row |= {
            "mopdesc": "Credit Card",
            "baseamt": Decimal(amount),
            "billdate": billed_at,
            "received_at": billed_at,
        }
        self.rows["pos_tender"].append(row | overrides)
        return tender_id

    def payment(
        self,
        terminal,
        day,
        amount,
        txn_ref=None,
        hour=12,
        seconds=0,
        gross=None,
        **overrides,
    ):
        paid_at = january_timestamp(day, hour, seconds)
        row = {
            "tid": terminal,
            "tran_date": str(paid_at),
            "txn_ref": txn_ref,
            "received_at": paid_at,
        }
        self.rows["card_net"].append(
            row
            | {"net_amount": str(amount), "gross_amount": str(gross or amount)}
            | overrides
        )

    def invoice(self, supplier_id, day, amount, **overrides):
        row = {
            "supplier_id": supplier_id,
            "invoice_date": f"{january_date(day):%d/%m/%Y}",
            "invoice_amt": str(amount),
        }
        self.rows["finance"].append(
            row | {"received_at": january_timestamp(day)} | overrides
        )

    def voucher(self, store, day, amount, **overrides):
        row = {
            "source_short_name": store,
            "balance_sum": str(amount),
            "file_day": january_date(day),
        }
        row |= {
            "ledger": "Credit Card Receivable",
            "entry_type_long": "POS Journal",
            "received_at": january_timestamp(day),
        }
        self.rows["journal_export"].append(row | overrides)

    def differs(self, store, differences_by_day):
        """Create the given daily differences for a store, with entries in both ledgers."""
        for day, amount in differences_by_day.items():
            self.tender(store, day, amount)
            self.voucher(store, day, 0)

    def write(self, data_dir):
        return write_tables(data_dir, **self.rows)
