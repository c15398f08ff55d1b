"""Small synthetic input tables with many kinds of data quality issues and low enough cardinality to force ties."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

STORES = [
    "ALPHA",
    "BRAVO",
    "CAFÉ",
    "CAFÉ",
    'THE "ARCH", EAST',
    " PADDED ",
    "TWO\r\nLINES",
    "#1 \\ 😀",
    "～",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "NA",
    "0x2a",
    "alpha",
    "ALPHA ",
    "ALHPA",
    "BRAVOS",
    "café",
    "ZULU ZULU",
    "#1 \\ 😁",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "N/A",
    "-",
    "1,200.00",
    "1.005",
    "-1.005",
    " 7 ",
    "+.5",
    "5.",
    ".",
    "1e3",
    "10\n",
    "(75.00)",
    "1234567890123",
    "1.2.3.4",
    "10.00 5.25",
    "¤ -3.50",
    "'20.00'",
    "١٢",
    "100",
]
EDGE_CASE_DATES = [
    None,
    "",
    "NA",
    "########",
    "2023-02-30",
    "2023-12-28 24:00:00",
    "13/13/2023 1:1:1",
    "1899-12-31",
    "31/11/2023",
    "2023-12-28T10:00:00",
    " 28/12/2023",
    "28/12/23",
    "28-12-2023",
    "2023-12-28 10:00:00\n",
    "2023-12-28 10:00:60",
]
FIRST_DAY = datetime(2023, 12, 21)


def generate_messy_rows(seed, sale_count=700):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def with_noise(value, edge_cases, probability=0.06):
        return rng.choice(edge_cases) if rng.random() < probability else value

    tables = {
        name: []
        for name in (
            "pos_tender",
            "card_net",
            "card_split",
            "finance",
            "wallet",
            "journal_export",
        )
    }
    tables |= {
        "pos_export": [],
        "sites": _build_site_rows(),
        "terminal_master": _generate_master_rows(rng),
        "landing_files": _generate_landing_file_rows(rng),
    }

    def add_payment(feed, store, paid_at, amount, txn_ref, card_token):
        terminal = with_noise(
            f"0{store}t",
            [None, "", "NULL", "''", "999", f"{store}T.0", f" 0{store}t", "shared"],
        )
        raw_amount = with_noise(f"{amount:.2f}", EDGE_CASE_AMOUNTS)
        received_at = paid_at.replace(hour=12, minute=0, second=0) + timedelta(
            days=rng.choice([-1, 1, 1, 1, 3, 5])
        )
        row = {
            "txn_ref": with_noise(txn_ref, [None, "nan", "0"]),
            "received_at": received_at,
        }
        if feed == "card_net":
            date_formats = ["%Y-%m-%d %H:%M:%S"] * 6 + [
                "%m/%d/%Y %H:%M:%S",
                "%-m/%-d/%Y %-H:%-M:%-S",
                "%Y-%-m-%d",
            ]
            row |= {
                "tid": terminal and f"'{terminal}",
                "tran_date": with_noise(
                    paid_at.strftime(rng.choice(date_formats)), EDGE_CASE_DATES
                ),
                "net_amount": with_noise(
                    f"{amount * 0.98 - 0.1:.3f}" if store % 3 == 1 else raw_amount,
                    EDGE_CASE_AMOUNTS,
                ),
                "gross_amount": raw_amount,
                "card_token": with_noise(card_token, [None, "None"]),
            }
        elif feed == "card_split":
            row |= {
                "terminal_number": terminal,
                "domestic_amt": raw_amount,
                "intnl_amt": with_noise("0", EDGE_CASE_AMOUNTS),
                "file_day": paid_at.date(),
            }
        elif feed == "finance":
            raw_date = with_noise(paid_at.strftime("'%d/%-m/%Y"), EDGE_CASE_DATES)
            row |= {
                "supplier_id": terminal,
                "invoice_date": raw_date,
                "invoice_amt": raw_amount,
            }
        else:
            raw_date = with_noise(
                paid_at.strftime("'%d-%m-%Y %H:%M:%S'"), EDGE_CASE_DATES
            )
            row |= {
                "original_mid": terminal,
                "transaction_date": raw_date,
                "amount": raw_amount and f"'{raw_amount}'",
            }
        tables[feed] += [row] * with_noise(1, [0, 2, 3], 0.1)

    for sale_id in range(sale_count):
        store = rng.choice([0] * 6 + list(range(len(STORES))))
        day = FIRST_DAY + timedelta(
            days=with_noise(rng.randrange(13), [-1400, 80, 30000], 0.02)
        )
        time_of_day = rng.choice(
            [timedelta(hours=2), timedelta(hours=12), timedelta(hours=23, minutes=55)]
        )
        paid_at = (
            day
            + time_of_day
            + timedelta(seconds=rng.choice([0, 0, 120, 121, 300, 600, 601]))
        )
        amount, txn_ref = rng.choice([10, 10, 20, 30, -10, 0, 30000]), with_noise(
            f"r{sale_id}", ["0", "1234"], 0.2
        )
        feed, card_token = rng.choice(
            ["card_net"] * 3 + ["card_split", "finance", "wallet"]
        ), rng.choice("ab")
        add_payment(feed, store, paid_at, amount, txn_ref, card_token)
        if rng.random() < 0.3:
            second_amount = rng.choice([amount, 10])
            second_paid_at = paid_at + timedelta(
                seconds=rng.choice([0, 1, 120, 300, 301])
            )
            add_payment(
                feed,
                store,
                second_paid_at,
                second_amount,
                rng.choice([txn_ref, f"s{sale_id}"]),
                card_token,
            )
            amount, txn_ref = with_noise(
                (amount, txn_ref), [(amount + second_amount, None)], 0.6
            )
        billed_at = paid_at + timedelta(
            seconds=rng.choice([0, 0, 60, -60, 299.5, 600, 600.5, -600])
        )
        store_name = with_noise(STORES[store], EDGE_CASE_NAMES)
        tender_type = "Paytm_EDC_1" if feed == "wallet" else "Credit Card"
        tender_type = with_noise(
            tender_type, [None, "NA", "Cash", "Credit Card ", "credit card"]
        )
        if rng.random() < 0.7:
            tables["pos_tender"].append(
                {
                    "tender_id": with_noise(
                        sale_id * 9000,
                        [-(2**62) + sale_id, 2**40 + sale_id, 2**62 + sale_id],
                        0.3,
                    ),
                    "admsite_code": with_noise(store, [None, 99, 20, 21, 22, 30]),
                    "mopdesc": tender_type,
                    "baseamt": with_noise(Decimal(amount), [None, Decimal("0.01")]),
                    "billdate": with_noise(billed_at, [None], 0.02),
                    "bill_id": sale_id,
                    "txn_ref": with_noise(
                        txn_ref,
                        [None, "NA", f"x{sale_id}", f"xx{sale_id}", f"xxx{sale_id}"],
                        0.1,
                    ),
                    "received_at": billed_at
                    + timedelta(hours=rng.choice([0, 0, 1, 2, 60])),
                }
            )
            if rng.random() < 0.05:
                tables["pos_tender"].append(
                    tables["pos_tender"][-1] | {"tender_id": sale_id * 9000 + 1}
                )
            collection_amount = with_noise(str(amount), EDGE_CASE_AMOUNTS)
            tables["pos_export"].append(
                {
                    "site_name": store_name,
                    "mop": tender_type,
                    "collection_amt": collection_amount,
                    "file_day": billed_at.date(),
                }
            )
        else:
            tables["journal_export"].append(
                {
                    "source_short_name": store_name,
                    "ledger": with_noise(
                        "Credit Card Receivable",
                        [None, "Cash In Hand", " credit card receivable"],
                    ),
                    "entry_type_long": with_noise(
                        "POS Journal", ["", "Manual", "POS JOURNAL"]
                    ),
                    "balance_sum": with_noise(str(amount), EDGE_CASE_AMOUNTS),
                    "file_day": paid_at.date(),
                    "received_at": paid_at + timedelta(days=rng.choice([1, 4])),
                }
            )
    return tables


def _build_site_rows():
    store_sites = [
        (code, name, code // 2 - 1 if code > 1 else None)
        for code, name in enumerate(STORES)
    ]
    # A store's second site, a null name, an empty name, a three-node cycle with a child, and a self-reference.
    edge_case_sites = [
        (20, "ALPHA", 0),
        (21, None, 22),
        (22, "", 23),
        (23, "RING", 21),
        (30, "TAIL", 23),
        (31, "SELF", 31),
    ]
    orphan_sites = [(32, "ORPHAN", 404)]
    return [
        dict(zip(["site_code", "shrtname", "parent_code"], site))
        for site in store_sites + edge_case_sites + orphan_sites
    ]


def _generate_master_rows(rng):
    rows = [
        ("card_split", None, "ONLY IDLE"),
        ("other", "00t", "ELSEWHERE"),
        ("other", "00t", "ALPHA"),
    ]
    for feed in ("card_net", "card_split", "finance", "wallet"):
        rows += [(feed, f"0{store}t", name) for store, name in enumerate(STORES)]
        terminals = [
            "shared",
            "idle",
            "N/A",
            *(f"0{store}t" for store in range(4, len(STORES))),
        ]
        rows += [
            (feed, rng.choice(terminals), rng.choice(STORES + EDGE_CASE_NAMES))
            for _ in range(6)
        ]
        rows += [(feed, "shared", "0x2a"), (feed, "999", None)]
    rng.shuffle(rows)
    return [
        dict(zip(["row_no", "feed", "terminal", "store"], (row_no, *row)))
        for row_no, row in enumerate(rows)
    ]


def _generate_landing_file_rows(rng):
    return [
        {
            "file_path": f"{feed}/north/{file_index}.csv",
            "feed": feed,
            "sender": "north",
            "file_day": FIRST_DAY.date(),
            "received_at": FIRST_DAY + timedelta(days=rng.randrange(2)),
            "file_bytes": rng.choice([b"", b"one", b"two", b"two "]),
        }
        for feed in ("card_net", "wallet")
        for file_index in range(12)
    ]
