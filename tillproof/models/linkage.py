"""Record linkage of tenders to payments without using the transaction reference.

Historical tenders with known references are used to estimate each till's clock offset, the store that actually
uses each terminal, and the hit rate of each feature pattern. Candidates are a tender's nearest neighbours in
time, found by sorting, which avoids a cross join within each store.

Rows of a regular store are shuffled once, and all searches reuse that partitioning. Rows of a hot store are split
into time slices for each search.
"""

from datetime import date
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.functions import epoch_seconds, literal, named, union_all, with_columns
from tillproof.ledger.bookings import filter_with_site_store, get_card_tenders
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.terminals import TERMINAL_KEYS, get_home_stores
from tillproof.operators.running import with_neighbours
from tillproof.operators.skew import find_hot_keys, lookup
from tillproof.session import run_concurrently, staged
from tillproof.sources.tables import read_tables

# Tenders with the same values for these keys are indistinguishable and are linked as one sale.
_SALE_KEYS = ["admsite_code", "mopdesc", "billdate", "amount"]

# Model features of a candidate. There are at most 4 * 4 * 2 * 12 * 3 * 4 feature patterns.
_FEATURE_EXPRS = {
    "route": "route",
    "feed": "payment.feed",
    "tender_type": "mopdesc",
    "closeness": """CASE WHEN payment.second IS NOT NULL
                         THEN least(int(log2(1 + abs(payment.second - second) / 25)), 9)
                         ELSE if(hour(billdate) >= 21, -2, -1) END""",
    "amounts": """CASE WHEN payment.amount = amount THEN 'equal'
                       WHEN abs(payment.amount - amount) <= 0.03 * abs(amount) + 1 THEN 'near' ELSE 'apart' END""",
    "rivals": "int(least(rivals, 3))",
}

# Each pattern uses its route's hit rate as a prior, weighted as this many examples.
_PRIOR_WEIGHT = 2

# Target number of sales and payments per task. A store that exceeds this is treated as a hot key.
_ROWS_PER_TASK = 200_000

# For hot stores, neighbours are searched in slices of 2 ** 8 seconds and propagated across slices.
_SLICE_BITS = 8

# If no equal amount occurs within this many seconds, neighbours of any amount also become candidates.
_NEAR_MATCH_SECONDS = 1800

# Blocking keys for payments without a timestamp. The first same-day and next-day payments in a block are candidates.
_BLOCKING_KEYS = ["store", "business_day", "amount"]
_UNDATED_ROUTES = ["same_day", "next_day"]
_UNDATED_AGG_EXPRS = {
    f"{route}_{name}": f"{agg_func}(if(second IS NULL AND days_late = {days_late}, offer, NULL))"
    for days_late, route in enumerate(_UNDATED_ROUTES)
    for name, agg_func in [("first", "min"), ("offers", "count")]
}


def learned_tender_linkage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    min_confidence: float = 0.1,
) -> DataFrame:
    """Predict the payment that most likely settles each card tender on or after ``first_day``.

    The references of these tenders are never used. ``confidence`` is the historical hit rate of the same feature
    pattern. A payment with a different amount or day is linked only if it scores at least ``min_confidence``.
    """
    tables = read_tables(
        spark, data_dir, *PROVIDERS, "terminal_master", "pos_tender", "sites"
    )
    tenders = with_columns(
        get_card_tenders(tables["pos_tender"]),
        wanted=f"business_day >= {literal(first_day)}",
    )
    sales = filter_with_site_store(tenders, tables["sites"]).selectExpr(
        *_SALE_KEYS, "store", "wanted", "if(wanted, NULL, txn_ref) AS known_ref"
    )
    paid = payments(tables, "txn_ref", "charged").filter("txn_ref IS NOT NULL")
    staged_sales, staged_payments = run_concurrently(
        spark, lambda: staged(sales), lambda: staged(paid)
    )
    links = _find_best_links(
        staged_sales, staged_payments, tables["terminal_master"], min_confidence
    )
    return lookup(tenders.filter("wanted"), links, _SALE_KEYS).select(
        "tender_id", "linked_ref", "confidence"
    )


def _find_best_links(
    sales: DataFrame, paid: DataFrame, master: DataFrame, min_confidence: float
) -> DataFrame:
    """Return the best link for each ``wanted`` sale. Duplicate rows in ``sales`` and ``paid`` count once."""
    pairs = staged(_match_by_reference(sales, paid))
    offsets, stores = run_concurrently(
        pairs.sparkSession,
        lambda: staged(_estimate_clock_offsets(pairs)),
        lambda: staged(_get_terminal_stores(pairs, master)),
    )
    candidates = staged(
        _generate_candidates(_with_candidate_payments(sales, paid, offsets, stores))
    )
    return (
        candidates.filter("link IS NOT NULL")
        .join(F.broadcast(_compute_hit_rates(candidates)), list(_FEATURE_EXPRS))
        .select("link.*", "confidence")
        .filter(f"plain OR confidence >= {min_confidence}")
        .groupBy(*_SALE_KEYS)
        .agg(*named(best="min(struct(-confidence, apart, linked_ref, confidence))"))
        .select(*_SALE_KEYS, "best.linked_ref", "best.confidence")
    )


def _match_by_reference(sales: DataFrame, paid: DataFrame) -> DataFrame:
    """Join sales to payments on references unique to one sale, since placeholder references carry no signal."""
    sale_expr = f"struct({', '.join(_SALE_KEYS)}, store)"
    unique_refs = (
        sales.filter("known_ref IS NOT NULL")
        .groupBy(*named(txn_ref="known_ref"))
        .agg(*named(sale=f"min({sale_expr})", last_sale=f"max({sale_expr})"))
        .filter("sale = last_sale")
        .select(
            "txn_ref",
            "sale.admsite_code",
            "sale.store",
            *named(billed=epoch_seconds("sale.billdate")),
        )
    )
    # A regular join shares its shuffle with the adjacent steps, but cannot split a hot key.
    no_hot_keys = find_hot_keys(paid, ["txn_ref"], _ROWS_PER_TASK).isEmpty()
    joined = (
        paid.join(unique_refs, "txn_ref")
        if no_hot_keys
        else lookup(paid, unique_refs, ["txn_ref"], "inner")
    )
    lag_expr = f"{epoch_seconds('paid_at')} - billed AS lag"
    return joined.distinct().selectExpr(
        *TERMINAL_KEYS, "admsite_code", "store", lag_expr
    )


def _estimate_clock_offsets(pairs: DataFrame) -> DataFrame:
    """Estimate each site's clock offset as the median lag from sale to payment."""
    return pairs.groupBy("admsite_code").agg(
        *named(offset="percentile_approx(lag, 0.5, 1000)")
    )


def _get_terminal_stores(pairs: DataFrame, master: DataFrame) -> DataFrame:
    """Map each terminal to its registered store and its most frequently observed store."""
    store_counts = pairs.groupBy(*TERMINAL_KEYS, "store").count()
    observed = store_counts.groupBy(*TERMINAL_KEYS).agg(
        *named(store="max(struct(count, store)).store")
    )
    return observed.union(get_home_stores(master).dropna()).distinct()


def _with_candidate_payments(
    sales: DataFrame, paid: DataFrame, offsets: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add each sale's same-amount neighbours, any-amount neighbours and candidates without a timestamp."""
    payment_counts = lookup(
        paid.groupBy(*TERMINAL_KEYS).count(), stores, TERMINAL_KEYS, "inner"
    ).select("store", "count")
    sizes = staged(
        sales.groupBy("store")
        .count()
        .union(payment_counts)
        .groupBy("store")
        .agg(*named(size="sum(count)"))
    )
    total_rows, max_store_rows = (
        size or 0 for size in sizes.selectExpr("sum(size)", "max(size)").first()
    )
    num_partitions = max(
        sales.sparkSession.sparkContext.defaultParallelism, total_rows // _ROWS_PER_TASK
    )

    def union_with_payments(store_sales: DataFrame, terminals: DataFrame) -> DataFrame:
        return union_all(
            [
                lookup(store_sales, offsets, ["admsite_code"]),
                lookup(paid, terminals, TERMINAL_KEYS, "inner"),
            ]
        )

    if max_store_rows <= _ROWS_PER_TASK:
        return _search_by_store_partition(
            union_with_payments(sales, stores), num_partitions
        )
    hot_stores = staged(sizes.filter(f"size > {_ROWS_PER_TASK}").select("store"))
    regular_rows, hot_rows = (
        union_with_payments(
            lookup(sales, hot_stores, ["store"], how),
            staged(lookup(stores, hot_stores, ["store"], how)),
        )
        for how in ("left_anti", "left_semi")
    )
    return union_all(
        [
            _search_by_store_partition(regular_rows, num_partitions),
            _search_in_slices(hot_rows),
        ]
    )


def _search_by_store_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Find candidates with a single shuffle. Every step is keyed by store, so all reuse the same partitioning."""
    events = _build_events(df.repartition(num_partitions, "store"))
    window_exprs = {
        name: f"{expr} OVER (PARTITION BY {', '.join(_BLOCKING_KEYS)})"
        for name, expr in _UNDATED_AGG_EXPRS.items()
    }
    timed_events = with_columns(events, **window_exprs).filter("second IS NOT NULL")
    return _find_any_amount_neighbours(
        _find_same_amount_neighbours(timed_events, None), None
    )


def _search_in_slices(df: DataFrame) -> DataFrame:
    """Find candidates by time slice, so that no task holds a whole store or all of its rows for one amount."""
    events = staged(_build_events(df))
    neighbours = staged(
        _find_same_amount_neighbours(events.filter("second IS NOT NULL"), _SLICE_BITS)
    )
    undated = (
        events.filter("second IS NULL")
        .groupBy(*_BLOCKING_KEYS)
        .agg(*named(**_UNDATED_AGG_EXPRS))
    )
    return lookup(
        _find_any_amount_neighbours(neighbours, _SLICE_BITS), undated, _BLOCKING_KEYS
    )


def _build_events(df: DataFrame) -> DataFrame:
    """Align sales to the providers' clock and emit each payment as an ``offer`` for its net and gross amounts.

    Feeds without timestamps have an early daily cutoff, so their payments are also emitted for the previous day.
    """
    second_expr = f"coalesce({epoch_seconds('billdate')} + coalesce(offset, 0), {epoch_seconds('paid_at')})"
    return (
        with_columns(df.distinct(), second=second_expr, is_sale="billdate IS NOT NULL")
        .selectExpr(
            "*", "explode(if(second IS NULL, array(0, 1), array(0))) AS days_late"
        )
        .selectExpr(
            *(
                name
                for name in [
                    *_SALE_KEYS,
                    "store",
                    "wanted",
                    "known_ref",
                    "second",
                    "days_late",
                ]
                if name != "amount"
            ),
            "if(is_sale, CAST(billdate AS DATE), date_sub(business_day, days_late)) AS business_day",
            "explode(if(is_sale OR charged = amount, array(amount), array(charged, amount))) AS amount",
            "if(is_sale, NULL, struct(second, txn_ref, feed, business_day, charged AS amount)) AS offer",
        )
    )


def _find_same_amount_neighbours(
    timed_events: DataFrame, slice_bits: int | None
) -> DataFrame:
    """Return each sale with the nearest payments of the same store and amount, on any day.

    Payments with no nearby sale of the same amount are also returned, flagged as ``lonely``.
    """
    value_exprs = {"offer": "offer", "sold": "if(offer IS NULL, second, NULL)"}
    neighbours = with_neighbours(
        timed_events, value_exprs, "second", slice_bits, ["store", "amount"], "offer"
    )
    min_gap_expr = """if(offer IS NULL, least(second - offer_before.second, offer_after.second - second),
                                         least(second - sold_before, sold_after - second))"""
    flagged = with_columns(
        neighbours, lonely=f"({min_gap_expr} <= {_NEAR_MATCH_SECONDS}) IS NOT TRUE"
    )
    return flagged.filter("offer IS NULL OR lonely").drop("sold_before", "sold_after")


def _find_any_amount_neighbours(
    neighbours: DataFrame, slice_bits: int | None
) -> DataFrame:
    """Return each sale with the nearest unmatched (``lonely``) payments in its store.

    A mistyped amount leaves both the sale and its payment without a close neighbour of equal amount.
    """
    sale_only_exprs = {
        name: f"if(offer IS NULL, {name}, NULL)"
        for name in ("offer_before", "offer_after")
    }
    events = with_columns(neighbours, **sale_only_exprs)
    return with_neighbours(
        events, {"lonely": "offer"}, "second", slice_bits, ["store"], "offer"
    ).filter("offer IS NULL")


def _generate_candidates(sales: DataFrame) -> DataFrame:
    """Generate up to six candidates per sale, each with its ``route`` and the other ``_FEATURE_EXPRS`` columns.

    ``hit`` labels the candidates of sales with a known reference. ``link`` is populated only for ``wanted`` sales.
    """
    route_exprs = [
        *_neighbour_exprs("amount_and_time", "offer"),
        *_neighbour_exprs("time_only", "lonely"),
    ]
    route_exprs += [
        f"'{route}', {route}_first, {route}_offers - 1" for route in _UNDATED_ROUTES
    ]
    candidates = sales.filter("wanted OR known_ref IS NOT NULL").selectExpr(
        "*",
        f"stack({len(route_exprs)}, {', '.join(route_exprs)}) AS (route, payment, rivals)",
    )
    link_expr = f"""struct({", ".join(_SALE_KEYS)}, payment.txn_ref AS linked_ref, abs(payment.second - second) AS apart,
        route <> 'time_only' AND payment.business_day = CAST(billdate AS DATE) AS plain)"""
    return candidates.filter(
        "payment IS NOT NULL AND (lonely OR route <> 'time_only')"
    ).select(
        *named(
            link=f"if(wanted, {link_expr}, NULL)",
            hit="payment.txn_ref = known_ref",
            **_FEATURE_EXPRS,
        )
    )


def _neighbour_exprs(route: str, name: str) -> list[str]:
    """Build a ``stack`` row for each neighbour. ``rivals`` is 1 if the opposite neighbour is closer."""
    return [
        f"'{route}', {neighbour}, if(abs({opposite}.second - second) < abs({neighbour}.second - second), 1L, 0L)"
        for neighbour, opposite in permutations([f"{name}_before", f"{name}_after"])
    ]


def _compute_hit_rates(candidates: DataFrame) -> DataFrame:
    """Compute the smoothed hit rate of each feature pattern over sales with a known reference."""
    pattern_counts = candidates.groupBy(*_FEATURE_EXPRS).agg(
        *named(hits="count_if(hit)", tries="count(hit)")
    )
    prior_expr = "(sum(hits) OVER (PARTITION BY route) + 1) / (sum(tries) OVER (PARTITION BY route) + 2)"
    smoothed_rate_expr = (
        f"(hits + {_PRIOR_WEIGHT} * {prior_expr}) / (tries + {_PRIOR_WEIGHT})"
    )
    return pattern_counts.select(*_FEATURE_EXPRS, *named(confidence=smoothed_rate_expr))
