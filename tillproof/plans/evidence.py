"""Infer which store uses each terminal by matching transaction references between payments and till tenders.

A regular reference belongs to one store, so its votes are counted with a plain join. A placeholder such as '0'
can appear at every till and terminal, and joining on it would produce a Cartesian product. Votes from these
*hot keys* are therefore counted with store bitmaps, and expanded per store only for stores that can still win.
Terminals or stores with the same hot keys on the same days are deduplicated and evaluated once per group.
"""

from pyspark.sql import DataFrame, SparkSession

from tillproof.functions import named, union_all
from tillproof.ledger.bookings import filter_with_site_store, get_card_tenders
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import PROVIDERS
from tillproof.ledger.terminals import TERMINAL_KEYS, get_home_stores
from tillproof.operators.running import with_row_number
from tillproof.operators.skew import lookup, salted_join
from tillproof.session import checkpoint, staged
from tillproof.sources.tables import read_tables

_REF_DAY_KEYS = ["txn_ref", "business_day"]
_SAME_DAY_CONDITION = "arrays_overlap(paid_on, billed_on)"

# Number of 64-bit words per bitmap. Each bit represents one store.
_NUM_WORDS = 16


def terminal_store_evidence(
    spark: SparkSession, data_dir: str, crowd_size: int = 64
) -> DataFrame:
    """Infer each terminal's store from shared references and compare it with the terminal lists.

    A reference counts as one vote for a store if it appears in both a terminal payment and one of the store's
    card tenders on the same day. ``crowd_size`` is the number of terminals at which a reference is treated as
    a hot key. It affects the execution strategy but never the result.
    """
    tables = read_tables(
        spark, data_dir, *PROVIDERS, "terminal_master", "pos_tender", "sites"
    )
    payment_refs = payments(tables, "txn_ref").filter(
        "terminal IS NOT NULL AND txn_ref IS NOT NULL"
    )
    tender_refs = filter_with_site_store(
        get_card_tenders(tables["pos_tender"]).filter("txn_ref IS NOT NULL"),
        tables["sites"],
    )
    vote_summary = (
        _count_votes(payment_refs, tender_refs, crowd_size)
        .groupBy(*TERMINAL_KEYS)
        .agg(
            *named(
                best="min(struct(-votes, store, votes)) FILTER (WHERE store IS NOT NULL)",
                all_votes="sum(cast_votes)",
            )
        )
    )
    home_stores = get_home_stores(tables["terminal_master"]).withColumnRenamed(
        "store", "home_store"
    )
    return vote_summary.join(home_stores, TERMINAL_KEYS, "left").selectExpr(
        *TERMINAL_KEYS,
        "best.store AS likely_store",
        "best.votes AS votes",
        "all_votes",
        "home_store",
        """CASE WHEN home_store IS NULL THEN 'unmapped' WHEN home_store = best.store THEN 'confirmed'
                ELSE 'conflict' END AS verdict""",
    )


def _count_votes(
    payment_refs: DataFrame, tender_refs: DataFrame, crowd_size: int
) -> DataFrame:
    """Count ``votes`` per terminal and candidate ``store``. ``cast_votes`` sums to the total over all stores."""
    payment_refs = staged(
        payment_refs.select(*_REF_DAY_KEYS, *TERMINAL_KEYS).distinct()
    )
    tender_refs = tender_refs.select(*_REF_DAY_KEYS, "store")
    hot_ref_days = (
        payment_refs.groupBy(*_REF_DAY_KEYS).count().filter(f"count >= {crowd_size}")
    )
    hot_keys = checkpoint(hot_ref_days.select("txn_ref").distinct())
    if hot_keys.isEmpty():
        return _count_regular_votes(payment_refs, tender_refs)

    tender_refs = staged(tender_refs.distinct())
    regular_votes = checkpoint(
        _count_regular_votes(
            lookup(payment_refs, hot_keys, ["txn_ref"], "left_anti"), tender_refs
        )
    )
    hot_tender_refs = staged(lookup(tender_refs, hot_keys, ["txn_ref"], "left_semi"))
    votes = union_all(
        [
            regular_votes,
            *_count_hot_key_votes(payment_refs, hot_tender_refs, regular_votes),
        ]
    )
    return votes.groupBy(*TERMINAL_KEYS, "store").agg(
        *named(votes="sum(votes)", cast_votes="sum(cast_votes)")
    )


def _count_regular_votes(payment_refs: DataFrame, tender_refs: DataFrame) -> DataFrame:
    matches = lookup(payment_refs, tender_refs, _REF_DAY_KEYS, "inner")
    votes = matches.groupBy(*TERMINAL_KEYS, "store").agg(
        *named(votes="count(DISTINCT txn_ref)")
    )
    return votes.selectExpr("*", "votes AS cast_votes")


def _count_hot_key_votes(
    payment_refs: DataFrame, tender_refs: DataFrame, regular_votes: DataFrame
) -> list[DataFrame]:
    """Return the vote totals for the hot keys in ``tender_refs``, and their votes for stores that can still win."""
    first_stores = tender_refs.groupBy(*_REF_DAY_KEYS).agg(
        *named(first_store="min(store)")
    )
    terminal_refs = checkpoint(
        lookup(payment_refs, first_stores, _REF_DAY_KEYS, "inner")
        .groupBy("txn_ref", *TERMINAL_KEYS)
        .agg(
            *named(
                paid_on="sort_array(collect_set(business_day))",
                first_store="min(first_store)",
            )
        )
    )
    terminal_stats = (
        terminal_refs.groupBy(*TERMINAL_KEYS)
        .agg(*named(crowded_refs="count(*)", first_store="min(first_store)"))
        .join(
            regular_votes.groupBy(*TERMINAL_KEYS).agg(*named(lead="max(votes)")),
            TERMINAL_KEYS,
            "left",
        )
        .selectExpr(
            "*", "crowded_refs > 1 AND coalesce(lead, 0) <= crowded_refs AS open_race"
        )
    )
    # A store with only hot-key votes can win only if open_race is true, or if its name sorts first on a single hot key.
    store_refs = tender_refs.groupBy("txn_ref", "store").agg(
        *named(billed_on="sort_array(collect_set(business_day))")
    )
    regular_candidates = lookup(
        regular_votes, terminal_stats, TERMINAL_KEYS, "inner"
    ).filter("votes + crowded_refs >= lead")
    tiebreak_candidates = terminal_stats.filter("NOT open_race").selectExpr(
        *TERMINAL_KEYS, "first_store AS store"
    )
    hot_key_candidates = _top_store_per_terminal(
        terminal_refs.join(
            terminal_stats.filter("open_race"), TERMINAL_KEYS, "left_semi"
        ),
        store_refs,
    )
    candidates = union_all(
        [
            regular_candidates.select(*TERMINAL_KEYS, "store"),
            tiebreak_candidates,
            hot_key_candidates,
        ]
    ).distinct()
    matches = lookup(
        terminal_refs.join(candidates, TERMINAL_KEYS),
        store_refs,
        ["txn_ref", "store"],
        "inner",
    ).filter(_SAME_DAY_CONDITION)
    return [
        _count_matching_stores(terminal_refs, tender_refs),
        matches.selectExpr(*TERMINAL_KEYS, "store", "1L AS votes"),
    ]


def _top_store_per_terminal(
    terminal_refs: DataFrame, store_refs: DataFrame
) -> DataFrame:
    """Return each terminal's top ``store`` by hot-key votes, evaluating one terminal and store per fingerprint."""
    terminal_fingerprints = staged(
        terminal_refs.groupBy(*TERMINAL_KEYS).agg(
            *named(habit=_reference_fingerprint("paid_on"))
        )
    )
    representative_terminals = (
        terminal_fingerprints.groupBy("habit")
        .agg(*named(one="min(struct(feed, terminal))"))
        .select("habit", "one.*")
    )
    store_fingerprints = store_refs.groupBy("store").agg(
        *named(habit=_reference_fingerprint("billed_on"))
    )
    candidates = store_refs.join(
        store_fingerprints.groupBy("habit").agg(*named(store="min(store)")),
        "store",
        "left_semi",
    )
    top_stores = (
        salted_join(
            terminal_refs.join(representative_terminals, TERMINAL_KEYS),
            candidates,
            ["txn_ref"],
        )
        .filter(_SAME_DAY_CONDITION)
        .groupBy("habit", "store")
        .count()
        .groupBy("habit")
        .agg(*named(store="min(struct(-count, store)).store"))
    )
    return lookup(terminal_fingerprints, top_stores, ["habit"], "inner").drop("habit")


def _reference_fingerprint(days_column: str) -> str:
    """Build an aggregate expression for an order-independent 128-bit hash of a group's references and their days."""
    return f"struct(bit_xor(xxhash64(1, txn_ref, {days_column})), bit_xor(xxhash64(2, txn_ref, {days_column})))"


def _count_matching_stores(
    terminal_refs: DataFrame, tender_refs: DataFrame
) -> DataFrame:
    """Count, as ``cast_votes``, the stores that used a terminal's reference on any of the same days."""
    store_indexes = with_row_number(
        tender_refs.select("store").distinct(), "no", "store"
    )
    bitmap_words = (
        f"bit_or(if(no DIV 64 % {_NUM_WORDS} = {word_index}, shiftleft(1L, int(no % 64)), 0))"
        for word_index in range(_NUM_WORDS)
    )
    bitmaps = (
        lookup(tender_refs, store_indexes, ["store"])
        .groupBy(*_REF_DAY_KEYS, *named(bitmap_no=f"no DIV {64 * _NUM_WORDS}"))
        .agg(*named(bitmap=f"array({', '.join(bitmap_words)})"))
        .groupBy("txn_ref", "bitmap_no")
        .agg(
            *named(
                by_day="map_from_entries(collect_list(struct(business_day, bitmap)))"
            )
        )
    )
    store_count_expr = f"""aggregate(paid_on, array_repeat(0L, {_NUM_WORDS}),
        (seen, day) -> zip_with(seen, coalesce(by_day[day], seen), (one, other) -> one | other),
        seen -> aggregate(seen, 0L, (stores, word) -> stores + bit_count(word)))"""
    join_keys = ["txn_ref", "paid_on"]
    grouped_bitmaps = salted_join(
        terminal_refs.select(*join_keys).distinct(), bitmaps, ["txn_ref"]
    ).groupBy(*join_keys)
    return lookup(
        terminal_refs,
        grouped_bitmaps.agg(*named(cast_votes=f"sum({store_count_expr})")),
        join_keys,
    ).select(*TERMINAL_KEYS, "cast_votes")
