"""Build a single corrected terminal list from the manually maintained lists and payment evidence."""

from pyspark.sql import DataFrame, SparkSession

from tillproof.filesystem import stage_and_clean_up
from tillproof.functions import literal, named, one_of, total, union_all, with_columns
from tillproof.ledger.payments import payments
from tillproof.ledger.providers import ERROR_STORE, PROVIDERS
from tillproof.ledger.terminals import TERMINAL_KEYS, get_listings
from tillproof.operators.running import with_row_number
from tillproof.operators.skew import lookup
from tillproof.plans.evidence import terminal_store_evidence
from tillproof.plans.stores import store_name_suggestions
from tillproof.plans.terminals import terminal_id_repairs
from tillproof.session import run_concurrently, new_shared_dir
from tillproof.sinks.tables import write_table
from tillproof.sources.tables import read_tables

_VALID_STORE_FILTER = f"store <> {literal(ERROR_STORE)}"


def rebuild_terminal_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_votes: int = 3,
) -> DataFrame:
    """Assign one store to each terminal in the lists or payments, and report the amount each correction reassigns.

    ``basis`` is the first rule that applies: ``evidence`` (at least ``min_votes`` shared references, making up over
    half of the terminal's votes), ``listed`` (its first valid listed store) or ``repaired_id`` (the only store its
    repaired ID maps to). Misspelled store names are corrected. Resolved terminals are written to
    ``<output_dir>/corrected_list``, for use as the report's ``terminal_list``. Changed and unresolved terminals are
    written to ``<output_dir>/review``. The source lists are not modified.
    """
    output_dir = output_dir or new_shared_dir(spark, "terminal-list")
    corrections = stage_and_clean_up(
        spark, lambda: _build_store_corrections(spark, data_dir, min_votes)
    )
    resolved = corrections.filter("store IS NOT NULL").select(*TERMINAL_KEYS, "store")
    run_concurrently(
        spark,
        lambda: write_table(
            with_row_number(resolved, "row_no", *TERMINAL_KEYS).select(
                "row_no", *resolved.columns
            ),
            f"{output_dir}/corrected_list",
        ),
        lambda: write_table(
            corrections.filter("changed OR store IS NULL"), f"{output_dir}/review"
        ),
    )
    return corrections


def _build_store_corrections(
    spark: SparkSession, data_dir: str, min_votes: int
) -> DataFrame:
    tables = read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
    terminals = (
        union_all([get_listings(tables["terminal_master"]), payments(tables)])
        .filter(f"terminal IS NOT NULL AND {one_of('feed', PROVIDERS)}")
        .groupBy(*TERMINAL_KEYS, "row_no", "store")
        .agg(*named(amount="sum(amount)"))
        .groupBy(*TERMINAL_KEYS)
        .agg(
            *named(
                old_store="min_by(store, row_no)",
                listed=f"min_by(store, row_no) FILTER (WHERE {_VALID_STORE_FILTER})",
                paid=total("amount"),
            )
        )
    )
    votes, suggestions = run_concurrently(
        spark,
        lambda: terminal_store_evidence(spark, data_dir),
        lambda: store_name_suggestions(spark, data_dir),
    )
    inferred_stores = votes.filter(
        f"votes >= {min_votes} AND 2 * votes > all_votes"
    ).select(*TERMINAL_KEYS, "likely_store")
    repairs_by_terminal = (
        terminal_id_repairs(spark, data_dir)
        .filter(_VALID_STORE_FILTER)
        .groupBy(*TERMINAL_KEYS)
    )
    repaired_stores = repairs_by_terminal.agg(
        *named(repaired="if(min(store) = max(store), min(store), NULL)")
    )
    with_raw_names = with_columns(
        terminals.join(repaired_stores, TERMINAL_KEYS, "left"),
        name="coalesce(listed, repaired)",
    )
    with_suggestions = lookup(
        with_raw_names.join(inferred_stores, TERMINAL_KEYS, "left"),
        suggestions.withColumnRenamed("store", "name"),
        ["name"],
    )
    return with_columns(
        with_suggestions, store="coalesce(likely_store, suggestion, name)"
    ).selectExpr(
        *TERMINAL_KEYS,
        "store",
        "old_store",
        """CASE WHEN likely_store IS NOT NULL THEN 'evidence' WHEN listed IS NOT NULL THEN 'listed'
                WHEN repaired IS NOT NULL THEN 'repaired_id' ELSE 'unresolved' END AS basis""",
        "store IS DISTINCT FROM old_store AS changed",
        "if(changed, paid, 0) AS moved_amount",
    )
