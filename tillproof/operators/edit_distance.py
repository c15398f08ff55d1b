"""Exact similarity join of strings within an edit distance of two, without a cross join.

Two such strings become equal after deleting at most two characters from each, so they can be matched with an
equi-join on their deletion variants. Trying every deletion would produce a number of variants quadratic in the
string length. However, the first edit can always be placed at the end of the common prefix, and the last at the
start of the common suffix. A string therefore needs deletions only at its *branch positions*, where its prefix
or suffix diverges from that of another string. A string has few branch positions, regardless of its length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillproof.functions import computed_once, named, with_columns
from tillproof.operators.skew import lookup, repartition_across_cores
from tillproof.session import staged

MAX_EDITS = 2


def fuzzy_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``keys, left_text, right_text, edits`` for pairs with equal keys and ``text`` within two edits."""
    combined = left.selectExpr(*keys, "text", "true AS on_left").union(
        right.selectExpr(*keys, "text", "false")
    )
    texts = (
        combined.dropna()
        .groupBy(*keys, "text")
        .agg(*named(on_left="any(on_left)", on_right="any(NOT on_left)"))
    )
    key_hash_expr = f"xxhash64({', '.join(keys) or 0})"
    with_ids = with_columns(
        texts, scope=key_hash_expr, text_id=f"xxhash64({key_hash_expr}, text)"
    )
    variants = staged(
        _deletion_variants(repartition_across_cores(with_ids, "text_id")).select(
            *texts.columns, "form"
        )
    )
    joined = (
        variants.filter("on_left")
        .selectExpr(*keys, "form", "text AS left_text")
        .join(
            variants.filter("on_right").selectExpr(*keys, "form", "text AS right_text"),
            ["form", *keys],
        )
    )
    candidates = joined.drop("form").distinct()
    with_distance = computed_once(
        candidates, "edits", f"levenshtein(left_text, right_text, {MAX_EDITS})"
    )
    return with_distance.filter("edits >= 0")


def _branch_positions(texts: DataFrame) -> DataFrame:
    """Return the 1-based branch positions of each string. A hash collision can only add positions."""
    prefixes = (
        texts.filter("text <> ''")
        .selectExpr(
            "text_id",
            "scope",
            "stack(2, true, text, false, reverse(text)) AS (from_front, reading)",
        )
        .selectExpr("*", "explode(sequence(0, length(reading))) AS done")
        .selectExpr(
            "text_id",
            "from_front",
            "if(from_front, done + 1, length(reading) - done) AS position",
            "xxhash64(scope, from_front, left(reading, done)) AS stem",
            "xxhash64(substring(reading, done + 1, 1)) AS next_character",
        )
    )
    trie_nodes = prefixes.groupBy("stem").agg(
        *named(forked="min(next_character) <> max(next_character)")
    )
    # Spark estimates the exploded prefixes at the size of the input, so hint a sort-merge join to prevent a broadcast.
    branches = lookup(
        prefixes, trie_nodes.filter("forked").hint("merge"), ["stem"], "left_semi"
    )
    return branches.groupBy("text_id").agg(
        *named(
            first_cuts="collect_set(position) FILTER (WHERE from_front)",
            last_cuts="collect_set(position) FILTER (WHERE NOT from_front)",
        )
    )


def _deletion_variants(texts: DataFrame) -> DataFrame:
    def delete_char(text: str, position: str) -> str:
        return (
            f"concat(left({text}, {position} - 1), substring({text}, {position} + 1))"
        )

    # Position 0 deletes nothing. Deleting adjacent characters covers a string that is missing two in a row.
    variants_expr = f"""flatten(transform(array_append(coalesce(first_cuts, array()), 0), first_cut ->
        transform(
            filter(concat(coalesce(last_cuts, array()), array(0, first_cut + 1)),
                   last_cut -> last_cut = 0 OR last_cut > first_cut),
            last_cut -> xxhash64({delete_char(delete_char("text", "last_cut"), "first_cut")}))))"""
    with_branches = texts.join(
        _branch_positions(texts).hint("merge"), "text_id", "left"
    )
    return with_branches.selectExpr(
        "*", f"explode(array_distinct({variants_expr})) AS form"
    )
