"""Fixed-width slices of a number line, which turn "near each other" into an equality that can be shuffled."""

from pyspark.sql import DataFrame


def bucket_start(position: str, width: int) -> str:
    """SQL for the start of the slice that holds an integer position, negative ones included."""
    return f"(({position}) - pmod({position}, {width}L))"


def explode_buckets(
    rows: DataFrame, first: str, last: str, width: int, name: str = "slice"
) -> DataFrame:
    """Repeat each row for every slice that its range from ``first`` to ``last`` touches."""
    starts = (
        f"sequence({bucket_start(first, width)}, {bucket_start(last, width)}, {width}L)"
    )
    return rows.selectExpr("*", f"explode({starts}) AS {name}")


def explode_range(
    rows: DataFrame, first: str, last: str, name: str, width: int = 1 << 16
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, slice by slice rather than from one array."""
    numbers = f"sequence(greatest(_numbers_from, {first}), least(_numbers_from + {width - 1}, {last}))"
    sliced = explode_buckets(rows, first, last, width, "_numbers_from")
    return sliced.selectExpr("*", f"explode({numbers}) AS {name}").drop("_numbers_from")
