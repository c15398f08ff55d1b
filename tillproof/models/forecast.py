"""Forecast daily provider receipts per store."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillproof.defaults import PERIOD_START
from tillproof.functions import literal, money, named
from tillproof.ledger.providers import PROVIDERS
from tillproof.plans.monitoring import aggregate_store_receipts
from tillproof.session import checkpoint
from tillproof.sources.tables import read_tables


def receipts_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = PERIOD_START,
    learn_until: date = date(2023, 12, 31),
    days_ahead: int = 7,
) -> DataFrame:
    """Return each store's forecast and actual daily provider receipts for the days after ``learn_until``.

    The forecast is the store's baseline level times a chain-wide weekday factor. A single store's data is too
    noisy to estimate its own weekly seasonality.
    """
    receipts_df = checkpoint(
        aggregate_store_receipts(
            read_tables(spark, data_dir, *PROVIDERS, "terminal_master")
        )
    )
    return (
        forecast(receipts_df, learn_from, learn_until, days_ahead)
        .join(receipts_df, ["store", "business_day"], "left")
        .select(
            "store",
            "business_day",
            "forecast",
            *named(actual=money("coalesce(received, 0)")),
        )
    )


def forecast(
    receipts_df: DataFrame, learn_from: date, learn_until: date, days_ahead: int
) -> DataFrame:
    """Return one ``forecast`` per day of the horizon for each store with receipts in the training period."""
    history_df = receipts_df.filter(
        f"business_day BETWEEN {literal(learn_from)} AND {literal(learn_until)}"
    )
    training_dates = [
        learn_from + timedelta(days=offset)
        for offset in range((learn_until - learn_from).days + 1)
    ]
    factors = _compute_weekday_factors(history_df, training_dates)
    factor_expr = (
        f"array({', '.join(f'{value!r}D' for value in factors)})[weekday(business_day)]"
    )

    # The level is the interquartile mean of a store's deseasonalized daily receipts, so it is robust to outliers.
    num_open_days = sum(factors[day.weekday()] > 0 for day in training_dates)
    trim_count = num_open_days // 4
    keep_count = max(num_open_days - 2 * (num_open_days // 4), 1)
    sorted_receipts_expr = f"""sort_array(concat(collect_list(received / {factor_expr}),
                                    array_repeat(0D, CAST({num_open_days} - count(*) AS INT))))"""
    level_expr = f"aggregate(slice({sorted_receipts_expr}, {trim_count + 1}, {keep_count}), 0D, (so_far, day) -> so_far + day) / {keep_count}"
    forecast_dates_expr = (
        f"sequence({literal(learn_until)} + 1, {literal(learn_until)} + {days_ahead})"
    )
    return (
        history_df.groupBy("store")
        .agg(*named(level=level_expr))
        .selectExpr("*", f"explode({forecast_dates_expr}) AS business_day")
        .selectExpr(
            "store", "business_day", f"round(level * {factor_expr}, 2) AS forecast"
        )
    )


def _compute_weekday_factors(
    history_df: DataFrame, training_dates: list[date]
) -> list[float]:
    """Compute the seasonal factor for each weekday, Monday first. Stores are weighted equally regardless of size."""
    shares_df = history_df.selectExpr(
        "weekday(business_day) AS weekday",
        "CAST(payments / sum(payments) OVER (PARTITION BY store) AS DECIMAL(18,17)) AS share",
    )
    weights = shares_df.selectExpr(
        *(f"sum(if(weekday = {weekday}, share, 0))" for weekday in range(7))
    ).first()
    weekday_counts = [
        sum(day.weekday() == weekday for day in training_dates) for weekday in range(7)
    ]
    daily_mean = float(sum(weight or 0 for weight in weights)) / max(
        len(training_dates), 1
    )
    return [
        float(weight) / count / daily_mean if count and daily_mean else 1.0
        for weight, count in zip(weights, weekday_counts)
    ]
