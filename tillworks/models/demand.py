"""Forecasts daily demand per category with seasonal exponential smoothing.

A single category is noisy, so its level and weekday seasonality are averaged over many weeks.
Chain-wide sales are stable, so their last few weeks set the current demand level. Bulk orders
don't predict future demand, so daily spikes are winsorized.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
)

from tillworks.datasets import ORDERS
from tillworks.functions.numbers import sum_where
from tillworks.functions.text import is_filled
from tillworks.plans.retail import sales
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source

# Weekly decay factors: the weight of a week relative to the following week.
_SLOW_DECAY, _FAST_DECAY = 0.9, 0.5
# Weekly units at which category and chain-wide weekday seasonality are weighted equally.
_SEASONALITY_PRIOR_UNITS = 50


def _winsorize_spikes(history: DataFrame) -> DataFrame:
    """Cap daily units at the 90th percentile for each category and four-week period."""
    four_week_window = Window.partitionBy("category", floor((col("age") - 1) / 28))
    cap = expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY units)").over(
        four_week_window
    )
    return history.withColumn("units", least("units", cap))


def _weekday_means(decay: float, history_days: int) -> Column:
    """Aggregate daily units into seven exponentially weighted means, starting at the forecast's first weekday."""
    age, means = col("age"), []
    for weekday in range(7):
        num_weeks = max((history_days + weekday) // 7, 1)
        weighted_units = col("units") * F.pow(lit(decay), floor((age - 1) / 7))
        means.append(
            sum_where(pmod(-age, lit(7)) == weekday, weighted_units)
            * (1 - decay)
            / (1 - decay**num_weeks)
        )
    return array(*means)


def forecast_demand(
    fact: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual units per category and day from ``start_date``, fitting on earlier sales only."""
    first_day = lit(start_date.isoformat()).cast("date")
    by_day = fact.filter(is_filled("category")).groupBy("category", "order_date")
    daily_units = materialize(by_day.agg(F.sum("quantity").alias("units")))
    history = _winsorize_spikes(
        daily_units.withColumn("age", datediff(first_day, "order_date")).filter(
            col("age") > 0
        )
    )
    history_days = history.agg(F.max("age")).first()[0] or 0
    slow_ewma, fast_ewma = (
        _weekday_means(decay, history_days) for decay in (_SLOW_DECAY, _FAST_DECAY)
    )
    baseline_means, recent_means = history.agg(slow_ewma, fast_ewma).first()
    baseline_total = sum(baseline_means) or 1.0

    weekday = col("ahead") % 7
    weekly_units = aggregate("means", lit(0.0), lambda acc, x: acc + x)
    weight = weekly_units / (weekly_units + _SEASONALITY_PRIOR_UNITS)
    expected_units = (
        weight * col("means")[weekday]
        + (1 - weight) * weekly_units * lit(baseline_means)[weekday] / baseline_total
    )
    forecasts = (
        history.groupBy("category")
        .agg(slow_ewma.alias("means"))
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("order_date", date_add(first_day, "ahead"))
    )
    return forecasts.join(daily_units, ["category", "order_date"], "left").select(
        "category",
        "order_date",
        coalesce("units", lit(0)).alias("actual_units"),
        (expected_units * (sum(recent_means) / baseline_total)).alias("forecast_units"),
    )


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per category for the four weeks before the latest orders load."""
    source = open_source(spark, data_dir)
    return forecast_demand(
        sales(source), source.newest_load(ORDERS) - timedelta(weeks=4)
    )
