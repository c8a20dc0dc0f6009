"""Seven-day forecast of each account's daily operation count, for capacity planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.functions.measures import all_not_null
from runlake.functions.times import truncate_to_date

HALF_LIFE_WEEKS = 3.0
_DAYS_PER_WEEK = 7
# Fraction of a weekday's weighted distribution, in each tail, that falls outside its typical range.
_TAIL_PROBABILITY = 0.1


def forecast_daily_operations(
    operations: DataFrame,
    last_known_day: date,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` counts for the seven days after ``last_known_day``.

    Every day since an account's first operation is included, with weights that halve every ``half_life_weeks``.
    The forecast is the weighted median of days of the same type (working day or weekend), so it is robust to a
    single backfill. It is then clamped to the typical range for the same day of the week, to account for weekly jobs.
    """
    lag_days = F.datediff(F.lit(last_known_day), truncate_to_date("started_at")).alias(
        "back"
    )
    account_history = (
        operations.filter(all_not_null("account_id", "started_at"))
        .groupBy("account_id", lag_days)
        .count()
        .groupBy("account_id")
        .agg(
            F.max("back").alias("span"),
            F.sort_array(F.collect_list(F.struct("count", "back"))).alias("counts"),
        )
        .filter(F.col("span") >= 0)
    )
    forecast_days = account_history.select(
        "*",
        F.inline(
            F.array(
                *(
                    _forecast_day(last_known_day, step)
                    for step in range(1, _DAYS_PER_WEEK + 1)
                )
            )
        ),
    )
    decay = 0.5 ** (1 / half_life_weeks)
    lower_bound, upper_bound = (
        _weighted_quantile("same_weekday", q, decay)
        for q in (_TAIL_PROBABILITY, 1 - _TAIL_PROBABILITY)
    )
    baseline = F.coalesce(
        _weighted_quantile("same_kind", 0.5, decay), _count_at_lag(F.lit(0))
    )
    forecast = (
        F.least(F.greatest(baseline, lower_bound), upper_bound)
        .cast("double")
        .alias("forecast")
    )
    return forecast_days.select(
        "account_id", "day", _count_at_lag(-F.col("step")).alias("actual"), forecast
    )


def _forecast_day(last_known_day: date, step: int) -> Column:
    """Build a struct of the forecast day and the lags of comparable days within the last known week."""
    day = last_known_day + timedelta(days=step)
    is_weekend = [
        (last_known_day - timedelta(days=lag)).weekday() >= 5
        for lag in range(_DAYS_PER_WEEK)
    ]
    same_weekday_lag = -step % _DAYS_PER_WEEK
    same_day_type_lags = [
        lag
        for lag in range(_DAYS_PER_WEEK)
        if is_weekend[lag] == is_weekend[same_weekday_lag]
    ]
    fields = {
        "day": day,
        "step": step,
        "same_kind": same_day_type_lags,
        "same_weekday": [same_weekday_lag],
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _count_at_lag(lag: Column) -> Column:
    return F.zeroifnull(
        F.get(F.filter("counts", lambda day: day["back"] == lag), 0)["count"]
    )


def _weighted_quantile(lags_column: str, quantile: float, decay: float) -> Column:
    """Return the weighted ``quantile`` of daily counts on the weekdays in ``lags_column``, or null if no days match.

    Days without operations are not materialized, since an outlier timestamp could create a huge number of them. The
    total weight is computed as a geometric series, and active days' weights are subtracted in descending count order.
    """

    def add_weekday_weight(acc: Column, lag: Column) -> Column:
        weeks = F.floor((F.col("span") - lag) / _DAYS_PER_WEEK) + 1
        return acc + (1 - F.pow(decay, weeks)) / (1 - decay)

    def subtract_day_weight(acc: Column, day: Column) -> Column:
        remaining = acc["left"] - F.pow(decay, F.floor(day["back"] / _DAYS_PER_WEEK))
        return F.when(
            acc["left"] >= 0,
            F.struct(remaining.alias("left"), day["count"].alias("count")),
        ).otherwise(acc)

    total_weight = F.aggregate(lags_column, F.lit(0.0), add_weekday_weight)
    active_days = F.filter(
        "counts",
        lambda day: (day["back"] >= 0)
        & F.array_contains(lags_column, day["back"] % _DAYS_PER_WEEK),
    )
    initial = F.struct(
        (total_weight * (1 - quantile)).alias("left"),
        F.lit(0).cast("long").alias("count"),
    )
    quantile_value = F.aggregate(
        F.reverse(active_days),
        initial,
        subtract_day_weight,
        lambda acc: F.when(acc["left"] < 0, acc["count"]),
    )
    return F.when(total_weight > 0, F.zeroifnull(quantile_value))
