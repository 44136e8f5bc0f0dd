"""Medication demand forecasting."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import date_literal
from wardflow.plans import stock
from wardflow.workspace import materialize_measured

PERIOD_DAYS = 28
_BACKTEST_PERIODS = 2
# Candidate decay factors: the weight of a period relative to the following period.
_DECAY_GRID = (1.0, 0.8, 0.5, 0.2)
# Candidate deductions, in units. Absolute error is minimized at the median, which is usually below
# the mean for sparse demand.
_DEDUCTION_GRID = (0.0, 1.0, 2.0)


def forecast_demand(
    requests: DataFrame, medications: DataFrame, start: date
) -> DataFrame:
    """Return each medication's `forecast_units` and actual demand for the 28 days from `start`.

    The forecast is an exponentially weighted mean of all earlier periods, minus a deduction. The
    decay and deduction are chosen by backtesting on the last periods before `start`, with all
    candidates scored in one pass.
    """
    history, metrics = materialize_measured(
        _aggregate_by_period(requests, start), oldest=F.max("oldest")
    )
    n_periods = metrics["oldest"] or 0
    param_grid = list(product(_DECAY_GRID, _DEDUCTION_GRID))
    best_params = param_grid[0]
    if backtest_periods := range(1, min(_BACKTEST_PERIODS + 1, n_periods)):
        errors = history.agg(
            *(
                _total_absolute_error(backtest_periods, n_periods, *params)
                for params in param_grid
            )
        ).first()
        best_params = param_grid[errors.index(min(errors))]

    return (
        medications.join(history, "medication_id", "left")
        .select(
            "medication_id",
            _units_in_period(1).alias("previous_units"),
            _units_in_period(0).alias("actual_units"),
            _forecast_period(0, n_periods, *best_params).alias("forecast_units"),
        )
        .fillna(0)
    )


def _aggregate_by_period(requests: DataFrame, start: date) -> DataFrame:
    """Sum each medication's `units` for every period with demand, indexed backwards from `start`."""
    period = F.ceil(F.datediff(date_literal(start), stock.request_date()) / PERIOD_DAYS)
    units_by_period = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("period", "units")))
    )
    return (
        stock.filter_withdrawals(requests)
        .select("request_id", "medication_id", "amount", period.alias("period"))
        .filter(F.col("period") >= 0)
        .distinct()
        .groupBy("medication_id", "period")
        .agg(F.sum("amount").alias("units"))
        .groupBy("medication_id")
        .agg(F.max("period").alias("oldest"), units_by_period.alias("units"))
    )


def _units_in_period(period: int) -> Column:
    return F.expr(f"coalesce(units[{period}], 0)")


def _forecast_period(
    target: int, n_periods: int, decay: float, deduction: float
) -> Column:
    """Forecast demand for the `target` period from the observed periods before it."""
    total_weight = sum(decay**lag for lag in range(n_periods - target)) or 1
    term = f"IF(past.key > {target}, past.value * pow({decay}, past.key - {target + 1}), 0)"
    weighted_sum = F.expr(
        f"aggregate(map_entries(units), 0D, (total, past) -> total + {term})"
    )
    return F.greatest(weighted_sum / total_weight - deduction, F.lit(0.0))


def _total_absolute_error(
    targets: range, n_periods: int, decay: float, deduction: float
) -> Column:
    """Sum absolute errors as integer hundredths, so the result is independent of summation order."""
    errors = (
        F.abs(_forecast_period(n, n_periods, decay, deduction) - _units_in_period(n))
        for n in targets
    )
    return F.sum(F.floor(100 * sum(errors)).cast("decimal(20, 0)"))
