"""Forecasts of a series by exponential smoothing, inside Spark's own array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: How much a new value moves the forecast; the one that did best so far is used.
WEIGHTS = (0.05, 0.1, 0.2, 0.4)


def smoothed_forecasts(series: Column | str, weights: tuple[float, ...] = WEIGHTS) -> Column:
    """For each value of the array ``series``, the forecast of the one after it, from the values up to it.

    Each weight keeps a level that moves towards every new value by that share of the difference (at first by more, so that it starts as
    a plain mean). The level whose earlier forecasts were off by least in all is the forecast; of equals, that of the first weight.
    """
    values = F.transform(series, lambda v: v.cast("double"))
    zeros = F.array(*[F.lit(0.0) for _ in weights])
    shares = F.array(*[F.lit(w) for w in weights])
    start = F.struct(zeros.alias("levels"), zeros.alias("errors"), F.array().cast("array<double>").alias("forecasts"))

    def take(state: Column, value: Column) -> Column:
        seen = F.size(state["forecasts"])
        # The levels before the first value are no forecasts.
        errors = F.zip_with(state["errors"], state["levels"], lambda e, level: e + F.when(seen > 0, F.abs(value - level)).otherwise(0.0))
        levels = F.zip_with(state["levels"], shares, lambda level, w: level + F.greatest(w, 1 / (seen + 1)) * (value - level))
        best = F.get(levels, (F.array_position(errors, F.array_min(errors)) - 1).cast("int"))
        return F.struct(levels.alias("levels"), errors.alias("errors"), F.concat(state["forecasts"], F.array(best)).alias("forecasts"))

    return F.aggregate(values, start, take, lambda state: state["forecasts"])
