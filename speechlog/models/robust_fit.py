"""Huber regression of processing time on text length for each provider and language.

The loss is quadratic for residuals up to one second and linear beyond, so stalled requests have no
more influence than mildly slow ones. MLlib would fit one group per job; here all groups are fitted
together, with one scan per iteration, and their coefficients stay in a table.

Each iteration evaluates several candidate updates and keeps the best. Candidates differ in the
weight of outliers in the Hessian: full weight gives iteratively reweighted least squares (IRLS),
which always reduces the loss, and near-zero weight gives Newton's method, which converges in a few
iterations near the optimum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    inline,
    least,
    lit,
    signum,
    struct,
    transform,
    try_divide,
    when,
)

from speechlog.operators.latency import select_timed_requests
from speechlog.plans.broadcasting import lookup_join
from speechlog.sources.workspace import IntermediateTables, materialize

_KEYS = ["provider", "language"]
_OUTLIER_CURVATURES = (1.0, 0.3, 0.1, 0.02, 0.003, 0.0001)
_TOLERANCE = 1e-6
_MAX_STEPS = 100


def fit_robust_latency(events: DataFrame, min_requests: int = 30) -> DataFrame:
    """Estimate fixed overhead and seconds per character for each group with at least ``min_requests``."""
    requests = select_timed_requests(events.filter(col("length") > 0))
    with IntermediateTables() as tables:
        return materialize(_fit_groups(requests, min_requests, tables))


def _fit_groups(
    requests: DataFrame, min_requests: int, tables: IntermediateTables
) -> DataFrame:
    points = tables.write(
        requests.groupBy(
            *_KEYS,
            col("length").cast("double").alias("x"),
            col("processing_time").alias("y"),
        ).agg(F.count("*").alias("copies"))
    )
    groups = (
        points.groupBy(*_KEYS)
        .agg(
            F.sum("copies").alias("requests"),
            (F.min("x") < F.max("x")).alias("varied"),
            _initial_state(),
        )
        .filter((col("requests") >= min_requests) & col("varied"))
    )
    fits = tables.write(
        groups.select(*_KEYS, "requests", "best", lit(True).alias("improving"))
    )
    for _ in range(_MAX_STEPS):
        unconverged_fits = fits.filter("improving")
        if unconverged_fits.isEmpty():
            break
        updated_fits = fits.filter(~col("improving")).unionByName(
            _run_iteration(points, unconverged_fits)
        )
        previous_fits = fits
        fits = tables.write(updated_fits)
        tables.release(previous_fits)
    else:
        raise ArithmeticError(f"the fit did not settle within {_MAX_STEPS} steps")
    return fits.select(
        *_KEYS,
        "requests",
        col("best.intercept").alias("overhead_seconds"),
        col("best.slope").alias("seconds_per_char"),
        (col("best.loss") / col("requests")).alias("mean_loss"),
    )


def _initial_state() -> Column:
    """Build an initial state from which every candidate update is the ordinary least squares fit."""
    zero = lit(0.0)
    weight = col("copies").cast("double")
    return struct(
        lit(float("inf")).alias("loss"),
        zero.alias("intercept"),
        zero.alias("slope"),
        _moments(weight * col("y"), 2).alias("pull"),
        _moments(weight, 3).alias("inliers"),
        _moments(zero, 3).alias("outliers"),
    ).alias("best")


def _run_iteration(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Evaluate all candidates for the unconverged groups in one scan and keep each group's best."""
    candidates = fits.select(
        *_KEYS,
        "requests",
        col("best.loss").alias("former_loss"),
        array_distinct(transform(lit(list(_OUTLIER_CURVATURES)), _candidate_fit)).alias(
            "lines"
        ),
    )
    weight = col("copies")
    residual = col("residual")
    clipped_error = least(F.abs(residual), lit(1.0))
    is_inlier = F.abs(residual) <= 1
    aggregations = {
        "loss": F.sum(weight * clipped_error * (F.abs(residual) - clipped_error / 2)),
        "pull": _moments(weight * clipped_error * signum(residual), 2),
        "inliers": _moments(when(is_inlier, weight).otherwise(0.0), 3),
        "outliers": _moments(
            when(is_inlier, 0.0).otherwise(weight / F.abs(residual)), 3
        ),
    }
    state = struct("loss", "intercept", "slope", "pull", "inliers", "outliers")
    return (
        lookup_join(points, candidates, _KEYS, spread_by="y")
        .select("*", inline("lines"))
        .withColumn("residual", col("y") - col("intercept") - col("slope") * col("x"))
        .groupBy(*_KEYS, "requests", "former_loss", "intercept", "slope")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .groupBy(*_KEYS, "requests", "former_loss")
        .agg(F.min(state).alias("best"))
        .withColumn(
            "improving", col("best.loss") < col("former_loss") * (1 - _TOLERANCE)
        )
        .drop("former_loss")
    )


def _moments(weight: Column, count: int) -> Column:
    """Return the weighted sums of the first ``count`` powers of x, starting at x**0."""
    powers = (lit(1.0), col("x"), col("x") * col("x"))
    return array(*[F.sum(weight * power) for power in powers[:count]])


def _candidate_fit(outlier_curvature: Column) -> Column:
    """Update the coefficients by solving the 2x2 system of Hessian and negative gradient (``pull``)."""
    best = col("best")
    sum_w, sum_wx, sum_wxx = (
        best["inliers"][power] + outlier_curvature * best["outliers"][power]
        for power in range(3)
    )
    neg_grad_intercept = best["pull"][0]
    neg_grad_slope = best["pull"][1]

    def compute_step(numerator: Column) -> Column:
        return coalesce(
            try_divide(numerator, sum_w * sum_wxx - sum_wx * sum_wx), lit(0.0)
        )

    return struct(
        (
            best["intercept"]
            + compute_step(neg_grad_intercept * sum_wxx - neg_grad_slope * sum_wx)
        ).alias("intercept"),
        (
            best["slope"]
            + compute_step(neg_grad_slope * sum_w - neg_grad_intercept * sum_wx)
        ).alias("slope"),
    )
