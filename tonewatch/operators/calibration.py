"""Probability calibration: reliability bins and Platt scaling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.metrics import log_loss
from tonewatch.operators import evaluation
from tonewatch.sources import storage

MAX_PASSES = 100

# A fit converges when the loss reduction predicted for the Newton step is below this value. That
# step is still applied, leaving an error of about the same magnitude in the coefficients.
_TOLERANCE = 1e-12

# Allowed increase in loss due to floating-point error.
_NOISE = 1e-12


def compute_reliability_bins(
    scores_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute mean score, observed toxic rate and mean squared error per equal-width score bin."""
    score_bin = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    return scores_df.groupBy(*group_cols, score_bin.alias("bin")).agg(
        F.count("*").alias("n_comments"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("toxic_share"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("squared_error"),
    )


def _fit_state(**fields: Column) -> Column:
    """Build a group's optimizer state: best coefficients, loss, next step and convergence flag."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _initialize_curves(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Initialize each fit. ``a`` and ``b`` are the slope and intercept on min-max scaled scores."""
    group_stats_df = counts_df.groupBy(*group_cols).agg(
        F.sum("toxic").alias("n_toxic"),
        F.sum("normal").alias("n_normal"),
        F.min("score").alias("lowest"),
        (F.max("score") - F.min("score")).alias("span"),
    )
    initial_fit = _fit_state(
        a=F.lit(0.0),
        b=F.log((F.col("n_toxic") + 1) / (F.col("n_normal") + 1)),
        loss=F.lit(float("inf")),
        step_a=F.lit(0.0),
        step_b=F.lit(0.0),
        done=F.lit(False),
    )
    return group_stats_df.filter(
        "n_toxic > 0 AND n_normal > 0 AND span > 0"
    ).withColumn("fit", initial_fit)


def _make_newton_step(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs one Newton iteration for every curve on ``counts_df``.

    If the loss decreases, the step is accepted and the next one is computed. Otherwise the step is
    halved (backtracking line search).
    """
    fit = F.col("fit")
    a = fit["a"] + fit["step_a"]
    b = fit["b"] + fit["step_b"]
    x, q, n_toxic, n_normal = map(F.col, ("x", "q", "n_toxic", "n_normal"))
    scaled_score = (F.col("score") - F.col("lowest")) / F.col("span")
    calibrated_score = 1 / (1 + F.exp(-(a * x + b)))
    n_rows = F.col("toxic") + F.col("normal")
    target_sum = F.col("toxic") * ((n_toxic + 1) / (n_toxic + 2)) + F.col("normal") / (
        n_normal + 2
    )
    weight = n_rows / (n_toxic + n_normal)
    target = target_sum / n_rows
    gradient = weight * (q - target)
    curvature = weight * q * (1 - q)
    sum_terms = {
        "loss": weight * log_loss(a * x + b, target),
        "g_a": gradient * x,
        "g_b": gradient,
        "h_aa": curvature * x * x,
        "h_ab": curvature * x,
        "h_bb": curvature,
    }
    aggregates = [F.sum(term).alias(name) for name, term in sum_terms.items()]

    loss, g_a, g_b, h_aa, h_ab, h_bb = map(F.col, sum_terms)
    determinant = h_aa * h_bb - h_ab * h_ab
    step_a = F.try_divide(h_ab * g_b - h_bb * g_a, determinant)
    step_b = F.try_divide(h_ab * g_a - h_aa * g_b, determinant)
    converged = -(g_a * step_a + g_b * step_b) < _TOLERANCE
    accepted_fit = _fit_state(
        a=a, b=b, loss=loss, step_a=step_a, step_b=step_b, done=converged
    )
    backtracked_fit = fit.withField("step_a", fit["step_a"] / 2).withField(
        "step_b", fit["step_b"] / 2
    )
    improved = (loss <= fit["loss"] + _NOISE) & (determinant > 0)
    next_fit = F.when(improved, accepted_fit).otherwise(backtracked_fit)

    def run_iteration(curves_df: DataFrame) -> DataFrame:
        points_df = counts_df.join(curves_df, list(group_cols)).withColumn(
            "x", scaled_score
        )
        evaluated_df = (
            points_df.withColumn("q", calibrated_score)
            .groupBy(curves_df.columns)
            .agg(*aggregates)
        )
        return evaluated_df.withColumn("fit", next_fit).drop(*sum_terms)

    return run_iteration


def fit_platt_scaling(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit ``sigmoid(slope * score + intercept)`` to smoothed labels (Platt, 1999) for each group.

    Each Newton iteration updates all groups in one aggregation over the distinct scores. Groups
    with only one class or one distinct score have no unique solution and are excluded.
    """
    with storage.ScratchSpace(scores_df.sparkSession, "calibration") as scratch:
        counts_df = evaluation.score_counts(scores_df, group_cols, scratch)
        curves_df = scratch.materialize(_initialize_curves(counts_df, group_cols))
        run_iteration = _make_newton_step(counts_df, group_cols)
        for _ in range(MAX_PASSES):
            converged_df, active_df = curves_df.filter("fit.done"), curves_df.filter(
                "NOT fit.done"
            )
            if active_df.isEmpty():
                break
            curves_df = scratch.materialize(
                run_iteration(active_df).unionByName(converged_df)
            )
        else:
            raise ArithmeticError(
                f"calibration did not converge in {MAX_PASSES} passes"
            )
        curves_df = storage.materialize(curves_df, "curves")
    slope = (F.col("fit.a") + F.col("fit.step_a")) / F.col("span")
    return curves_df.select(
        *group_cols,
        (F.col("n_toxic") + F.col("n_normal")).alias("n_comments"),
        slope.alias("slope"),
        (F.col("fit.b") + F.col("fit.step_b") - slope * F.col("lowest")).alias(
            "intercept"
        ),
        F.col("fit.loss").alias("log_loss"),
    )
