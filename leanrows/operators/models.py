"""Small linear models fitted on the full dataset."""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    covar_pop,
    exp,
    expr,
    lit,
    sqrt,
    when,
)

from leanrows.functions.columns import col
from leanrows.functions.missing import finite
from leanrows.functions.scalar import divide_or_null
from leanrows.functions.statistics import summary_stats
from leanrows.operators.ordered import with_lags
from leanrows.sources.files import read_json, write_json
from leanrows.sources.literals import literal_array
from leanrows.sources.workspace import stage

# Two predictors whose squared correlation is this close to 1 are indistinguishable in double precision.
_COLLINEARITY_TOLERANCE = 1e-13
# Magnitude of the log-odds used when the training labels are all true or all false.
_SATURATION_LOGIT = 40.0
_LOSS_TOLERANCE = 1e-6
# Typical data converges in about five steps. An outlier near the maximum float value can take 180.
_MAX_NEWTON_STEPS = 250


def fit_ar2(df: DataFrame, order_by: Sequence[str], column: str) -> DataFrame:
    """Fit a least-squares AR(2) model that predicts ``column`` from its two previous values, in one aggregation.

    Returns one row. The weights and ``rmse`` are null unless the solution is unique. ``naive_rmse`` is the
    error of a baseline that repeats the previous value.
    """
    series_df = df.select(*map(col, order_by), finite(column).alias("_target"))
    lagged_df = with_lags(
        series_df, order_by, {"_lag_1": ("_target", 1), "_lag_2": ("_target", 2)}
    )
    training_df = lagged_df.selectExpr(
        "_target AS y", "_lag_1 AS a", "_lag_2 AS b"
    ).dropna()

    moments_df = training_df.agg(
        count("*").alias("training_rows"),
        *[avg(name).alias(f"mean_{name}") for name in "yab"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("aa", "ab", "bb", "ay", "by", "yy")
        ],
        expr("min(a) < max(a) AND min(b) < max(b)").alias("both_vary"),
        expr("sqrt(avg((y - a) * (y - a)))").alias("naive_rmse"),
    )
    determinant = expr("aa * bb - ab * ab")
    divisor = when(
        F.col("both_vary") & (determinant > _COLLINEARITY_TOLERANCE * expr("aa * bb")),
        determinant,
    )
    weights_df = moments_df.withColumns(
        {
            "weight_lag_1": divide_or_null(expr("ay * bb - by * ab"), divisor),
            "weight_lag_2": divide_or_null(expr("by * aa - ay * ab"), divisor),
        }
    )
    residual_variance = expr("yy - weight_lag_1 * ay - weight_lag_2 * by")
    return weights_df.select(
        "training_rows",
        expr("mean_y - weight_lag_1 * mean_a - weight_lag_2 * mean_b").alias(
            "intercept"
        ),
        "weight_lag_1",
        "weight_lag_2",
        sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
        "naive_rmse",
    )


@dataclass(frozen=True)
class FlagModel:
    """Logistic regression for a boolean flag. Missing or infinite features are imputed with their training mean."""

    means: dict[str, float]
    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], flag_col: str) -> "FlagModel":
        """Fit without regularization on the rows where ``flag_col`` is not null. Feature means use all rows.

        Raises ``ArithmeticError`` if the fit does not converge.
        """
        label = col(flag_col)
        mean_exprs = [summary_stats(finite(name)).mean for name in features]
        positive_rate, *averages = df.agg(
            avg(label.cast("double")), *mean_exprs
        ).first()
        means = {name: average or 0.0 for name, average in zip(features, averages)}
        if positive_rate in (None, 0.0, 1.0):
            intercept = {None: 0.0, 0.0: -_SATURATION_LOGIT, 1.0: _SATURATION_LOGIT}[
                positive_rate
            ]
            return cls(means, dict.fromkeys(features, 0.0), intercept)

        imputed_features = [
            _filled(name, mean).alias(f"x{n}")
            for n, (name, mean) in enumerate(means.items(), 1)
        ]
        training_df = df.filter(label.isNotNull()).select(
            when(label, 1.0).otherwise(-1.0).alias("sign"), *imputed_features
        )
        intercept, *weights = _minimize_newton(
            _build_log_loss(stage(training_df), len(features)), len(features)
        )
        return cls(means, dict(zip(features, weights)), intercept)

    def probability(self) -> Column:
        """Return the predicted probability that a row's flag is true."""
        terms = (
            self.weights[name] * _filled(name, mean)
            for name, mean in self.means.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def fill(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add ``probability`` and ``filled_flag``, which is ``flag_col`` with nulls replaced by the predicted class."""
        scored_df = df.withColumn("probability", self.probability())
        return scored_df.withColumn(
            "filled_flag", coalesce(col(flag_col), F.col("probability") >= 0.5)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FlagModel":
        """Load a model written by :meth:`save`."""
        return cls(**read_json(spark, path))


def _filled(feature: str, mean: float) -> Column:
    return coalesce(finite(feature), lit(mean))


# Maps coefficients (intercept first) and feature centers to the loss, its gradient and its Hessian.
_LossFunction = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def _build_log_loss(training_df: DataFrame, feature_count: int) -> _LossFunction:
    """Build the mean log loss function for rows ``(sign, x1, x2, ...)``. Each evaluation runs one aggregation."""
    num_params = feature_count + 1
    upper_indices = np.triu_indices(num_params)
    centered_exprs = [
        "1D AS d0",
        *(f"x{n} - given[{num_params + n - 1}] AS d{n}" for n in range(1, num_params)),
    ]
    margin_expr = "sign * ({}) AS margin".format(
        " + ".join(f"given[{n}] * d{n}" for n in range(num_params))
    )
    agg_exprs = [
        "avg(greatest(-margin, 0D) + log1p(exp(-abs(margin))))",
        *(f"avg(-sign * miss * d{n})" for n in range(num_params)),
        *(
            f"avg(miss * (1 - miss) * d{row} * d{column})"
            for row, column in zip(*upper_indices)
        ),
    ]

    def evaluate(
        coefficients: np.ndarray, centers: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        # Pass the parameters as data rather than inlined literals so every step reuses the same compiled code.
        params = literal_array(
            training_df.sparkSession, pa.array([*coefficients, *centers])
        )
        scored_df = training_df.withColumn("given", params).selectExpr(
            "sign", *centered_exprs, margin_expr, "1 / (1 + exp(margin)) AS miss"
        )
        loss, *derivatives = scored_df.selectExpr(*agg_exprs).first()
        hessian = np.zeros((num_params, num_params))
        hessian[upper_indices] = hessian.T[upper_indices] = derivatives[num_params:]
        return loss, np.array(derivatives[:num_params]), hessian

    return evaluate


def _minimize_newton(loss_fn: _LossFunction, feature_count: int) -> list[float]:
    """Minimize the loss with Newton's method and return the intercept followed by the weights.

    Spark ML scales each feature by its global standard deviation, so one extreme outlier makes it stop
    before it has learned anything from the other values. Here centering and scaling come from the Hessian,
    so they track the rows that still affect the fit, and iteration continues until both the curvature and
    the loss have converged.
    """
    coefficients = np.zeros(feature_count + 1)
    step = np.zeros(feature_count + 1)
    centers = np.zeros(feature_count)
    best_loss = math.inf
    curvatures = np.zeros(feature_count)
    for _ in range(_MAX_NEWTON_STEPS):
        loss, gradient, hessian = loss_fn(coefficients + step, centers)
        if not loss <= best_loss + _LOSS_TOLERANCE**2:
            step /= 2
            continue
        coefficients = coefficients + step
        best_loss = loss
        scale = np.where(hessian.diagonal() > 0, np.sqrt(hessian.diagonal()), 1.0)
        step = (
            -np.linalg.lstsq(
                hessian / np.outer(scale, scale),
                gradient / scale,
                rcond=_COLLINEARITY_TOLERANCE,
            )[0]
            / scale
        )

        shift = hessian[0, 1:] / scale[0] ** 2
        previous_curvatures = curvatures
        curvatures = hessian.diagonal()[1:]
        has_converged = -gradient @ step < _LOSS_TOLERANCE and np.allclose(
            curvatures, previous_curvatures, rtol=0.2, atol=0
        )
        if has_converged or loss < _LOSS_TOLERANCE:
            return [
                float(coefficients[0] - coefficients[1:] @ centers),
                *map(float, coefficients[1:]),
            ]
        centers = centers + shift
        coefficients[0] += coefficients[1:] @ shift
        step[0] += step[1:] @ shift
    raise ArithmeticError(
        f"the flag model has not converged after {_MAX_NEWTON_STEPS} steps"
    )
