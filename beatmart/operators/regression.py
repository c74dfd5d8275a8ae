"""Logistic and Poisson regression on aggregated counts, fitted with Spark ML.

Each row represents ``events`` out of ``size`` trials, or at an exposure of ``size``. Fitting scans
the data once per iteration, so the input should be aggregated and materialized.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    covar_pop,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    posexplode,
    when,
    zeroifnull,
)

from beatmart.functions.rates import total
from beatmart.operators.columns import literal_frame

# Maximum number of coefficients that Spark can fit by Newton's method.
MAX_NEWTON_TERMS = 4096
# Maximum number of coefficients in any model, since the driver holds them all in memory.
MAX_TERMS = 1_000_000
_INTERCEPT = "intercept"
_PRIOR_SCALE = 1e-4
MAX_ITERATIONS = 100
# Coefficients with no finite optimum grow on every iteration and overflow soon after this many.
_PROBE_ITERATIONS = 25
_LOSS_TOLERANCE = 1e-10
# Convergence threshold for the gradient, per trial or event.
_GRADIENT_TOLERANCE = 1e-6


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging."""


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: a row's log odds are ``intercept`` plus the ``effects`` of its ``terms``."""

    intercept: float
    effects: Mapping[str, float]

    def effect_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame of ``term`` and ``effect``."""
        return literal_frame(
            spark, list(self.effects.items()), "term string, effect double"
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the predicted event ``probability`` to distinct rows, ignoring unknown terms."""
        log_odds = self.intercept + total("effect")
        return (
            df.withColumn("term", explode_outer("terms"))
            .join(self.effect_table(df.sparkSession), "term", "left")
            .groupBy(df.columns)
            .agg((1 / (1 + exp(-log_odds))).alias("probability"))
        )


def _fit_encoder(df: DataFrame, max_terms: int) -> CountVectorizerModel:
    return CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=max_terms
    ).fit(df)


def fit_logistic(
    df: DataFrame,
    ridge: float = 1.0,
    newton_terms: int = MAX_NEWTON_TERMS,
    steps: int = MAX_ITERATIONS,
) -> LogisticModel:
    """Fit a logistic model with one coefficient per distinct string in ``terms``.

    Minimises the summed log loss plus ``ridge`` times half the sum of squared coefficients.
    Newton's method converges to about eight digits in a few passes. Models with more than
    ``newton_terms`` terms fall back to L-BFGS, with up to ten times ``steps`` iterations. With
    either solver, ``ConvergenceError`` is raised if the final gradient exceeds the tolerance.
    """
    with_intercept = df.withColumn("terms", array_append("terms", _INTERCEPT))
    encoder = _fit_encoder(with_intercept, newton_terms + 1)
    if encoder.vocabulary == [_INTERCEPT]:
        # Spark does not fit a coefficient for a constant feature.
        events, trials = df.agg(F.sum("events"), F.sum("size")).first()
        return LogisticModel(math.log(events / (trials - events)), {})
    if len(encoder.vocabulary) > newton_terms:
        model = _fit_by_lbfgs(df, ridge, 10 * steps)
    else:
        model = _fit_by_newton(with_intercept, encoder, ridge, steps)
    if _max_abs_gradient(model, df, ridge) > _GRADIENT_TOLERANCE:
        raise ConvergenceError(f"The logistic model did not converge in {steps} steps")
    return model


def _max_abs_gradient(model: LogisticModel, df: DataFrame, ridge: float) -> float:
    """Return the largest absolute partial derivative of the penalised loss, per trial."""
    grouped = df.groupBy("terms").agg(
        *(F.sum(name).alias(name) for name in ("events", "size"))
    )
    residual_sum = F.sum(col("probability") * col("size") - col("events"))
    term_residuals = (
        model.with_probability(grouped)
        .withColumn("term", explode(array_append("terms", _INTERCEPT)))
        .groupBy("term")
        .agg(residual_sum.alias("excess"), F.sum("size").alias("trials"))
        .join(model.effect_table(df.sparkSession), "term", "left")
    )
    gradient = col("excess") + ridge * zeroifnull("effect")
    return term_residuals.agg(F.max(F.abs(gradient)) / F.max("trials")).first()[0]


def _fit_by_newton(
    df: DataFrame, encoder: CountVectorizerModel, ridge: float, steps: int
) -> LogisticModel:
    """Fit by Newton's method, adding the ridge penalty as one heavily weighted row per term.

    This data augmentation is needed because Spark's Newton solver has no fixed penalty.
    See Sullivan and Greenland, "Bayesian regression in SAS software" (2013).
    """
    terms = encoder.vocabulary
    half_weight = round(2 * ridge / _PRIOR_SCALE**2)
    priors = literal_frame(
        df.sparkSession,
        [
            ([term], 2 * half_weight, half_weight)
            for term in terms
            if term != _INTERCEPT
        ],
        "terms array<string>, size long, events long",
    ).coalesce(1)
    prior_scaler = ElementwiseProduct(
        scalingVec=[_PRIOR_SCALE] * len(terms), inputCol="features", outputCol="shrunk"
    )
    label = (col("events") / col("size")).alias("label")
    training = encoder.transform(df).select("features", "size", label)
    training = training.union(
        prior_scaler.transform(encoder.transform(priors)).select(
            "shrunk", "size", label
        )
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="size", fitIntercept=False, maxIter=steps
    ).fit(training)
    effects = dict(zip(terms, model.coefficients.toArray().tolist()))
    return LogisticModel(effects.pop(_INTERCEPT), effects)


def _fit_by_lbfgs(df: DataFrame, ridge: float, steps: int) -> LogisticModel:
    events, size = col("events"), col("size")
    encoder = _fit_encoder(df, MAX_TERMS + 1)
    trials = df.agg(F.sum(size)).first()[0]
    if len(encoder.vocabulary) > MAX_TERMS:
        raise ValueError(f"A model cannot have more than {MAX_TERMS} terms")
    weighted_labels = posexplode(array(size - events, events)).alias("label", "weight")
    model = LogisticRegression(
        weightCol="weight",
        regParam=ridge / trials,
        standardization=False,
        maxIter=steps,
        tol=0.0,
    ).fit(encoder.transform(df).select("features", weighted_labels))
    effects = model.coefficients.toArray().tolist()
    return LogisticModel(model.intercept, dict(zip(encoder.vocabulary, effects)))


def _covariances(features: Sequence[str], condition: Column) -> Column:
    masked = [when(condition, col(name)) for name in features]
    return array(*(array(*(covar_pop(x, y) for y in masked)) for x in masked))


def poisson_expectation(
    df: DataFrame, features: Sequence[str], steps: int = MAX_ITERATIONS
) -> Column:
    """Fit a Poisson model by maximum likelihood and return an expression for expected ``events``.

    The result is null if the likelihood has no maximum, for example when there are no events. In
    that case the coefficients keep growing after the gradient has vanished. ``ConvergenceError`` is
    raised if the iteration limit is reached before the gradient vanishes.
    """
    null_result = lit(None).cast("double")
    size = col("size")
    overall_rate, overall_cov, event_cov = df.agg(
        F.sum("events") / F.sum(size),
        _covariances(features, lit(True)),
        _covariances(features, col("events") > 0),
    ).first()
    if not overall_rate:
        return null_result

    # Fit on principal components to eliminate constant and collinear features.
    variances, components = np.linalg.eigh(overall_cov)
    informative = variances > _LOSS_TOLERANCE * variances.max()
    if not informative.any():
        return size * overall_rate
    components = components[:, informative] / np.sqrt(variances[informative])
    scores = [
        sum(col(f) * weight for f, weight in zip(features, weights))
        for weights in components.T.tolist()
    ]

    # A maximum is guaranteed to exist if the rows with events vary along every component.
    mle_guaranteed = (
        np.linalg.eigvalsh(components.T @ event_cov @ components).min()
        > _LOSS_TOLERANCE
    )
    steps = steps if mle_guaranteed else min(steps, _PROBE_ITERATIONS)
    inputs = {"features": array_to_vector(array(*scores)), "exposure": log(size)}
    model = GeneralizedLinearRegression(
        family="poisson", labelCol="events", offsetCol="exposure", maxIter=steps
    ).fit(df.withColumns(inputs))
    coefs = model.coefficients.toArray().tolist()
    expected = size * exp(
        model.intercept + sum(x * coef for x, coef in zip(scores, coefs))
    )
    if model.summary.numIterations < steps:
        return expected
    residual = expected - col("events")
    gradient = df.agg(
        *(F.sum(residual * x) / F.sum("events") for x in (1, *scores))
    ).first()
    if not all(abs(derivative) <= _GRADIENT_TOLERANCE for derivative in gradient):
        raise ConvergenceError(f"The Poisson model did not converge in {steps} steps")
    return expected if mle_guaranteed else null_result
