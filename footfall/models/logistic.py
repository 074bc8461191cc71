"""Logistic regression that gives a usable chance even with little or one-sided training data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import collection_literal, create_literal_df

# Log-odds beyond this would come out as a chance of exactly 0 or 1.
_MAX_LOG_ODDS = 30.0


def fit(
    examples: DataFrame, features: Column, width: int, penalty: float
) -> tuple[float, list[float]]:
    """The intercept and coefficients for ``examples``, which have a boolean ``label`` and a ``weight``.

    ``features`` is an array of ``width`` numbers. One featureless example of each label is added,
    so the fit is always defined, and without any others every chance is one half.
    """
    rows = _with_prior(examples, features, F.array_repeat(F.lit(0.0), width))
    learner = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=50, tol=1e-4
    )
    model = learner.fit(rows.withColumn("features", array_to_vector(F.col("features"))))
    return model.intercept, model.coefficients.toArray().tolist()


def fit_hashed(
    examples: DataFrame, facts: Column, slots: int, penalty: float
) -> Column:
    """The log-odds as an expression, learned as by ``fit`` from an array of ``facts`` of any variety.

    Every fact is hashed to one of ``slots`` weights. These are not standardised, so the penalty holds the
    weight of a rare fact near zero.
    """
    hasher = HashingTF(inputCol="features", outputCol="counts", numFeatures=slots)
    learner = LogisticRegression(
        featuresCol="counts",
        weightCol="weight",
        regParam=penalty,
        standardization=False,
    )
    model = learner.setTol(1e-5).fit(
        hasher.transform(_with_prior(examples, facts, F.array()))
    )
    weights = collection_literal(model.coefficients.toArray().tolist(), "ARRAY<DOUBLE>")
    # The hasher and SQL's hash are the same Murmur3.
    evidence = F.transform(
        facts, lambda fact: F.get(weights, F.pmod(F.hash(fact), F.lit(slots)))
    )
    return F.aggregate(
        evidence, F.lit(model.intercept), lambda total, weight: total + weight
    )


def sigmoid(log_odds: Column) -> Column:
    """The chance, strictly between 0 and 1, as a plain expression: scoring needs no model on the executors."""
    return 1 / (
        1
        + F.exp(
            -F.greatest(F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
        )
    )


def _with_prior(
    examples: DataFrame, features: Column, featureless: Column
) -> DataFrame:
    labels = create_literal_df(
        examples.sparkSession, [{"label": 0}, {"label": 1}], "label DOUBLE"
    )
    prior = labels.select(
        featureless.alias("features"), "label", F.lit(0.5).alias("weight")
    )
    return prior.union(
        examples.select(
            features, F.col("label").cast("double"), F.col("weight").cast("double")
        )
    )
