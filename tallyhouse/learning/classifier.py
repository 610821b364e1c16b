"""Logistic regression with a held-out evaluation, shared by the risk models."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import named_columns
from tallyhouse.learning.evaluation import Prediction, evaluate_classifier
from tallyhouse.runtime import materialize

_NUM_HASHED_FEATURES = 1 << 14
# Precision of the zero-mean coefficient prior (L2), which shrinks rare categories toward the mean.
_PRIOR_PRECISION = 4.0


def fit_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Mapping[str, str],
    outcome: str,
    probability: str,
    keep: Sequence[str],
    max_iterations: int = 500,
) -> Prediction:
    """Fit the 0/1 ``outcome`` on ``train_df``; return ``keep`` and a probability per test row.

    ``features`` are SQL expressions: strings for categorical features, numeric otherwise. Null or
    unseen values do not contribute to the score. Training rows with identical features are first
    aggregated into weighted rows, so with low-cardinality features the training table stays bounded.
    The ``quality`` metrics report whether the fit ``converged`` before ``max_iterations``.
    """
    inputs = {f"feature_{name}": sql for name, sql in features.items()}
    weighted_df = materialize(
        train_df.groupBy(*named_columns(**inputs), outcome).count()
    )
    row_count, positives = weighted_df.selectExpr(
        "sum(count)", f"sum(count * {outcome})"
    ).first()

    iterations = 0
    if not positives or positives == row_count:
        base_rate = ((positives or 0) + 1) / ((row_count or 0) + 2)
        scored_df = test_df.select(
            *keep, *named_columns(**{probability: f"{base_rate}D"})
        )
    else:
        hasher = FeatureHasher(
            inputCols=list(inputs),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            labelCol=outcome,
            weightCol="count",
            regParam=_PRIOR_PRECISION / row_count,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-5,
        )
        model = regression.fit(hasher.transform(weighted_df))
        iterations = model.summary.totalIterations
        scored_df = model.transform(
            hasher.transform(test_df.select(*keep, *named_columns(**inputs)))
        )
        scored_df = scored_df.select(
            *keep, vector_to_array("probability")[1].alias(probability)
        )

    scored_df = materialize(scored_df)
    fit_metrics = {"iterations": iterations, "converged": iterations < max_iterations}
    return Prediction(
        scored_df, evaluate_classifier(scored_df, outcome, probability) | fit_metrics
    )
