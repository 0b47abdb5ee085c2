"""A linear baseline on the forest's features, used to check that the forest justifies its cost."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.model.settings import ModelSettings
from tonewatch.operators import evaluation, features, model_quality

# L2 regularization strength: objective = mean log loss + RIDGE / 2 * sum of squared coefficients.
RIDGE = 0.01


class BaselineResult(NamedTuple):
    """Training and test set sizes, the final objective value and the test ROC AUC."""

    n_train: int
    n_test: int
    objective: float
    auc: float | None


def fit_baseline(
    train_df: DataFrame,
    test_df: DataFrame,
    settings: ModelSettings,
    reg_param: float = RIDGE,
) -> BaselineResult | None:
    """Fit and evaluate L2-regularized logistic regression on unscaled TF-IDF features.

    Returns ``None`` unless the training set contains both classes.
    """

    def vectorize(comments_df: DataFrame) -> DataFrame:
        hashed_df = features.with_term_vector(
            comments_df, settings.stop_words, settings.num_features
        )
        return hashed_df.select("label", "term_vector")

    regression = LogisticRegression(
        regParam=reg_param, standardization=False, tol=1e-8, maxIter=2000
    )
    train_vectors_df = vectorize(train_df).persist()
    try:
        n_train, n_toxic = train_vectors_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_toxic in (0, n_train):
            return None
        idf_model = IDF(inputCol="term_vector", outputCol="features").fit(
            train_vectors_df
        )
        model = regression.fit(idf_model.transform(train_vectors_df))
    finally:
        train_vectors_df.unpersist()
    # Margins give the same ranking as probabilities but do not saturate into ties near 0 and 1.
    margins_df = model.transform(idf_model.transform(vectorize(test_df))).select(
        F.lit(0).alias("model"),
        "label",
        vector_to_array(F.col("rawPrediction"))[1].alias("score"),
    )
    summary_df = evaluation.summarize_metrics(margins_df, ["model"])
    [test_metrics] = model_quality.collect_evaluations(summary_df, "model", 1)
    return BaselineResult(
        n_train,
        test_metrics.n_comments,
        model.summary.objectiveHistory[-1],
        test_metrics.auc,
    )
