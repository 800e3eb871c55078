"""Explainable models of pass success, fitted with Spark ML."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.numeric import indicator
from pitchframe.operators.dataset import DEFAULT_SEED, filter_complete_rows
from pitchframe.operators.situations import event_situations
from pitchframe.operators.splits import mark_test
from pitchframe.schemas import EVENT_KEY, FEATURES
from pitchframe.session import checkpoint_reliably
from pitchframe.sources import versions
from pitchframe.sources.inputs import create_local_df

log = logging.getLogger(__name__)


def fit_logistic_baseline(situations: DataFrame, most_passes: int = 40) -> DataFrame:
    """Fit a maximum-likelihood logistic regression for ``pass_success`` on unscaled features.

    If it has not converged after ``most_passes`` iterations, for example under perfect separation,
    the last coefficients are returned with a warning.
    """
    rows = filter_complete_rows(situations)
    terms = ("intercept", *FEATURES)
    coefficients = [None] * len(terms)
    if row_count := rows.count():
        assembled = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(rows)
        # Newton's method converges in about a dozen iterations, several times fewer than L-BFGS.
        glm = GeneralizedLinearRegression(family="binomial", labelCol="pass_success")
        model = glm.setMaxIter(most_passes).fit(assembled)
        if model.summary.numIterations >= most_passes:
            log.warning("the logistic rule has not converged in %d passes", most_passes)
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    return create_local_df(
        situations.sparkSession,
        [
            (term, value, row_count)
            for term, value in zip(terms, coefficients, strict=True)
        ],
        "term string, coefficient double, row_count bigint",
    )


def build_labelled_passes(
    events: DataFrame, tracking: DataFrame, roster: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the features and ``pass_success`` label of each tracked pass with a known outcome."""
    passes = event_situations(
        events.filter(actions.is_resolved_pass()), tracking, roster, rules
    )
    label = indicator(actions.is_completed())
    return passes.select(*EVENT_KEY, *FEATURES, label.alias("pass_success"))


def train_and_score_passes(
    passes: DataFrame, model_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on 80% of the rows from ``build_labelled_passes``, save the model and score all rows.

    If the training split is empty, no model is saved and every pass gets a probability of 0.5.
    """
    with_split = mark_test(checkpoint_reliably(passes), EVENT_KEY, "pass_success", seed)
    training = with_split.filter(~F.col("is_test"))
    if training.isEmpty():
        scored = with_split.withColumn("pass_success_probability", F.lit(0.5))
    else:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
            LogisticRegression(labelCol="pass_success"),
        ]
        with versions.new_version(passes.sparkSession, model_dir) as path:
            Pipeline(stages=stages).fit(training).save(path)
        scored = score_passes(
            with_split, load_pass_model(passes.sparkSession, model_dir)
        )
    return scored.select(
        *EVENT_KEY, "pass_success", "is_test", "pass_success_probability"
    )


def load_pass_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest pipeline (scaler and model) saved by ``train_and_score_passes``."""
    return PipelineModel.load(versions.get_current_path(spark, model_dir))


def score_passes(passes: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``pass_success_probability`` to rows that have all five features."""
    probability = vector_to_array("probability")[1].alias("pass_success_probability")
    return model.transform(passes).select(*passes.columns, probability)
