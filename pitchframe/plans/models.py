"""Jobs that apply and compare saved predictors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.ml import advice, evaluation
from pitchframe.ml.predictor import resolve_predictor, get_latest_predictors
from pitchframe.ml.scoring import with_advice, deduplicate_requests, predict_labelled
from pitchframe.operators.situations import event_situations
from pitchframe.schemas import FEATURES
from pitchframe.session import resolve_output_dir
from pitchframe.sources.inputs import load, load_tables
from pitchframe.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score deduplicated requests with the latest predictor and overwrite the output table."""
    requests = deduplicate_requests(
        load(spark, data_dir, "scoring_requests"), "match_id"
    )
    predictions = with_advice(
        requests, resolve_predictor(spark, data_dir, model_dir)
    ).drop(*FEATURES)
    output_df = overwrite_table(
        predictions, resolve_output_dir(spark, out_dir, "answers")
    )
    total_count, scored_count = output_df.agg(
        F.count("*"), F.count("recommended_strategy")
    ).first()
    level = logging.WARNING if scored_count < total_count else logging.INFO
    log.log(
        level,
        "%d of %d requests could not be scored",
        total_count - scored_count,
        total_count,
    )
    return output_df


def predict_batch(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the labelled situations with the latest predictor, keeping the true labels."""
    situations = load(spark, data_dir, "situations")
    return predict_labelled(situations, resolve_predictor(spark, data_dir, model_dir))


def match_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Generate ball carrier advice for each decision frame and overwrite the output table."""
    tables = load_tables(spark, data_dir, "tracking", "roster", "match_rules")
    advice_df = advice.match_advice(
        *tables, resolve_predictor(spark, data_dir, model_dir)
    )
    return overwrite_table(
        advice_df, resolve_output_dir(spark, out_dir, "match-advice")
    )


def advice_vs_action(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the latest predictor's advice with the actions players took."""
    tables = load_tables(
        spark, data_dir, "match_events", "tracking", "roster", "match_rules"
    )
    return advice.compare_advice_to_actions(
        *tables, resolve_predictor(spark, data_dir, model_dir)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall for each saved predictor."""
    return evaluation.classification_metrics(
        *load_tables(spark, data_dir, "situations", "predictors")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared and mean absolute errors for each saved predictor."""
    return evaluation.regression_metrics(
        *load_tables(spark, data_dir, "situations", "predictors")
    )


def pass_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass success ROC AUC for each saved predictor."""
    return evaluation.pass_roc_area(
        *load_tables(spark, data_dir, "situations", "predictors")
    )


def metrics_by_slice(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest predictor by defensive pressure and match phase."""
    situations = load(spark, data_dir, "situations")
    return evaluation.metrics_by_slice(
        situations, resolve_predictor(spark, data_dir, model_dir)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute feature importance for each output of the latest predictor."""
    situations = load(spark, data_dir, "situations")
    return evaluation.feature_importance(
        situations, resolve_predictor(spark, data_dir, model_dir)
    )


def predictor_strategy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strategies the previous and latest predictors recommend for scoring requests."""
    latest, previous = get_latest_predictors(load(spark, data_dir, "predictors"), 2)
    requests = deduplicate_requests(load(spark, data_dir, "scoring_requests"))
    return evaluation.strategy_changes(requests, previous, latest)


def similar_plays(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find the five most similar recorded plays and their outcomes for each scoring request."""
    tables = load_tables(
        spark, data_dir, "match_events", "tracking", "roster", "match_rules"
    )
    requests = load(spark, data_dir, "scoring_requests")
    predictor = resolve_predictor(spark, data_dir, model_dir)
    return advice.find_similar_plays(requests, event_situations(*tables), predictor)
