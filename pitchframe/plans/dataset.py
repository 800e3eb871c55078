"""Jobs that generate, import, export, label and preprocess the situations dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pitchframe.ml import scaling
from pitchframe.ml.scoring import deduplicate_requests
from pitchframe.operators import dataset
from pitchframe.operators.dataset import DEFAULT_SEED, filter_complete_rows
from pitchframe.operators.splits import split_three_ways
from pitchframe.schemas import FEATURES
from pitchframe.session import resolve_output_dir
from pitchframe.sources.dataset_csv import UploadStore, read_dataset, write_dataset
from pitchframe.sources.inputs import load

log = logging.getLogger(__name__)


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_rows(load(spark, data_dir, "situations"))


def _load_split(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return split_three_ways(
        _load_training_rows(spark, data_dir), ["situation_id"], "pass_success", seed
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_requests(load(spark, data_dir, "scoring_requests"))


def generate_dataset_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one labelled situation per key of ``orders`` and export them as CSV."""
    situations = dataset.generate_situations(load(spark, data_dir, "orders"), seed)
    path = write_dataset(
        situations, resolve_output_dir(spark, out_dir, "generated-dataset")
    )
    log.info("%s holds %s", path, dataset.describe_dataset(situations))
    return situations


def export_dataset_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the labelled table as CSV, and return it as read back from the files."""
    output_path = resolve_output_dir(spark, out_dir, "dataset")
    write_dataset(load(spark, data_dir, "situations"), output_path)
    return read_dataset(spark, output_path)


def import_dataset_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import uploaded CSV lines into typed and quarantine tables, and return each line's status."""
    store = UploadStore(spark, resolve_output_dir(spark, out_dir, "uploads"))
    store.import_lines(load(spark, data_dir, "dataset_lines"))
    return store.report()


def preview_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five situations with the lowest IDs."""
    return dataset.preview(load(spark, data_dir, "situations"))


def label_pass_success(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Label the scoring requests using the pass success rule with random noise."""
    labelled_df = dataset.label_pass_success(
        _load_requests(spark, data_dir), "request_id", seed
    )
    return labelled_df.drop(*FEATURES)


def label_goal_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the scoring requests with goal probability and fatigue risk."""
    return dataset.label_goal_fatigue(_load_requests(spark, data_dir)).drop(*FEATURES)


def recommend_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based strategy recommendation for each labelled situation."""
    recommendations = dataset.recommend_by_rule(load(spark, data_dir, "situations"))
    return recommendations.select("situation_id", "pass_chance", "recommended_strategy")


def strategy_mix_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of recommended strategies in each 15-minute phase."""
    return dataset.compute_strategy_mix_by_phase(load(spark, data_dir, "situations"))


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split complete situations into exact-size training, validation and stratified test sets."""
    return _load_split(spark, data_dir, seed).select(
        "situation_id", "pass_success", "subset"
    )


def dataset_counts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the training data's split sizes and class balance, by ``nearby_defenders``."""
    return dataset.compute_dataset_counts(
        _load_split(spark, data_dir, seed), "nearby_defenders"
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each feature over the complete situations."""
    return scaling.build_scaler_table(_load_training_rows(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the scoring request features using the training statistics."""
    scaler = scaling.fit_scaler(_load_training_rows(spark, data_dir))
    return scaling.standardize(_load_requests(spark, data_dir), scaler).drop(*FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and the scoring requests."""
    return scaling.compute_feature_drift(
        _load_training_rows(spark, data_dir), _load_requests(spark, data_dir)
    )
