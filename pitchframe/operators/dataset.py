"""Generation, labelling and rule-based strategy recommendations for the situations dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions import tactics
from pitchframe.functions.clock import match_phase
from pitchframe.functions.draws import random_int, random_normal
from pitchframe.functions.numeric import all_of, is_finite
from pitchframe.schemas import FEATURES, LABELS
from pitchframe.sources.inputs import require_columns

DEFAULT_SEED = 7
DEFAULT_ROWS = 1600

# Inclusive integer range from which each generated feature is sampled.
FEATURE_RANGES = {
    "stamina": (35, 100),
    "distance_goal": (1, 55),
    "nearby_defenders": (0, 5),
    "passing_accuracy": (45, 99),
    "match_minute": (1, 90),
}


def has_features() -> Column:
    """Check whether all five features are non-null and finite."""
    return all_of(is_finite(F.col(name)) for name in FEATURES)


def filter_complete_rows(situations: DataFrame) -> DataFrame:
    """Keep rows usable for training, where every feature and label is non-null and finite."""
    require_columns(situations, (*FEATURES, *LABELS))
    return situations.where(
        has_features() & all_of(is_finite(F.col(name)) for name in LABELS)
    )


def assemble_features(situations: DataFrame) -> DataFrame:
    """Add the model's inputs as the array ``features``, and ``labels`` if the table has them."""
    array_cols = {"features": FEATURES}
    if set(LABELS) <= set(situations.columns):
        array_cols["labels"] = LABELS
    return situations.withColumns(
        {
            name: F.array(*columns).cast("array<double>")
            for name, columns in array_cols.items()
        }
    )


def label_pass_success(
    situations: DataFrame, id_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``pass_score``, per-row ``noise`` and the ``pass_success`` label based on their sum."""
    score, noise = F.col("pass_score"), F.col("noise")
    sampled_noise = random_normal(
        seed, "pass noise", id_column, tactics.PASS_NOISE_STDDEV
    )
    return (
        situations.withColumn("pass_score", tactics.pass_score())
        .withColumn("noise", F.when(score.isNotNull(), sampled_noise))
        .withColumn("pass_success", tactics.pass_success(score, noise))
    )


def label_goal_fatigue(situations: DataFrame) -> DataFrame:
    """Add ``goal_probability`` and ``fatigue_risk``."""
    return situations.withColumns(
        {
            "goal_probability": tactics.goal_probability(),
            "fatigue_risk": tactics.fatigue_risk(),
        }
    )


def generate_situations(ids: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one random labelled situation per row of ``ids``, using its first column as the id.

    Each row depends only on the seed and its id, so no shuffle is needed. To generate ``n``
    rows, pass ``spark.range(n)``.
    """
    features = {
        name: random_int(seed, name, "situation_id", low, high)
        for name, (low, high) in FEATURE_RANGES.items()
    }
    features_df = ids.select(ids[0].cast("bigint").alias("situation_id")).withColumns(
        features
    )
    labelled_df = label_goal_fatigue(
        label_pass_success(features_df, "situation_id", seed)
    )
    return labelled_df.select("situation_id", *FEATURES, *LABELS)


def preview(situations: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` situations by id, without a full sort."""
    return situations.orderBy("situation_id").limit(num_rows)


def compute_dataset_counts(split_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per split and per class. The training count includes validation rows."""
    is_test = F.col("subset") == "test"
    return split_df.groupBy(*group_cols).agg(
        F.count("*").alias("total_rows"),
        F.count_if(~is_test).alias("training_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(F.col("pass_success") == 1).alias("pass_success_rows"),
        F.count_if(F.col("pass_success") == 0).alias("pass_failure_rows"),
    )


def describe_dataset(situations: DataFrame) -> str:
    """Return a human-readable summary with the row count and the first few rows."""
    first_rows = preview(situations).toArrow().to_pandas().to_string(index=False)
    return f"{situations.count()} situations, starting with\n{first_rows}"


def recommend_by_rule(situations: DataFrame) -> DataFrame:
    """Add ``pass_chance``, then derive ``recommended_strategy`` from it and the labels."""
    input_cols = ("pass_chance", "goal_probability", "fatigue_risk", "nearby_defenders")
    return situations.withColumn("pass_chance", tactics.pass_chance()).withColumn(
        "recommended_strategy", tactics.recommend_strategy(*map(F.col, input_cols))
    )


def compute_strategy_mix_by_phase(situations: DataFrame) -> DataFrame:
    """Return the count and share of each recommended strategy per 15-minute match phase."""
    phase_total = F.sum("situation_count").over(Window.partitionBy("phase"))
    return (
        recommend_by_rule(filter_complete_rows(situations))
        .groupBy(
            match_phase(F.col("match_minute")).alias("phase"), "recommended_strategy"
        )
        .agg(F.count("*").alias("situation_count"))
        .withColumn("phase_share", F.col("situation_count") / phase_total)
    )
