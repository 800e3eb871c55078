"""Build match rules from users' answers to the setup prompts.

A prompt repeats until it gets a valid answer, so the first valid answer is accepted and any
earlier ones count as rejected. An empty answer is valid and leaves the setting unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.clock import effective_match_seconds
from pitchframe.functions.numeric import all_of
from pitchframe.operators.joins import join_skewed_summary
from pitchframe.operators.rules import SETTINGS, effective_setting

# Matches an optional integer surrounded by any Unicode whitespace.
_ANSWER_PATTERN = r"\A\p{IsWhite_Space}*+([+-]?[0-9]++)?\p{IsWhite_Space}*+\z"


def validate_answers(answers: DataFrame) -> DataFrame:
    """Add the parsed ``value`` (null if empty) and a ``fault`` error code (null if valid)."""
    text = F.coalesce("typed_text", F.lit(""))
    digits = F.regexp_extract(text, _ANSWER_PATTERN, 1)
    minimum = F.coalesce(
        *(
            F.when(F.col("prompt") == name, setting.minimum)
            for name, setting in SETTINGS.items()
        )
    )
    error_code = (
        F.when(~text.rlike(_ANSWER_PATTERN), "not_whole_number")
        .when((digits == "") | (F.col("value") >= minimum), None)
        .otherwise("out_of_range")
    )
    return answers.withColumn("value", digits.try_cast("int")).withColumn(
        "fault", error_code
    )


def _answer_sort_key() -> Column:
    return F.struct("typed_at", "answer_id")


def _resolve_prompts(answers: DataFrame) -> DataFrame:
    """Return one row per match with each prompt's first valid answer (``turn``, ``value``), if any."""
    answer = F.struct(_answer_sort_key().alias("turn"), "value")
    first_valid_answers = (
        F.min(
            F.when(F.col("fault").isNull() & (F.col("prompt") == name), answer)
        ).alias(name)
        for name in SETTINGS
    )
    return (
        validate_answers(answers)
        .groupBy("match_id")
        .agg(F.struct(*first_valid_answers).alias("decided"))
    )


def get_rejected_answers(answers: DataFrame) -> DataFrame:
    """Return distinct invalid answers entered before their prompt was resolved, with ``fault``."""
    accepted_sort_key = F.coalesce(
        *(
            F.when(F.col("prompt") == name, F.col(f"decided.{name}.turn"))
            for name in SETTINGS
        )
    )
    invalid_answers = (
        validate_answers(answers)
        .filter(F.col("fault").isNotNull())
        .drop("value")
        .distinct()
    )
    return (
        join_skewed_summary(invalid_answers, _resolve_prompts(answers), "match_id")
        .filter(accepted_sort_key.isNull() | (_answer_sort_key() < accepted_sort_key))
        .select(*answers.columns, "fault")
    )


def build_rules_from_answers(
    answers: DataFrame, rejected_answers: DataFrame
) -> DataFrame:
    """Build each match's rules from its answers, with a count of its ``rejected_answers``."""
    rejection_counts = rejected_answers.groupBy("match_id").count()
    setting_cols = (
        F.coalesce(f"decided.{name}.value", F.lit(setting.default)).alias(name)
        for name, setting in SETTINGS.items()
    )
    return (
        _resolve_prompts(answers)
        .join(rejection_counts, "match_id", "left")
        .select(
            "match_id",
            *setting_cols,
            F.coalesce("count", F.lit(0)).alias("refused_answers"),
        )
    )


def upsert_rules(rules: DataFrame, answers: DataFrame) -> DataFrame:
    """Upsert ``answers`` into ``rules``, marking each row ``inserted``, ``updated`` or ``kept``."""
    merged_settings = {
        name: F.coalesce(f"decided.{name}.value", effective_setting(name))
        for name in SETTINGS
    }
    change_kind = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(
            all_of(
                value == effective_setting(name)
                for name, value in merged_settings.items()
            ),
            "kept",
        )
        .otherwise("updated")
    )
    return (
        rules.withColumn("stored", F.lit(True))
        .join(_resolve_prompts(answers), "match_id", "full")
        .select(
            "match_id",
            *(value.alias(name) for name, value in merged_settings.items()),
            effective_match_seconds(F.col("match_seconds")).alias("match_seconds"),
            change_kind.alias("change_kind"),
        )
    )
