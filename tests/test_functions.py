"""Boundary-value tests for column expressions."""

import math
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from pitchframe.functions import tactics
from pitchframe.functions.clock import match_minute, to_utc_date
from pitchframe.functions.geometry import PITCH, Pitch
from pitchframe.functions.numeric import clip
from pitchframe.functions.text import format_template, format_fixed
from pitchframe.schemas import FEATURES
from pitchframe.sources.inputs import create_local_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(columns, rows, *expressions):
        schema = ", ".join(f"{name} double" for name in columns)
        results = create_local_df(spark, rows, schema).select(*expressions).collect()
        return [tuple(row) if len(row) > 1 else row[0] for row in results]

    return evaluate_expressions


def test_formulas_match_hand_calculated_values(evaluate):
    cases = {
        (100, 1, 0, 99, 1): (91.155, 0.96, 0.02, 0.94),
        (35, 55, 5, 45, 90): (-23.3, 0.02, 0.98, 0.35),
        (70, 25, 2, 75, 45): (41.575, 0.618928, 0.770909, 0.784444),
        (80, 30, 3, 85, 20): (42.3, 0.453881, 0.531515, 0.832222),
        (60, 40, 4, 60, 10): (10.65, 0.091123, 0.715758, 0.446667),
        (70, 25, 2, math.inf, 45): (None, None, 0.770909, None),
        (70, math.nan, 2, 75, 45): (None, None, None, 0.784444),
    }
    label_formulas = (
        tactics.pass_score,
        tactics.goal_probability,
        tactics.fatigue_risk,
    )
    formulas = (*label_formulas, tactics.pass_chance)
    actual = evaluate(FEATURES, cases, *(formula() for formula in formulas))
    assert actual == [pytest.approx(row, abs=1e-6) for row in cases.values()]


def test_strategy_thresholds_are_inclusive(evaluate):
    cases = {
        (0.90, 0.90, 0.74, 5): "Slow tempo and recycle possession",
        (0.90, 0.58, 0.73, 5): "Shoot",
        (0.68, 0.57, 0.73, 3): "Quick one-touch pass",
        (0.68, 0.57, 0.73, 4): "Quick one-touch pass",
        (0.67, 0.57, 0.73, 4): "Switch play",
        (0.62, 0.57, 0.73, 3): "Forward pass",
        (0.61, 0.57, 0.73, 3): "Carry ball into space",
        (None, 0.57, 0.99, 3): None,
        (0.61, 0.57, math.nan, 3): None,
    }
    columns = ("p", "g", "f", "d")
    strategy = tactics.recommend_strategy(*map(F.col, columns))
    assert evaluate(columns, cases, strategy) == list(cases.values())


def test_classify_pass_predicts_success_at_threshold(evaluate):
    rows = [(0.5,), (0.499,), (None,), (math.nan,)]
    assert evaluate("p", rows, tactics.classify_pass(F.col("p"))) == [1, 0, None, None]


def test_clip_returns_null_for_null_and_nan(evaluate):
    rows = [(None,), (math.nan,), (-math.inf,), (math.inf,), (0.5,)]
    assert evaluate("v", rows, clip(F.col("v"), 0.0, 1.0)) == [
        None,
        None,
        0.0,
        1.0,
        0.5,
    ]


def test_match_minute_caps_at_90_and_enforces_15_second_minimum_duration(evaluate):
    rows = [
        (0, 120),
        (60, 120),
        (60, None),
        (500, 120),
        (1e300, 120),
        (7.5, 10),
        (7.5, -3),
    ]
    actual = evaluate("es", rows, match_minute(F.col("e"), F.col("s")))
    assert actual == [1, 46, 46, 90, 90, 46, 46]


def test_goal_distance_has_the_same_scale_on_any_pitch(evaluate):
    metric_pitch = Pitch(left=0.0, right=40.0)
    actual = evaluate(
        ("px", "m"),
        [(550, 20), (1045, 40), (-100, -5)],
        PITCH.distance_from_goal(F.lit("A"), F.col("px")),
        metric_pitch.distance_from_goal(F.lit("A"), F.col("m")),
        metric_pitch.distance_from_goal(F.lit("B"), F.col("m")),
    )
    assert actual == [(27.5, 27.5, 27.5), (1, 1, 55), (55, 55, 6.875)]


def test_to_utc_date_uses_utc_day_boundaries(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    days = (
        create_local_df(spark, zip(timestamps), "ts timestamp")
        .select(to_utc_date("ts"))
        .collect()
    )
    assert [day for (day,) in days] == [date(2025, 3, 3), date(1969, 12, 31)]


@pytest.mark.parametrize("places", range(5))
def test_format_fixed_matches_python_rounding(evaluate, places):
    rng = Random(places)
    numbers = [(index + 0.5) / 10**places for index in range(-300, 3000)]
    numbers += [rng.random() * 10 ** rng.randint(-8, 9) for _ in range(2000)]
    numbers += [0.0, 2.675, 96.25, 25e6, 1e15]
    actual = evaluate("v", zip(numbers), format_fixed(F.col("v"), places))
    assert actual == [f"{number:.{places}f}" for number in numbers]


def test_format_template_resolves_columns_by_name_and_propagates_nulls(evaluate):
    text = format_template("{a} of {whole}", whole=F.lit("all"))
    assert evaluate("a", [(1.5,), (None,)], text) == ["1.5 of all", None]
