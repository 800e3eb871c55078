"""Tests for situation generation, label noise and exact train/test splits."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitchframe.ml.scaling import fit_scaler
from pitchframe.operators.dataset import generate_situations
from pitchframe.plans import dataset
from pitchframe.schemas import FEATURES
from pitchframe.sources.dataset_csv import read_dataset
from tests.comparing import assert_tables_equal, run_sql, values

NOISE = NormalDist(0, 1.5)


def compute_pass_scores(pdf):
    return pdf[list(FEATURES)].to_numpy() @ (0.36, -0.23, -8.7, 0.56, -0.055)


@pytest.fixture(scope="module")
def generated(spark):
    return generate_situations(spark.range(200_000)).toArrow().to_pandas()


def test_generated_features_are_uniform_and_independent(generated):
    ranges = [(35, 100), (1, 55), (0, 5), (45, 99), (1, 90)]
    for name, (low, high) in zip(FEATURES, ranges, strict=True):
        counts = generated[name].value_counts()
        assert sorted(counts.index) == list(range(low, high + 1))
        assert (counts - counts.mean()).abs().max() < 5 * math.sqrt(counts.mean())
    correlations = generated[["situation_id", *FEATURES]].corr().to_numpy()
    assert np.abs(correlations - np.eye(6)).max() < 5 / math.sqrt(len(generated))


def test_generated_labels_match_formulas(generated):
    stamina, distance, defenders, accuracy, minute = (
        generated[name] for name in FEATURES
    )
    logit = (
        2.5
        + 0.015 * stamina
        + 0.011 * accuracy
        - 0.11 * distance
        - 0.48 * defenders
        - 0.004 * minute
    )
    goal_probability = 1 / (1 + np.exp(-logit))
    np.testing.assert_allclose(
        generated.goal_probability, goal_probability.clip(0.02, 0.96)
    )
    fatigue_risk = 1 - stamina / 100 + minute / 132 + 0.04 * defenders + distance / 500
    np.testing.assert_allclose(generated.fatigue_risk, fatigue_risk.clip(0.02, 0.98))
    scores = compute_pass_scores(generated)
    label_flips = ((scores >= 35) != generated.pass_success).sum()
    expected = sum(NOISE.cdf(-abs(score - 35)) for score in scores)
    assert abs(label_flips - expected) < 5 * math.sqrt(expected)


def test_situations_depend_only_on_seed_and_id(spark):
    ids_df = spark.range(300)
    shuffled_df = ids_df.orderBy(F.desc("id")).repartition(7)
    assert_tables_equal(generate_situations(shuffled_df), generate_situations(ids_df))
    assert (
        generate_situations(ids_df)
        .intersect(generate_situations(ids_df, seed=8))
        .isEmpty()
    )


def test_export_matches_generated_rows(spark, odd_dir, folder, caplog):
    with caplog.at_level("INFO", "pitchframe"):
        situations_df = dataset.generate_dataset_export(spark, odd_dir, folder)
    expected_ids = run_sql("SELECT o_orderkey AS situation_id FROM orders", odd_dir)
    assert_tables_equal(situations_df.select("situation_id"), expected_ids)
    assert_tables_equal(
        read_dataset(spark, folder), situations_df.drop("situation_id"), rel=0
    )
    assert f"{len(expected_ids)} situations" in caplog.text


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_pass_labels_add_gaussian_noise_to_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    requests = run_sql(
        "SELECT DISTINCT * FROM scoring_requests ORDER BY 1", data_dir
    ).to_pandas()
    actual = (
        dataset.label_pass_success(spark, data_dir)
        .toArrow()
        .sort_by("request_id")
        .to_pandas()
    )
    is_valid = np.isfinite(requests[list(FEATURES)]).all(axis=1)
    assert actual.request_id.equals(requests.request_id)
    assert actual[~is_valid].drop(columns="request_id").isna().all(axis=None)

    actual = actual[is_valid]
    np.testing.assert_allclose(
        actual.pass_score, compute_pass_scores(requests[is_valid]), atol=1e-9
    )
    assert (actual.pass_success == (actual.pass_score + actual.noise >= 35)).all()
    cdf_values = np.array([NOISE.cdf(noise) for noise in sorted(actual.noise)])
    assert np.abs(cdf_values - np.linspace(0, 1, len(actual))).max() < 2 / math.sqrt(
        len(actual)
    )


def test_scaler_uses_population_stddev_or_one_for_constant_features(table):
    rows = [dict.fromkeys(FEATURES, 5) | {"stamina": stamina} for stamina in (1, 2, 3)]
    means, scales = fit_scaler(table("situations", rows))
    assert means == [2, 5, 5, 5, 5]
    assert scales == pytest.approx([0.816497, 1, 1, 1, 1])


def make_labelled_df(spark, failures, successes):
    label = (F.col("id") >= failures).cast("int")
    return spark.range(failures + successes).withColumn("label", label)


def test_stratified_split_assigns_every_complete_row(spark, odd_dir):
    expected_sql = (
        "SELECT situation_id, pass_success FROM situations WHERE COLUMNS(*) IS NOT NULL"
    )
    split_df = dataset.stratified_split(spark, odd_dir)
    assert_tables_equal(split_df.drop("subset"), run_sql(expected_sql, odd_dir))
    assert split_df.where("subset = 'test'").count() == math.ceil(split_df.count() / 5)


def test_dataset_counts_match_stratified_split(spark, odd_dir):
    split_pdf = dataset.stratified_split(spark, odd_dir).toArrow().to_pandas()
    joined_pdf = split_pdf.merge(run_sql("FROM situations", odd_dir).to_pandas())
    expected = []
    for defenders, group in joined_pdf.groupby("nearby_defenders"):
        total = len(group)
        test_count = (group.subset == "test").sum()
        successes = group.pass_success.sum()
        expected.append(
            (
                defenders,
                total,
                total - test_count,
                test_count,
                successes,
                total - successes,
            )
        )
    assert sorted(dataset.dataset_counts(spark, odd_dir).collect()) == expected
