"""NN-descent finds the same links as a brute-force comparison, with no false positives."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe.llm import nn_descent, queries, vectors
from pitchframe.llm.nn_descent import NNDescentSettings, find_near_duplicate_vectors
from pitchframe.llm.storage import load
from pitchframe.sources.inputs import create_local_df
from pitchframe.sources.workspace import Workspace
from tests.comparing import values
from tests.event_log import logged_stages
from tests.llm.samples import components, with_conflicting_columns

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_components(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = components(
        range(len(matrix)), zip(*(indices.tolist() for indices in adjacency.nonzero()))
    )
    return [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]


@pytest.fixture(scope="module")
def matrix():
    """Noise, pairs above and below the threshold, clusters of three sizes, duplicates and a chain."""
    rng = np.random.default_rng(12)
    noise = rng.normal(size=(900, 32))
    parts = [
        noise,
        noise[:200] + rng.normal(0, 0.3, (200, 32)),
        np.repeat(noise[:3], 150, 0),
    ]
    for centre, size, stddev in ((300, 12, 0.1), (301, 60, 0.15), (302, 400, 0.2)):
        parts.append(noise[centre] + rng.normal(0, stddev, (size, 32)))
    angles = np.arange(12)[:, None] * 0.25
    parts.append(np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1])
    return rng.permutation(np.vstack(parts))


def assert_high_link_recall(actual, expected):
    links, true_links = (
        np.array([row[1] for row in rows]) for rows in (actual, expected)
    )
    assert (links <= true_links).all() and links.sum() % 2 == 0
    assert (links / np.maximum(true_links, 1))[true_links > 0].mean() >= 0.99


def test_links_and_components_match_brute_force(spark, matrix, monkeypatch):
    monkeypatch.setattr(vectors, "_TILE_SIDE", 128)
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(matrix.tolist()))
    )
    assert values(result.vectors, *COLUMNS, by="vec_id") == brute_force_components(
        matrix
    )
    assert result.recall == 1


def test_descent_recovers_from_poor_initialization(spark, matrix):
    embeddings_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    with pytest.raises(RuntimeError, match=r"recall is 0\.[0-8]"):
        find_near_duplicate_vectors(
            embeddings_df, NNDescentSettings(projections=1, most_passes=1)
        )
    result = find_near_duplicate_vectors(
        embeddings_df, NNDescentSettings(projections=1)
    )
    assert_high_link_recall(
        values(result.vectors, *COLUMNS, by="vec_id"), brute_force_components(matrix)
    )


def build_neighbour_graph(spark, matrix, settings, workspace):
    embeddings_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    nodes_df = embeddings_df.selectExpr(
        "vec_id AS node", "embedding AS vector", "1L AS copies"
    )
    return nn_descent._NeighbourGraph(nodes_df, settings, workspace)


@pytest.mark.parametrize("bits", [0, 9, 14, 18, 24])
def test_collision_probability_at_threshold_is_high_for_any_bit_count(bits):
    collision_probability = (1 - math.acos(0.95) / math.pi) ** bits
    assert (
        1 - (1 - collision_probability) ** NNDescentSettings().projections_needed(bits)
        >= 0.99
    )


def test_finds_unprobed_pairs_and_reports_unknown_recall(spark, monkeypatch):
    # Simulate the cell granularity of ten million vectors and a probe sample with no links.
    monkeypatch.setattr(
        nn_descent, "_VECTORS_PER_PROJECTION_CELL", Fraction(64 * 600, 10**7)
    )
    monkeypatch.setattr(
        nn_descent,
        "true_link_counts",
        lambda *args: vectors.true_link_counts(*args).limit(0),
    )
    planes = np.linalg.qr(np.random.default_rng(3).normal(size=(300, 64, 2))).Q
    pairs = np.vstack([planes @ [1, 0], planes @ [0.951, math.sqrt(1 - 0.951**2)]])
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(pairs.tolist()))
    )
    assert result.vectors.filter("NOT kept").count() >= 0.99 * 300
    assert result.recall is None


def test_audit_detects_missed_pair_among_large_clusters(spark):
    cluster_sizes = [400, 90, 90, 90, 2]
    link_counts = np.repeat([399, 89, 89, 89, 0], cluster_sizes).tolist()
    link_counts_df = create_local_df(
        spark, enumerate(link_counts), "node bigint, links bigint"
    )
    with Workspace(spark, "test") as workspace:
        graph = build_neighbour_graph(
            spark,
            np.repeat(np.eye(5), cluster_sizes, 0),
            NNDescentSettings(),
            workspace,
        )
        assert graph.audit(link_counts_df) == 0


def test_probe_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_AUDIT_SIDE_VALUES", 80)
    with Workspace(spark, "test") as workspace:
        graph = build_neighbour_graph(
            spark, np.ones((2000, 2)), NNDescentSettings(probes=10), workspace
        )
        probes = graph._truth.collect()
    assert 70 <= len(probes) == len({probe.node for probe in probes}) <= 130
    assert {probe.true_links for probe in probes} == {1999}


def test_audit_stage_count_is_independent_of_probe_count(
    spark, matrix, monkeypatch, tmp_path_factory
):
    monkeypatch.setattr(vectors, "_AUDIT_SIDE_VALUES", 32 * 200)
    nodes_df = make_embeddings_df(spark, enumerate(matrix.tolist())).toDF(
        "node", "vector"
    )
    monkeypatch.setattr(type(nodes_df), "toArrow", None)
    expected = [row[:2] for row in brute_force_components(matrix) if row[1]]
    stage_counts = set()
    for num_probes in (50, len(matrix)):
        with logged_stages(spark, tmp_path_factory.mktemp("events")) as stages:
            actual = vectors.true_link_counts(
                nodes_df, F.col("node") < num_probes, 0.95
            ).collect()
        assert sorted(actual) == [row for row in expected if row[0] < num_probes]
        stage_counts.add(len(stages))
    assert len(stage_counts) == 1


def test_invalid_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    valid = [
        [1.0, 1.0],
        [1e300, 1.1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [*enumerate(valid + invalid * 2), (0, valid[0]), (0, None), (None, valid[0])]
    input_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "node", "vector", "component_id", "kept"
    )
    assert values(
        find_near_duplicate_vectors(input_df).vectors, *COLUMNS, by="vec_id"
    ) == [
        (None, 0, None, True),
        *((vec_id, 2, 0, vec_id == 0) for vec_id in range(3)),
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 17)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_embeddings_df(spark, [])).vectors.collect()
        == []
    )


def test_job_matches_brute_force(spark, small_dir):
    matrix = np.array(
        values(load(spark, small_dir, "embeddings"), "embedding", by="vec_id")
    )
    result_df = queries.embedding_duplicates(spark, small_dir)
    assert values(result_df, *COLUMNS, by="vec_id") == brute_force_components(matrix)


def test_job_finds_near_duplicates_and_reports_recall(spark, matrix, folder):
    embeddings_df = make_embeddings_df(spark, enumerate(matrix[:700].tolist()))
    expected = brute_force_components(matrix[:700])
    embeddings_df.write.parquet(f"{folder}/embeddings.parquet")
    result_df = queries.embedding_duplicates(spark, folder)
    assert sum(links for _, links, _, _ in expected) > 1000
    assert values(result_df, *COLUMNS, "audited_recall", by="vec_id") == [
        (*row, 1) for row in expected
    ]
