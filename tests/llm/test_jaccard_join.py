"""Tests that the prefix-filtered Jaccard join matches a brute-force all-pairs comparison."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm import jaccard_join, queries, queries_sql, shingle_sets
from pitchframe.llm.components import connected_components
from pitchframe.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from pitchframe.llm.words import shingle_hashes
from pitchframe.sources.inputs import create_local_df
from pitchframe.sources.workspace import Workspace
from tests.comparing import assert_tables_equal, run_sql, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    components,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    num_shingles = max(len(words) - width + 1, len(words) > 0)
    return {tuple(words[start : start + width]) for start in range(num_shingles)}


def brute_force_links(rows, width, threshold):
    doc_shingles = [
        (doc_id, shingle_set)
        for doc_id, text in rows
        if (shingle_set := shingles(text, width))
    ]
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        overlap = len(left & right)
        if Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            yield max(left_id, right_id), min(left_id, right_id), overlap, len(
                left
            ) + len(right) - overlap


def mutate_text(rng, text):
    words = text.split()
    start = rng.randrange(len(words))
    words[start : start + rng.randrange(3)] = generate_text(
        rng, rng.randrange(3)
    ).split()
    return rng.choice(" \t\n").join(words or ["gone"])


@pytest.fixture(scope="module")
def rows():
    """Generate clusters of edited texts, small-vocabulary texts, and texts sharing a passage."""
    rng = Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "x x",
        "x x x",
        "x x x x",
        "x x",
    ]
    texts.append(mutate_text(rng, EDGE_CASE_TEXTS[-1]))
    for num_words in (4, 12, 22, 40, 60, 100, 300):
        variants = [generate_text(rng, num_words)]
        for _ in range(35):
            variants.append(mutate_text(rng, rng.choice(variants)))
        texts += variants[1:]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(120)]
    passage = generate_text(rng, 80)
    texts += [f"{passage} {generate_text(rng, rng.randint(2, 30))}" for _ in range(60)]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_clusters_match_brute_force_components(
    spark, rows, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_STRIPE", 8)
    edges = [edge[:2] for edge in brute_force_links(rows, width, threshold)]
    cluster_ids = components(dict(rows), edges)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), width, threshold
    )
    assert sorted(clusters_df.collect()) == sorted(
        (doc_id, len(shingles(text, width)), cluster_ids[doc_id])
        for doc_id, text in rows
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    result = find_similar_pairs(make_documents_df(spark, rows), width=4, threshold=0.75)
    canonical_ids = dict(result.membership.collect())
    expected, degrees = set(), Counter()
    for left_id, right_id, overlap, union_size in brute_force_links(rows, 4, 0.75):
        degrees.update((left_id, right_id))
        assert (canonical_ids[left_id] == canonical_ids[right_id]) == (
            overlap == union_size
        )
        if overlap < union_size:
            expected.add(
                (
                    *sorted(
                        (canonical_ids[left_id], canonical_ids[right_id]), reverse=True
                    ),
                    overlap,
                    union_size,
                )
            )
    assert any(4 * overlap == 3 * union_size for *_, overlap, union_size in expected)
    assert sorted(result.pairs.collect()) == sorted(expected)
    assert dict(result.counts().collect()) == {
        doc_id: degrees[doc_id] for doc_id in canonical_ids
    }


@pytest.fixture
def examined(monkeypatch):
    """Record the number of distinct candidate pairs generated at each step."""
    original_filter = jaccard_join._GroupedSimilarityJoin._plausible
    counts = []

    def count_and_filter(self, pairs_df):
        counts.append(pairs_df.toDF("one", "other").distinct().count())
        return original_filter(self, pairs_df)

    monkeypatch.setattr(
        jaccard_join._GroupedSimilarityJoin, "_plausible", count_and_filter
    )
    return counts


def test_large_groups_above_and_just_below_threshold_avoid_pair_explosion(
    spark, examined
):
    rng = Random(10)
    base_text = generate_text(rng, 200)
    template = generate_text(rng, 400).split()
    near_duplicates = [base_text] * 1000 + [
        mutate_text(rng, base_text) for _ in range(1500)
    ]
    templated_texts = []
    for variant_id in range(800):
        slots = rng.sample(range(5, 395, 5), 8)
        words = (
            str(variant_id) if index in slots else word
            for index, word in enumerate(template)
        )
        templated_texts.append(" ".join(words))
    templated_rows = list(enumerate(templated_texts, start=2500))
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*enumerate(near_duplicates), *templated_rows])
    )
    edges = [edge[:2] for edge in brute_force_links(templated_rows, 5, 0.8)]
    expected = {0, *components(dict(templated_rows), edges).values()}
    assert values(deduplicated_df, "doc_id", by="doc_id") == sorted(expected)
    assert sum(examined) < 10 * len(near_duplicates)


def test_cluster_without_pivot_pairs_is_merged_with_bounded_candidates(
    spark, examined, monkeypatch
):
    rng = Random(14)
    base_text = generate_text(rng, 200)
    empty_pairs_df = create_local_df(spark, [], "doc_id bigint, other_id bigint")
    monkeypatch.setattr(
        jaccard_join._GroupedSimilarityJoin,
        "_pairs_with_pivots",
        lambda _: empty_pairs_df,
    )
    deduplicated_df = drop_near_duplicates(
        make_documents_df(
            spark, [(n, mutate_text(rng, base_text)) for n in range(1000)]
        )
    )
    assert values(deduplicated_df, "doc_id", by="doc_id") == [0]
    assert sum(examined) < 25_000


def test_keeps_null_ids_and_empty_texts_and_removes_duplicate_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "c"),
        (3, "c"),
        (None, "c"),
        (4, ""),
        (5, ""),
    ]
    rows += [(6, "d"), (6, "e"), (6, "e"), (3, "c")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "node", "group", "size", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", by="doc_id") == [None, 1, 4, 5, 6, 6]


def test_shingle_frequencies_are_summed_across_partitions(spark):
    texts = [
        "again " * 70_000,
        "often " * 300,
        "",
        *(generate_text(Random(seed), 40) for seed in range(20)),
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts))).repartition(3)
    frequencies = shingle_sets.Shingling(3, Fraction(9, 10)).frequencies(docs_df)
    hashes = shingle_hashes(pa.array(texts), 3).values.tolist()
    expected = Counter((value >> 32) % len(frequencies) for value in hashes)
    assert {
        bucket: frequencies[bucket] for bucket in np.flatnonzero(frequencies)
    } == expected


def test_stripe_encoding_skips_zero_counters_and_saturates_large_counts():
    stripes = np.zeros((4, shingle_sets._COUNTERS_PER_STRIPE), np.uint64)
    stripes[1, [0, -1]], stripes[2, 5], stripes[3, 9] = 255, 256, 1 << 40
    encoded = list(shingle_sets._encode_stripes(dict(enumerate(stripes))))
    assert [len(batch["counts"][0].as_py()) for batch in encoded] == [2, 2, 4]
    stripe_ids, decoded = zip(*shingle_sets._decode_stripes(encoded))
    assert stripe_ids == (1, 2, 3)
    assert np.array_equal(decoded, np.minimum(stripes[1:], 2**32 - 1))


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_finds_connected_components_across_tasks(spark):
    rng = Random(11)
    chain = rng.sample(range(1000, 9000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(500, 700)),
        (7, 7),
    ]
    edges += [tuple(rng.sample(range(300), 2)) for _ in range(150)]
    edges_df = create_local_df(spark, edges, "one bigint, other bigint")
    with Workspace(spark, "test") as workspace:
        actual = sorted(
            connected_components(edges_df, workspace, links_per_task=100).collect()
        )
    expected = components({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_jaccard_classes_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.JACCARD_CLASSES, medium_dir)
    assert_tables_equal(queries.jaccard_classes(spark, medium_dir), expected)
