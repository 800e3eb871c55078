"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

Every term in a text has its own dimension, with a value of ``1 + ln(tf)`` times the term weight.
The weight is the term's corpus-wide IDF times an emphasis factor. Abuse is often a few words in a
long text, so with IDF alone the nearest neighbours would merely share a topic. The emphasis is 1
for an ordinary term and grows with its association with toxic examples. It never removes a term.

Neighbours are retrieved from a block-max index and combined in a distance-weighted vote, which
Platt scaling converts to a probability.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.batches import make_batch_udf, make_struct_array, whole_text
from pitchframe.llm.block_max import BlockMaxIndex
from pitchframe.llm.storage import broadcast_if_small
from pitchframe.llm.terms import (
    TERM_LIST_SCHEMA,
    TermCounts,
    TermWeights,
    BroadcastTermWeights,
    inverse_document_frequency,
    compute_document_frequencies,
)
from pitchframe.sources.workspace import Workspace

# Added to a neighbour's cosine distance so that an exact match does not dominate the vote.
DISTANCE_SMOOTHING = 0.05
# Z-score for the upper bound on the clean fraction of the examples that contain a term.
EMPHASIS_PRIOR_STRENGTH = 2.0
# Large enough for a few strongly toxic terms to outweigh a long text, while noisy ones gain little.
EMPHASIS_EXPONENT = 2.5

_EVIDENCE_SCHEMA = "array<struct<doc_id: bigint, toxic: int, cosine: double>>"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for fitting a toxicity model.

    At most ``most_examples`` labelled documents are sampled by a hash of their id. The whole sample
    is used for term emphasis and calibration. Toxic and clean examples are added to the index
    alternately, each with all its terms, up to a budget of ``most_postings``.

    A term found in many toxic examples and no clean ones is weighted up to ``most_emphasis`` times
    its IDF; 1 gives plain TF-IDF. ``common_terms`` does not affect results: it sets how many terms
    outside the index have their weights broadcast rather than joined.
    """

    neighbours: int = 7
    most_examples: int = 20_000
    most_postings: int = 1_000_000
    most_emphasis: float = 300.0
    common_terms: int = 500_000


@dataclass(frozen=True)
class IndexedExamples:
    """The examples' row-aligned ``ids``, ``labels`` and vectors, broadcast to every task."""

    ids: np.ndarray
    labels: np.ndarray
    weights: BroadcastTermWeights
    index: BlockMaxIndex

    @contextmanager
    def search(self, texts: DataFrame, k: int) -> Iterator[Column]:
        """Yield a column of the ``k`` ``nearest`` examples, ``norm`` and ``rare`` terms per ``text``.

        Rare terms occur in no indexed example, so they do not affect the ranking. They do add to
        the text's full norm, for which the cosines must still be rescaled. The column is only valid
        inside the ``with`` block, because the broadcast index is destroyed on exit.
        """
        payload = self.ids, self.labels, vars(self.weights), vars(self.index)
        broadcast = texts.sparkSession.sparkContext.broadcast(payload)

        def search_examples(texts: pa.Array) -> pa.Array:
            ids, labels, weights, index = broadcast.value
            vectors = BroadcastTermWeights(**weights).vectors(
                TermCounts.of_texts(texts)
            )
            rows, cosines = BlockMaxIndex(**index).nearest(
                vectors.dimensions, vectors.values, k
            )
            matches = make_struct_array(
                doc_id=ids[rows.values], toxic=labels[rows.values], cosine=cosines
            )
            nearest = rows.with_values(matches).to_lists()
            return make_struct_array(
                nearest=nearest, norm=vectors.norms, rare=vectors.rare.to_lists()
            )

        schema = f"nearest {_EVIDENCE_SCHEMA}, norm double, rare {TERM_LIST_SCHEMA}"
        try:
            yield make_batch_udf(search_examples, schema)(whole_text("text"))
        finally:
            broadcast.destroy()


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, indexed examples, and the ``slope`` and ``intercept`` for Platt scaling.

    The weights table is stored under ``spark.checkpoint.dir`` and must exist while the model is used.
    """

    weights: TermWeights
    examples: IndexedExamples
    neighbours: int
    slope: float = 0.0
    intercept: float = -math.inf

    def evidence(self, texts: DataFrame, k: int, workspace: Workspace) -> DataFrame:
        """Return the ``key`` of each row and the ``k`` examples nearest to its ``text``."""
        with self.examples.search(texts, k) as search_result:
            rows = texts.withColumns(
                {"row": F.monotonically_increasing_id(), "found": search_result}
            )
            results = workspace.store(rows.select("row", "key", "found.*"))

        def rescale_cosine(example: Column) -> Column:
            cosine = example["cosine"] * F.col("norm") / F.col("whole_norm")
            return example.withField("cosine", F.least(F.round(cosine, 12), F.lit(1.0)))

        evidence = F.transform("nearest", rescale_cosine).alias("evidence")
        return self.weights.with_whole_norm(results, "row").select("key", evidence)

    def score(self, evidence: Column | str) -> Column:
        """Return the probability that a text is toxic, given its nearest examples."""
        return 1 / (1 + F.exp(-(self.slope * weighted_vote(evidence) + self.intercept)))


def weighted_vote(evidence: Column | str) -> Column:
    """Return the distance-weighted fraction of toxic neighbours, or 0 without neighbours."""

    def sum_weights(neighbours: Column | str) -> Column:
        weights = F.transform(
            neighbours, lambda x: x["cosine"] / (1 - x["cosine"] + DISTANCE_SMOOTHING)
        )
        return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)

    toxic = F.filter(evidence, lambda example: example["toxic"] == 1)
    return F.coalesce(
        F.try_divide(sum_weights(toxic), sum_weights(evidence)), F.lit(0.0)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose integer id has a ``toxic`` label of 0 or 1 in ``labels``.

    Document frequencies are computed for all terms over all rows of ``docs``. Null ids and other
    label values are ignored. Examples are deduplicated by text, and an id or text with conflicting
    labels is treated as toxic. Unless both classes are present (an empty table has neither), a
    warning is logged and the model scores every text 0.
    """
    corpus = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), whole_text(text_col).alias("text")
    )
    binary_labels = labels.select(
        F.col(id_col).alias("doc_id"), F.col("toxic").cast("int")
    )
    binary_labels = binary_labels.where(F.col("toxic").isin(0, 1))
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        examples = workspace.store(
            _sample_examples(corpus, binary_labels, settings.most_examples)
        )
        toxic_fraction = examples.agg(F.avg("toxic")).first()[0] or 0.0
        emphasis = _compute_term_emphasis(
            examples, toxic_fraction, settings.most_emphasis
        )
        weights = _compute_term_weights(corpus, emphasis, workspace)
        indexed = _build_example_index(
            _select_examples_within_budget(examples, settings.most_postings),
            weights,
            settings,
        )
        model = ToxicityModel(weights, indexed, settings.neighbours)
        if toxic_fraction in (0, 1):
            _log.warning(
                "the labelled examples show no sign of toxicity; every score will be 0"
            )
            return model
        return _calibrate_model(model, examples, workspace)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if score >= 0.5) and ``evidence`` (neighbours, nearest first).

    The score depends only on the full text. The id may be null and is only used to spread duplicate
    texts across partitions. A null, empty or wordless text gets no evidence and the lowest score.
    Ties between neighbours are broken deterministically. Duplicate rows are preserved, empty input
    gives empty output, and other columns pass through unless a new column overwrites them.
    """
    key = _row_key(id_col, text_col)
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
        evidence = model.evidence(texts, model.neighbours, workspace).dropDuplicates(
            ["key"]
        )
        scored = workspace.keep(evidence.withColumn("score", model.score("evidence")))
    # Name the join key after an output column so that it cannot collide with the caller's columns.
    keyed = docs.withColumn("predicted", key).drop("score", "evidence")
    joined = keyed.join(scored.withColumnRenamed("key", "predicted"), "predicted").drop(
        "predicted"
    )
    return joined.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_toxicity`` scores below 0.5, unchanged."""
    key = _row_key(docs[id_col], docs[text_col])
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
        evidence = model.evidence(texts, model.neighbours, workspace)
        toxic_keys = workspace.keep(
            evidence.where(model.score("evidence") >= 0.5).select("key").distinct()
        )
    return docs.join(
        broadcast_if_small(toxic_keys), key == toxic_keys["key"], "left_anti"
    )


def _row_key(doc_id: Column | str, text: Column | str) -> Column:
    return F.struct(F.xxhash64(doc_id).alias("id"), F.xxhash64(text).alias("text"))


def _sample_examples(
    corpus: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    matched_labels = labels.join(corpus.select("doc_id"), "doc_id", "left_semi")
    doc_labels = matched_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    by_text = corpus.join(F.broadcast(sampled), "doc_id").groupBy("text")
    return by_text.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))


def _compute_term_emphasis(
    examples: DataFrame, toxic_fraction: float, max_emphasis: float
) -> DataFrame:
    """Return the terms whose ``emphasis`` is above 1.

    Emphasis is a power of the ratio between the clean fraction of all examples and that of examples
    containing the term. The latter uses the Wilson upper bound to discount terms with low support.
    """
    frequencies = compute_document_frequencies(
        examples.withColumn("marked", F.col("toxic") == 0)
    )
    doc_freq = F.col("holders")
    clean_freq = F.col("marked")
    margin = EMPHASIS_PRIOR_STRENGTH * F.sqrt(
        clean_freq * (doc_freq - clean_freq) / doc_freq + EMPHASIS_PRIOR_STRENGTH**2 / 4
    )
    upper_bound = (clean_freq + EMPHASIS_PRIOR_STRENGTH**2 / 2 + margin) / (
        doc_freq + EMPHASIS_PRIOR_STRENGTH**2
    )
    emphasis = F.least(
        ((1 - toxic_fraction) / upper_bound) ** EMPHASIS_EXPONENT, F.lit(max_emphasis)
    )
    return frequencies.select("term", emphasis.alias("emphasis")).where("emphasis > 1")


def _compute_term_weights(
    corpus: DataFrame, emphasis: DataFrame, workspace: Workspace
) -> TermWeights:
    doc_count = corpus.count()
    terms = compute_document_frequencies(
        corpus.withColumn("marked", F.lit(False))
    ).join(emphasis, "term", "left")
    idf = inverse_document_frequency(F.col("holders"), doc_count)
    weight = (idf * F.coalesce("emphasis", F.lit(1.0))).alias("weight")
    table = workspace.keep(terms.select("term", "holders", weight))
    return TermWeights(table, inverse_document_frequency(F.lit(0), doc_count))


def _select_examples_within_budget(examples: DataFrame, max_postings: int) -> pa.Table:
    """Collect examples and their ``terms`` up to ``max_postings``, alternating between classes."""

    def count_terms(texts: pa.Array) -> pa.Array:
        return TermCounts.of_texts(texts).to_lists()

    def count_postings(texts: pa.Array) -> pa.Array:
        return pa.array(TermCounts.of_texts(texts).holds.lengths)

    hashed = examples.withColumn("draw", F.xxhash64("doc_id", "text"))
    postings = make_batch_udf(count_postings, "bigint")("text").alias("postings")
    # Safe to collect to the driver: three numbers per example, and the sample size is bounded.
    sizes = (
        hashed.select("draw", "toxic", postings).toArrow().sort_by("draw").to_pandas()
    )
    sizes = sizes[sizes.postings <= max_postings / 2]
    interleaved = sizes.assign(turn=sizes.groupby("toxic").cumcount()).sort_values(
        ["turn", "toxic"]
    )
    hashes = interleaved.draw[interleaved.postings.cumsum() <= max_postings]
    selected_keys = examples.sparkSession.createDataFrame(pa.table({"draw": hashes}))
    terms = make_batch_udf(count_terms, TERM_LIST_SCHEMA)("text").alias("terms")
    selected = hashed.join(F.broadcast(selected_keys), "draw", "left_semi")
    return selected.select("draw", "doc_id", "toxic", terms).toArrow()


def _build_example_index(
    examples: pa.Table, weights: TermWeights, settings: ToxicitySettings
) -> IndexedExamples:
    ids, labels, hashes = (
        np.array(examples[name]) for name in ("doc_id", "toxic", "draw")
    )
    counts = TermCounts.of_lists(examples["terms"])
    # Sort by label, language and length to keep the block-max bounds tight.
    order = np.lexsort(
        (hashes, counts.holds.lengths, _get_language_proxy_terms(counts), labels)
    )
    counts = counts.take(order)
    broadcast_weights = weights.at_hand(pd.Index(counts.terms), settings.common_terms)
    vectors = broadcast_weights.vectors(counts)
    index = BlockMaxIndex.build(
        vectors.dimensions, vectors.values, len(broadcast_weights.terms)
    )
    return IndexedExamples(ids[order], labels[order], broadcast_weights, index)


def _get_language_proxy_terms(counts: TermCounts) -> list[int]:
    """Return each text's top term by term frequency times document frequency, a language proxy."""
    terms, doc_terms, term_freqs = counts
    term_scores = doc_terms.with_values(
        term_freqs * np.bincount(doc_terms.values)[doc_terms.values]
    )
    top_terms = (
        terms[indices[scores == scores.max(initial=0)]]
        for indices, scores in zip(doc_terms, term_scores)
    )
    return [max(candidates, default=0) for candidates in top_terms]


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, workspace: Workspace
) -> ToxicityModel:
    """Fit Platt scaling on the examples' leave-one-out votes."""
    texts = examples.select(F.struct("doc_id", "toxic").alias("key"), "text")
    other_examples = F.filter(
        "evidence", lambda example: example["doc_id"] != F.col("key.doc_id")
    )
    evidence = model.evidence(texts, model.neighbours + 1, workspace)
    labelled_votes = evidence.select(
        weighted_vote(F.slice(other_examples, 1, model.neighbours)), "key.toxic"
    )
    votes, labels = map(np.asarray, labelled_votes.toArrow().columns)
    order = np.lexsort((labels, votes))
    slope, intercept = fit_platt_scaling(votes[order], labels[order] == 1)
    return replace(model, slope=slope, intercept=intercept)


def fit_platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept, using Platt's smoothed targets to keep them finite."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(200):
        fitted = np.exp(-np.logaddexp(0, -inputs @ coefficients))
        hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        coefficients += step / max(1.0, np.abs(inputs @ step).max())
        if np.abs(inputs @ step).max() < 1e-9:
            return float(coefficients[0]), float(coefficients[1])
    raise ArithmeticError("the calibration of the votes did not converge")
