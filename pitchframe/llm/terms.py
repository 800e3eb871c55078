"""Term extraction and TF-IDF vectors over the full vocabulary of a corpus.

A word is a lowercased run of letters and digits in any script. Its terms are the word itself and,
if it is long enough, its stem (the first five bytes), which lets rare word forms match related
ones. Each term is identified by a 64-bit hash and has its own dimension.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.batches import rechunk_batches, make_struct_array
from pitchframe.llm.ragged import RaggedArray, lengths_to_offsets
from pitchframe.llm.words import classify_characters, span_hashes, find_word_spans
from pitchframe.operators.joins import join_skewed_summary

STEM_BYTES = 5
TERM_LIST_SCHEMA = "array<struct<term: bigint, uses: int>>"


class TermCounts(NamedTuple):
    """Sparse term counts: ``holds`` indexes the distinct ``terms`` per text, with counts in ``uses``."""

    terms: np.ndarray
    holds: RaggedArray
    uses: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TermCounts:
        """Compute the term frequencies of each text."""
        words, terms = _extract_words_and_terms(texts)
        term_ids, unique_terms = pd.factorize(terms.values)
        occurrences = words.expand(terms.with_values(term_ids))
        keys, frequencies = np.unique(
            occurrences.row_numbers() << 32 | occurrences.values, return_counts=True
        )
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        return cls(
            unique_terms,
            RaggedArray(keys & 0xFFFFFFFF, offsets),
            frequencies.astype(np.int32),
        )

    @classmethod
    def of_lists(cls, column: pa.ChunkedArray) -> TermCounts:
        """Deserialize the output of ``to_lists``."""
        terms, frequencies = map(np.asarray, pc.list_flatten(column).flatten())
        term_ids, unique_terms = pd.factorize(terms)
        return cls(
            unique_terms,
            RaggedArray(term_ids, lengths_to_offsets(pc.list_value_length(column))),
            frequencies,
        )

    def take(self, row_indices: np.ndarray) -> TermCounts:
        """Return the counts for the texts at ``row_indices``, in that order."""
        positions = self.holds.places(row_indices).values
        return TermCounts(
            self.terms, self.holds.take(row_indices), self.uses[positions]
        )

    def only(self, term_mask: np.ndarray) -> TermCounts:
        """Filter the counts to the terms selected by ``term_mask``."""
        positions = np.flatnonzero(term_mask[self.holds.values])
        term_ids = RaggedArray(
            self.holds.values[positions], np.searchsorted(positions, self.holds.offsets)
        )
        return TermCounts(self.terms, term_ids, self.uses[positions])

    def to_lists(self) -> pa.Array:
        """Serialize the counts as one ``TERM_LIST_SCHEMA`` list per text."""
        entries = make_struct_array(term=self.terms[self.holds.values], uses=self.uses)
        return self.holds.with_values(entries).to_lists()


def compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the rows whose ``text`` contains each ``term``, overall and among ``marked`` rows."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            terms, term_ids, _ = TermCounts.of_texts(batch["text"])
            marked_term_ids = term_ids.take(np.flatnonzero(batch["marked"]))
            counts = [
                np.bincount(rows.values, minlength=len(terms))
                for rows in (term_ids, marked_term_ids)
            ]
            yield pa.record_batch([terms, *counts], ["term", "holders", "marked"])

    schema = "term bigint, holders bigint, marked bigint"
    partial_counts = docs.select("text", "marked").mapInArrow(count_documents, schema)
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def inverse_document_frequency(doc_frequency: Column, num_docs: int) -> Column:
    """Return the smoothed IDF of a term found in ``doc_frequency`` of ``num_docs`` documents."""
    return 1 + F.log((1 + num_docs) / (1 + doc_frequency))


class TermVectors(NamedTuple):
    """L2-normalized sparse text vectors whose ``dimensions`` index the broadcast terms.

    ``norms`` holds the norms before normalization and does not yet include the ``rare`` terms.
    """

    dimensions: RaggedArray
    values: np.ndarray
    norms: np.ndarray
    rare: TermCounts


@dataclass(frozen=True)
class BroadcastTermWeights:
    """A bounded subset of the term weights that is broadcast to every task."""

    terms: pd.Index
    weights: np.ndarray

    def vectors(self, counts: TermCounts) -> TermVectors:
        """Build normalized vectors, scoring each term as ``1 + ln(tf)`` times its weight."""
        weight_indices = self.terms.get_indexer(counts.terms)
        _, term_ids, frequencies = counts.only(weight_indices >= 0)
        dimensions = term_ids.with_values(weight_indices[term_ids.values])
        values = (1 + np.log(frequencies)) * self.weights[dimensions.values]
        norms = np.sqrt(term_ids.with_values(values**2).sums())
        values /= np.repeat(norms, term_ids.lengths)
        return TermVectors(dimensions, values, norms, counts.only(weight_indices < 0))


@dataclass(frozen=True)
class TermWeights:
    """A ``table`` of every corpus ``term`` with its document frequency (``holders``) and ``weight``.

    The table grows with the corpus, so only frequent terms, which would be hot join keys, are
    broadcast. Rare terms are joined instead. Out-of-vocabulary terms get ``unseen_weight``.
    """

    table: DataFrame
    unseen_weight: Column

    def at_hand(
        self, required_terms: pd.Index, max_frequent_terms: int
    ) -> BroadcastTermWeights:
        """Collect weights for ``required_terms`` and at most ``max_frequent_terms`` top terms."""
        magnitude = F.floor(4 * F.log2("holders")).alias("magnitude")
        histogram = self.table.groupBy(magnitude).count().toArrow()
        magnitudes, counts = histogram.sort_by([("magnitude", "descending")]).columns
        cutoff = magnitudes.to_numpy()[
            np.cumsum(counts.to_numpy()) > max_frequent_terms
        ].max(initial=-1)

        @F.arrow_udf("boolean")
        def is_required(terms: pa.Array) -> pa.Array:
            return pa.array(required_terms.get_indexer(terms.to_numpy()) >= 0)

        selected = self.table.where((magnitude > int(cutoff)) | is_required("term"))
        terms, weights = map(
            np.asarray, selected.select("term", "weight").toArrow().columns
        )
        order = np.argsort(terms)
        return BroadcastTermWeights(pd.Index(terms[order]), weights[order])

    def with_whole_norm(self, docs: DataFrame, id_col: str) -> DataFrame:
        """Add ``whole_norm`` to materialized rows from their ``TermVectors`` ``norm`` and ``rare`` terms."""
        rare_terms = docs.select(id_col, F.inline("rare"))
        tf_idf = (1 + F.log("uses")) * F.coalesce("weight", self.unseen_weight)
        weighted_terms = join_skewed_summary(rare_terms, self.table, "term", how="left")
        sums_of_squares = weighted_terms.groupBy(id_col).agg(
            F.sum(tf_idf * tf_idf).alias("squares")
        )
        full_norm = F.sqrt(
            F.col("norm") * F.col("norm") + F.coalesce("squares", F.lit(0.0))
        )
        return (
            docs.join(sums_of_squares, id_col, "left")
            .withColumn("whole_norm", full_norm)
            .drop("squares")
        )


def _is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _extract_words_and_terms(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the word IDs of each text and the term hashes of each word ID."""
    utf8 = RaggedArray.of_bytes(pc.utf8_lower(texts))
    words, lengths = find_word_spans(
        utf8, classify_characters(utf8.values, _is_word_character).view(bool)
    )
    word_ids, hashes = pd.factorize(span_hashes(utf8.values, words.values, lengths))
    occurrence_indices = np.empty(len(hashes), np.int64)
    occurrence_indices[word_ids] = np.arange(len(word_ids))
    starts = words.values[occurrence_indices]
    lengths = lengths[occurrence_indices]
    # Invert the hash to distinguish a stem from a word with the same spelling.
    stems = ~span_hashes(utf8.values, starts, np.minimum(lengths, STEM_BYTES))
    term_mask = lengths[:, None] >= (1, STEM_BYTES)
    terms = np.column_stack([hashes, stems])[term_mask].view(np.int64)
    return words.with_values(word_ids), RaggedArray(
        terms, lengths_to_offsets(term_mask.sum(axis=1))
    )
