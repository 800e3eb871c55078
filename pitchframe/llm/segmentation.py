"""N-best SentencePiece encoding and decoding of full texts.

A segmentation's score is the sum of its pieces' log probabilities. Text is split into words at
boundaries that no piece can span: at spaces, and between characters that are not adjacent in any
piece, which also handles scripts written without spaces. The text's lattice is therefore a chain of
word lattices, and each distinct word is solved once per batch. Alternative segmentations differ
from the best path only in the words with the smallest margin to their second-best path, so only
those words need the A* search in ``lattice``.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pitchframe.llm.batches import make_batch_udf, make_struct_array, whole_text
from pitchframe.llm.lattice import Lattice, PieceTrie
from pitchframe.llm.ragged import RaggedArray, lengths_to_offsets

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
# Out-of-vocabulary characters score this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_SCHEMA = """
    piece_ids array<int>, score double, alternatives array<struct<
        score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>
"""


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. The library is only used to load the model and normalize text."""

    normalizer: SentencePieceProcessor
    trie: PieceTrie
    unjoined: np.ndarray
    surfaces: RaggedArray
    byte_ids: list[int]
    unknown_id: int
    adds_leading_space: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file.

        Unigram models store log probabilities. BPE models store merge ranks, which are not
        additive, so they are converted to log probabilities using Zipf's law. The best path is then
        a valid encoding for that vocabulary, but often differs from the result of greedy merging.
        """
        processor = SentencePieceProcessor(model_file=path)
        vocab, byte_ids, surfaces = {}, [], []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_unknown(piece_id) or processor.is_control(piece_id):
                surfaces.append(
                    _UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    vocab[piece] = piece_id
        if any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
            for piece in vocab
        ):
            raise ValueError(f"{path} has pieces that span several words")

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(processor))]
        )
        usable_ids = np.array(list(vocab.values()))
        if (scores == scores.round()).all():
            scores[usable_ids] = _zipf_log_probabilities(scores[usable_ids])
        return cls(
            processor,
            PieceTrie.build(
                vocab, scores, scores[usable_ids].min() - _FALLBACK_PENALTY
            ),
            _build_split_table(vocab),
            RaggedArray.of_bytes(pa.array(surfaces)),
            sorted(byte_ids, key=surfaces.__getitem__),
            processor.unk_id(),
            processor.normalize("a").startswith(WORD_BOUNDARY_MARKER),
        )

    def encode(self, texts: pa.Array, n_best: int) -> pa.Array:
        """Return the best segmentation of each text, with alternatives stored as edits to it."""
        words, word_code_points = self._words(texts)
        lattice = Lattice(word_code_points, self.trie)
        pieces, code_points = lattice.best_paths()
        word_scores = pieces.with_values(self.trie.scores[pieces.values]).sums()
        word_piece_ids = self._with_fallbacks_spelt(pieces, code_points)
        piece_counts = word_piece_ids.lengths

        @cache
        def get_word_alternatives(word_index: int) -> list[tuple[float, list[int]]]:
            paths = islice(lattice.paths(word_index), 1, n_best)
            return [
                (loss, [i for edge in path for i in self._ids(*edge)])
                for loss, path in paths
            ]

        def get_text_alternatives(
            word_indices: np.ndarray, score: float
        ) -> list[tuple]:
            starts = lengths_to_offsets(piece_counts[word_indices])
            beam = [(0.0, [])]
            for position in _smallest_k_indices(
                lattice.margins[word_indices], n_best - 1
            ):
                span = int(starts[position]), int(piece_counts[word_indices[position]])
                candidates = [
                    (loss + word_loss, [*edits, (*span, ids)])
                    for loss, edits in beam
                    for word_loss, ids in get_word_alternatives(word_indices[position])
                ]
                beam = heapq.nsmallest(n_best, beam + candidates)
            return [(score - loss, edits) for loss, edits in beam[1:]]

        scores = words.with_values(word_scores[words.values]).sums()
        return make_struct_array(
            piece_ids=words.expand(word_piece_ids).to_lists(),
            score=scores,
            alternatives=pa.array(
                map(get_text_alternatives, words, scores.tolist()), _ALTERNATIVES_TYPE
            ),
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = RaggedArray.of_lists(piece_ids, missing=self.unknown_id)
        in_vocab = (ids.values >= 0) & (ids.values < len(self.surfaces))
        surfaces = self.surfaces.to_binary().take(
            np.where(in_vocab, ids.values, self.unknown_id)
        )
        utf8 = RaggedArray.of_bytes(surfaces)
        prefix = WORD_BOUNDARY_MARKER if self.adds_leading_space else ""
        texts = [
            text.tobytes()
            .decode(errors="replace")
            .removeprefix(prefix)
            .replace(WORD_BOUNDARY_MARKER, " ")
            for text in RaggedArray(utf8.values, utf8.offsets[ids.offsets])
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(piece_ids.is_null()))

    def _words(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return each normalized text as word indices, and each distinct word as code points."""
        normalized = map(self.normalizer.normalize, texts.cast(pa.binary()).to_pylist())
        utf8 = RaggedArray.of_bytes(pa.array(normalized, pa.binary()))
        marker = WORD_BOUNDARY_MARKER.encode()
        starts = np.flatnonzero(utf8.values == marker[0])
        starts = starts[
            (utf8.values[starts + 1] == marker[1])
            & (utf8.values[starts + 2] == marker[2])
        ]
        is_boundary = np.zeros(len(utf8.values) + 1, bool)
        is_boundary[starts] = True
        is_boundary[starts + len(marker)] = False
        is_boundary[1:-1] |= self.unjoined[utf8.values[:-1], utf8.values[1:]]
        is_boundary[utf8.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(RaggedArray(utf8.values, boundaries).to_binary())
        distinct_words = encoded.dictionary.cast(pa.string())
        utf32 = (
            RaggedArray.of_bytes(distinct_words)
            .values.tobytes()
            .decode()
            .encode("utf-32-le")
        )
        return (
            RaggedArray(
                encoded.indices.to_numpy(), np.searchsorted(boundaries, utf8.offsets)
            ),
            RaggedArray(
                np.frombuffer(utf32, np.int32),
                lengths_to_offsets(pc.utf8_length(distinct_words).to_numpy()),
            ),
        )

    def _ids(self, piece_id: int, code_point: int) -> list[int]:
        """Return the ids for one lattice edge, using byte fallback if the vocabulary has it."""
        if piece_id != self.trie.fallback:
            return [piece_id]
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[byte] for byte in chr(code_point).encode()]

    def _with_fallbacks_spelt(
        self, pieces: RaggedArray, code_points: np.ndarray
    ) -> RaggedArray:
        fallback_id = self.trie.fallback
        lookup_indices = pieces.values.astype(np.int64)
        oov_code_points, inverse = np.unique(
            code_points[lookup_indices == fallback_id], return_inverse=True
        )
        lookup_indices[lookup_indices == fallback_id] += inverse
        oov_ids = pa.array(
            [self._ids(fallback_id, cp) for cp in oov_code_points], pa.list_(pa.int32())
        )
        vocab_ids = RaggedArray(
            np.arange(fallback_id, dtype=np.int32), np.arange(fallback_id + 1)
        )
        return pieces.with_values(lookup_indices).expand(
            RaggedArray.stack([vocab_ids, RaggedArray.of_lists(oov_ids)])
        )


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Flag pairs ``[a, b]`` where byte ``b`` starts a character and no piece contains ``ab``."""
    can_split = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
    for piece in pieces:
        for pair in pairwise(piece.encode()):
            can_split[pair] = False
    return can_split


def _zipf_log_probabilities(scores: np.ndarray) -> np.ndarray:
    ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
    return -np.log(ranks * (1 / ranks).sum())


def _smallest_k_indices(values: np.ndarray, k: int) -> list[int]:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if k >= len(values):
        return list(range(len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return sorted(
        candidates[np.argsort(values[candidates], kind="stable")[:k]].tolist()
    )


def encode_n_best(
    docs_df: DataFrame, model: PieceModel, n_best: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add the ``n_best`` segmentations of each full text, without a shuffle.

    ``piece_ids`` and ``score`` describe the best segmentation. ``alternatives`` holds up to
    ``n_best - 1`` others, best first, each as a ``score`` and the ``edits`` to apply to the best
    one; use ``expand_segmentations`` to get their full ids. Tie-breaking depends only on the text.

    Null or empty text yields no pieces, a score of 0 and no alternatives. Duplicate rows are
    preserved, empty input gives empty output, and other columns pass through unless an output
    column of the same name overwrites them.
    """
    if n_best < 1:
        raise ValueError("at least one segmentation must be asked for")

    def segment_texts(texts: pa.Array) -> pa.Array:
        return model.encode(texts, n_best)

    encoding = make_batch_udf(segment_texts, _ENCODING_SCHEMA)(whole_text(text_col))
    output_cols = ("piece_ids", "score", "alternatives")
    return docs_df.withColumn("piece_ids", encoding).withColumns(
        {name: F.col("piece_ids")[name] for name in output_cols}
    )


def expand_segmentations(piece_ids: Column, alternatives: Column) -> Column:
    """Return the full piece ids of every segmentation from ``encode_n_best``, best first."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column) -> Column:
        return F.aggregate(F.reverse(alternative["edits"]), piece_ids, apply_edit)

    return F.concat(F.array(piece_ids), F.transform(alternatives, expand_alternative))


def decode(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode a list of piece ids to text, returning null for a null list.

    Every segmentation of a text decodes to its normalized form. As in SentencePiece, a literal
    U+2581 decodes to a space and control ids produce no text. Null and out-of-range ids decode to
    the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    return make_batch_udf(model.decode, "string")(piece_ids)
