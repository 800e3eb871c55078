"""Pack documents into training sequences, ordered by a space-filling curve.

Documents are tokenized once, mapped to a Hilbert curve by content and concatenated in curve order.
Splitting the token stream every ``length`` tokens fills every sequence except the last and groups
similar documents together. The layout depends only on the input rows, not on the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.batches import make_batch_udf, make_struct_array, whole_text
from pitchframe.llm.byte_pairs import BytePairModel
from pitchframe.llm.hilbert import MAX_KEY_BITS, HilbertCurve
from pitchframe.llm.ordering import with_range_bucket
from pitchframe.llm.ragged import RaggedArray, lengths_to_offsets, ragged_arange
from pitchframe.sources.workspace import Workspace

# Duplicate documents share a key. A salt in a double's spare bits spreads them over many ranges.
_NUM_SALTS = 1 << 53 - MAX_KEY_BITS
_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_along_curve(
    docs: DataFrame,
    model: BytePairModel,
    length: int = 1024,
    eos_id: int = 0,
    curve: HilbertCurve = HilbertCurve(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens, and return one row per piece.

    Each document is encoded as its token ids followed by ``eos_id``. A piece is the part of a
    document within one sequence. It has ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id`` and ``offset`` (both zero-based, without gaps),
    ``curve_key`` and ``token_ids`` (little-endian uint32).

    A null or empty text encodes to just ``eos_id``, and a long text spans consecutive sequences.
    Every row is packed, even if its id is null or duplicated. Documents with the same key are
    ordered by a hash of their id. Other columns are ignored, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    # Store and shuffle token ids in the smallest dtype that fits them.
    storage_dtype = np.min_scalar_type(max(model.size - 1, eos_id))

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        values = np.insert(ids.values.astype(storage_dtype), ids.offsets[1:], eos_id)
        with_eos = RaggedArray(values, lengths_to_offsets(ids.lengths + 1))
        return make_struct_array(
            curve_key=curve.keys(ids),
            doc_tokens=with_eos.lengths,
            ids=with_eos.to_binary(),
        )

    def split_ids(documents: pa.Array, positions: pa.Array) -> pa.Array:
        id_bytes = RaggedArray.of_bytes(documents)
        ids = id_bytes.values.view(storage_dtype).astype(_TOKEN_ID_DTYPE)
        return _split_at_sequence_boundaries(
            RaggedArray(ids, id_bytes.offsets // storage_dtype.itemsize),
            positions.to_numpy(),
            length,
        )

    tokenize_udf = make_batch_udf(
        tokenize, "curve_key bigint, doc_tokens bigint, ids binary"
    )
    tokenized = docs.select(
        F.col(id_col).alias("doc_id"), tokenize_udf(whole_text(text_col)).alias("t")
    )
    with Workspace(docs.sparkSession, "packing") as workspace:
        positioned = _with_token_position(
            workspace.keep(tokenized.select("doc_id", "t.*"))
        )
    pieces = make_batch_udf(split_ids, "array<binary>")("ids", "position")
    return _explode_pieces(positioned, pieces, length)


def _with_token_position(tokenized: DataFrame) -> DataFrame:
    """Add ``position``, the document's global token offset in curve order."""
    salted_key = F.col("curve_key") * _NUM_SALTS + F.pmod(
        F.xxhash64("doc_id"), F.lit(_NUM_SALTS)
    )
    bucketed = with_range_bucket(tokenized, salted_key)

    def sum_preceding_tokens(window):
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("doc_tokens").over(running_window) - F.col("doc_tokens")

    # A global window is safe here: there is one row per range, and the range count is bounded.
    totals = bucketed.groupBy("range").agg(F.sum("doc_tokens").alias("doc_tokens"))
    range_offsets = totals.select(
        "range", sum_preceding_tokens(Window.orderBy("range")).alias("origin")
    )
    local_offset = sum_preceding_tokens(
        Window.partitionBy("range").orderBy(salted_key, "doc_id", "ids")
    )
    joined = bucketed.join(F.broadcast(range_offsets), "range")
    return joined.withColumn("position", F.col("origin") + local_offset)


def _split_at_sequence_boundaries(
    ids: RaggedArray, positions: np.ndarray, length: int
) -> pa.Array:
    """Split each document's token ids into a list of pieces at sequence boundaries."""
    seq_offsets = positions % length
    piece_indices = ragged_arange(
        np.zeros_like(seq_offsets), (seq_offsets + ids.lengths - 1) // length + 1
    )
    rows = piece_indices.row_numbers()
    starts = ids.offsets[rows] + np.maximum(
        piece_indices.values * length - seq_offsets[rows], 0
    )
    pieces = RaggedArray(ids.values, np.append(starts, ids.offsets[-1]))
    return pa.ListArray.from_arrays(
        pa.array(piece_indices.offsets, pa.int32()), pieces.to_binary()
    )


def _explode_pieces(positioned: DataFrame, pieces: Column, length: int) -> DataFrame:
    """Explode each document's ``pieces`` into one row per piece.

    Each row holds only its own token ids. Carrying all of the document's ids would make the output
    size quadratic in document length.
    """
    exploded = positioned.select("*", F.posexplode(pieces).alias("number", "token_ids"))
    sequence_id = F.expr(f"position div {length}") + F.col("number")
    position = F.col("position")
    sequence_start = sequence_id * length
    piece_start = F.greatest(position, sequence_start)
    piece_end = F.least(position + F.col("doc_tokens"), sequence_start + length)
    return exploded.select(
        "doc_id",
        (piece_start - position).alias("start"),
        (piece_end - piece_start).alias("length"),
        "doc_tokens",
        sequence_id.alias("sequence_id"),
        (piece_start - sequence_start).alias("offset"),
        "curve_key",
        "token_ids",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, ready for a data loader.

    Returns ``sequence_id``, ``n_tokens``, the ``doc_ids`` and ``offsets`` of its pieces, and
    ``token_ids``, padded to ``length`` unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    padding = F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(token_ids, padded_length * _TOKEN_ID_DTYPE.itemsize, padding).alias(
            "token_ids"
        ),
    )
