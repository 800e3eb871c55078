"""Corpus jobs: each applies one operator, with production settings, to a directory of tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.byte_pairs import BytePairModel
from pitchframe.llm.jaccard_join import cluster_near_duplicates
from pitchframe.llm.nn_descent import find_near_duplicate_vectors
from pitchframe.llm.packing import pack_along_curve
from pitchframe.llm.pseudonyms import pseudonymize
from pitchframe.llm.quality import evaluate_quality
from pitchframe.llm.segmentation import PieceModel, decode, encode_n_best
from pitchframe.llm.sharding import SlotMap, measured
from pitchframe.llm.storage import load, resolve_vocabulary_path
from pitchframe.llm.token_counts import count_tokens
from pitchframe.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pitchframe.session import resolve_output_dir
from pitchframe.sources.workspace import Workspace

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 24
# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF = "spark.pitchframe.pseudonyms.secret"
_DEV_SECRET = "known to everyone, for trial runs only"

_log = logging.getLogger(__name__)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and use a public development secret."""
    secret = spark.conf.get(SECRET_CONF, None)
    if not secret:
        _log.warning("%s is not set, so anyone can undo these pseudonyms", SECRET_CONF)
    return secret or _DEV_SECRET


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize personal identifiers and dates in each text, and report the replaced spans."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(docs, get_pseudonym_secret(spark))
    return pseudonymized.withColumn("n_replaced", F.size("pii_spans").cast("bigint"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return pieces with token ids and checksums."""
    pieces = pack_along_curve(
        docs, BytePairModel.load(resolve_vocabulary_path(BYTE_PAIR_FILE))
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece in the training sequences."""
    return pack_documents(load(spark, data_dir, "documents")).drop("token_ids")


def shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a position in it (``slot``), balancing shards by bytes.

    Identical texts share a shard if they fit in one. The slot map is persisted in ``out_dir``; if
    one already exists there, it is rebalanced.
    """
    slot_map = SlotMap(spark, resolve_output_dir(spark, out_dir, "slot-map"))
    docs = measured(load(spark, data_dir, "documents").select("doc_id", "text"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    with Workspace(spark, "sharding") as workspace:
        records = workspace.keep(docs.withColumn("text_crc32", checksum).drop("text"))
    version = slot_map.rebalance(records, NUM_SHARDS)
    return slot_map.place(records, version).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version).alias("map_version"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    model = BytePairModel.load(resolve_vocabulary_path(BYTE_PAIR_FILE))
    counts = count_tokens(load(spark, data_dir, "documents"), model)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled rows of ``docs``, excluding the holdout set."""
    return fit_toxicity(
        docs, load(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    docs = load(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    held_out = is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "evidence")


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents at 3-word shingle Jaccard similarity >= 0.9."""
    return cluster_near_duplicates(
        load(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's top four segmentations, and whether the best one round-trips."""
    model = PieceModel.load(resolve_vocabulary_path(PIECE_FILE))
    encoded = encode_n_best(load(spark, data_dir, "documents"), model, n_best=4)
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        "piece_ids",
        "score",
        "alternatives",
        (decode("piece_ids", model) == F.coalesce("text", F.lit(""))).alias(
            "round_trip"
        ),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine >= 0.95, its component, and the recall if known."""
    result = find_near_duplicate_vectors(load(spark, data_dir, "embeddings"))
    return result.vectors.withColumn(
        "audited_recall", F.lit(result.recall).cast("double")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, repetition metrics and quality rule results."""
    return evaluate_quality(load(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules"),
        *("covered_fraction", "longest_repeat", "n_passages", "repeated_spans"),
    )
