"""Pipeline from raw documents to training sequences: filter, deduplicate, pseudonymise and pack.

Each stage reads the full output of the previous one, and its result is materialised as Parquet.
Every stage except the last preserves its input columns, regardless of their names. An empty input
passes through all stages and produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.llm.jaccard_join import drop_near_duplicates
from pitchframe.llm.pseudonyms import pseudonymize_text
from pitchframe.llm.queries import (
    pack_documents,
    get_pseudonym_secret,
    train_toxicity_model,
)
from pitchframe.llm.storage import load
from pitchframe.llm.toxicity import drop_toxic
from pitchframe.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, training on ``labels`` in ``sf_dir``.

    Texts are scored without truncation. Null and empty texts are kept. Duplicate rows are either
    all kept or all dropped, whether or not they have an id.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Texts are compared without truncation. Rows with no words or no id are not clustered and are
    all kept, including duplicates. Any other duplicate row is kept once.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in each full text, preserving lengths and null or empty texts.

    No rows are dropped. Pseudonyms are deterministic, so duplicate rows remain identical.
    """
    return docs.withColumn(
        "text", pseudonymize_text("text", get_pseudonym_secret(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return their segments. Extra columns are ignored.

    A null or empty text yields only its end token, and a long text spans multiple sequences.
    Duplicate rows are each packed. Ties in curve order are broken by a hash of the document id.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    with Workspace(spark, "corpus-pipeline") as workspace:
        *intermediate_stages, (_, final_stage) = STAGES
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))
