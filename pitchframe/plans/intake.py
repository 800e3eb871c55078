"""Jobs that ingest match setups and raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.operators import setups
from pitchframe.session import resolve_output_dir
from pitchframe.sources import versions
from pitchframe.sources.ingest import EventStore, TrackingStore
from pitchframe.sources.inputs import load
from pitchframe.sources.tables import read_table, overwrite_table


def match_setup_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the match rules table from user-entered answers and quarantine the rejected ones."""
    output_path = resolve_output_dir(spark, out_dir, "match-setups")
    answers = load(spark, data_dir, "setup_answers")
    rejected_df = overwrite_table(
        setups.get_rejected_answers(answers), f"{output_path}/quarantine"
    )
    return overwrite_table(
        setups.build_rules_from_answers(answers, rejected_df), f"{output_path}/rules"
    )


def match_rules_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert setup answers into the rules table in ``out_dir``, seeded from ``match_rules``."""
    output_path = resolve_output_dir(spark, out_dir, "match-rules")
    if versions.get_current_version(spark, output_path):
        rules = read_table(spark, output_path)
    else:
        rules = overwrite_table(load(spark, data_dir, "match_rules"), output_path)
    answers = load(spark, data_dir, "setup_answers")
    return overwrite_table(setups.upsert_rules(rules, answers), output_path)


def ingest_tracking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, instalments: int = 2
) -> DataFrame:
    """Ingest tracking data into history and quarantine tables, and report quality per match."""
    store = TrackingStore(spark, resolve_output_dir(spark, out_dir, "tracking"))
    store.catch_up(load(spark, data_dir, "tracking"), instalments)
    return store.report()


def ingest_match_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, instalments: int = 2
) -> DataFrame:
    """Validate events, write them to history or quarantine, and return each event's status."""
    output_path = resolve_output_dir(spark, out_dir, "match-events")
    store = EventStore(spark, output_path, load(spark, data_dir, "roster"))
    store.catch_up(load(spark, data_dir, "match_events"), instalments)
    return store.report()
