"""Builders for small input tables, with defaults for any values a test does not specify."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchframe.ml.network import initialize_parameters
from pitchframe.ml.predictor import Predictor
from pitchframe.ml.scaling import Scaler
from pitchframe.schemas import TABLES

KICK_OFF = datetime(2025, 3, 3, 23, 50, tzinfo=UTC)

ACTION_BY_OUTCOME = {
    "completed": "pass",
    "intercepted": "pass",
    "goal": "shot",
    "wide": "shot",
    "blocked": "shot",
    None: "carry",
}


def after_kick_off(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after kick-off."""
    return KICK_OFF + timedelta(seconds=seconds)


def _fill_defaults(row: dict) -> dict:
    """Fill in missing fields, assuming one frame per second, received ``delay`` seconds later."""
    frame_id = row.get("frame_id", row.get("seq", 1))
    elapsed_s = float(row.get("elapsed_s", frame_id))
    ts = row.get("ts") or after_kick_off(elapsed_s)
    return {
        "match_id": 1,
        "frame_id": frame_id,
        "player_id": 1,
        "team": "A",
        "has_ball": False,
        "action_type": ACTION_BY_OUTCOME[row.get("outcome")],
        "ts": ts,
        "received_at": ts + timedelta(seconds=row.get("delay", 0)),
        **dict.fromkeys(("typed_at", "finished_at", "saved_at"), KICK_OFF),
        **row,
        "elapsed_s": elapsed_s,
    }


def build_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema of ``table_name``."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    return pa.Table.from_pylist(list(map(_fill_defaults, rows)), schema)


def table_builder(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a table name and partial rows."""
    return lambda name, rows=(): spark.createDataFrame(build_arrow_table(name, rows))


def make_untrained_predictor(seed: int = 1) -> Predictor:
    """Create a predictor with random weights large enough to produce varied outputs."""
    rng = np.random.default_rng(seed)
    parameters = initialize_parameters(rng)
    scaler = Scaler([68.0, 28.0, 2.5, 72.0, 45.0], [19.0, 16.0, 1.7, 16.0, 26.0])
    return Predictor(
        scaler, 1.6 * parameters + rng.normal(0, 0.05, len(parameters)), seed
    )
