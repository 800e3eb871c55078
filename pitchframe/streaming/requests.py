"""The streaming job that consumes the scoring request feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pitchframe.ml.predictor import Predictor
from pitchframe.ml.scoring import with_advice, deduplicate_requests
from pitchframe.streaming.job import Feeds, LiveJob, TimeSeriesTable

_SCHEMA = (
    "request_id bigint, pass_success_probability double, goal_probability double, "
    "fatigue_risk double, recommended_strategy string"
)


@dataclass(frozen=True, eq=False)
class LiveRecommendations(LiveJob):
    """Appends one recommendation per request, however late the request or a duplicate arrives.

    Requests are deduplicated against the output table, using their send time to prune the lookup,
    so the streaming query itself is stateless.
    """

    predictor: Predictor

    @property
    def table(self) -> TimeSeriesTable:
        return TimeSeriesTable(
            self.spark, f"{self.folder}/recommendations", _SCHEMA, ["request_id"]
        )

    def _absorb(self, requests: DataFrame, _: int) -> None:
        self.table.merge(
            with_advice(deduplicate_requests(requests, "ts"), self.predictor)
        )

    def writers(self, feeds: Feeds) -> dict[str, DataStreamWriter]:
        return {
            "recommendations": feeds["scoring_requests"].writeStream.foreachBatch(
                self._absorb
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()
