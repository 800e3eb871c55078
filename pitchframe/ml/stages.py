"""Persistable Spark ML ``Pipeline`` stages for the tactical model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from pitchframe.ml.predictor import Predictor
from pitchframe.ml.scaling import Scaler
from pitchframe.ml.scoring import with_predictions, with_strategy
from pitchframe.ml.training import DEFAULT_SETTINGS, SITUATION_ID, TrainingSettings
from pitchframe.ml.workflows import fit_without_test


def _make_param(name: str, doc: str, converter=TypeConverters.toListFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class SituationNetworkModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the three outputs of a fitted predictor to rows that have the five features."""

    means = _make_param("means", "the training mean of each feature")
    scales = _make_param("scales", "the training scale of each feature")
    weights = _make_param("weights", "all weights and biases of the network")

    @classmethod
    def of(cls, predictor: Predictor) -> SituationNetworkModel:
        """Create a model stage from a fitted ``predictor``."""
        return cls()._set(**predictor.scaler._asdict(), weights=predictor.parameters)

    @property
    def predictor(self) -> Predictor:
        scaler = Scaler(self.getOrDefault(self.means), self.getOrDefault(self.scales))
        return Predictor(scaler, np.array(self.getOrDefault(self.weights)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_predictions(dataset, self.predictor)


class SituationNetwork(
    Estimator, HasMaxIter, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the scaler and the network to labelled situations for at most ``maxIter`` epochs."""

    idCols = _make_param(
        "idCols", "the columns that identify a row", TypeConverters.toListString
    )

    def __init__(
        self,
        *,
        maxIter: int = DEFAULT_SETTINGS.epochs,
        seed: int = DEFAULT_SETTINGS.seed,
        idCols: Sequence[str] = SITUATION_ID,
    ):
        super().__init__()
        self._set(maxIter=maxIter, seed=seed, idCols=idCols)

    def _fit(self, dataset: DataFrame) -> SituationNetworkModel:
        settings = TrainingSettings(epochs=self.getMaxIter(), seed=self.getSeed())
        fit_result = fit_without_test(dataset, settings, self.getOrDefault(self.idCols))
        return SituationNetworkModel.of(fit_result.predictor)


class StrategyAdvisor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``recommended_strategy`` downstream of any stage that produces the three outputs."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_strategy(dataset)
