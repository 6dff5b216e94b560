"""Storage for a model's parameters and its latest evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession

from aerostrata.sources.versions import VersionLog

log = logging.getLogger(__name__)


class ModelStore:
    """Stores parameters and metrics as two small JSON documents under ``folder``, each replaced in full on write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._parameters = VersionLog(spark, f"{folder}/parameters")
        self._evaluation = VersionLog(spark, f"{folder}/evaluation")

    def save(self, parameters: dict) -> None:
        """Save ``parameters`` as the current model for scoring."""
        self._parameters.mark("replace", parameters)

    def load(self) -> dict:
        """Return the most recently saved parameters."""
        if not self._parameters.live():
            raise FileNotFoundError(f"no model has been trained in {self.folder}")
        return self._parameters.note()

    def evaluate(self, scored_df: DataFrame, **metrics: Column) -> None:
        """Compute the named ``metrics`` over held-out rows, then log and save them."""
        results = (
            scored_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
            .first()
            .asDict()
        )
        log.info("the model in %s scores %s", self.folder, results)
        self._evaluation.mark("replace", results)

    def evaluation(self) -> dict:
        """Return the metrics from the latest evaluation."""
        return self._evaluation.note()
