"""Intermediate results materialized to shared storage so they survive executor loss."""

import itertools
import tempfile
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.storage.files import RunFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temp directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise TallyhouseError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``metrics`` and the row count (key ``"rows"``) during the write."""
    observation = Observation()
    aggregates = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *aggregates), observation


def write_with_metrics(rows: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write ``rows`` as Parquet and return ``metrics`` and the row count (key ``"rows"``) from the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    rows.write.parquet(path)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`write_with_metrics`, but also return a DataFrame backed by the written files."""
    metric_values = write_with_metrics(rows, path, **metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


class Scratch:
    """Per-job scratch space under the shared checkpoint directory.

    Saving a DataFrame truncates its lineage, so it is computed once and reads consistently after any failure.
    It also gives Spark accurate size statistics for choosing between a broadcast join and a skew join.
    When used as a context manager, the directory is deleted on exit; otherwise it is retained so that returned
    DataFrames remain readable.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = RunFolder(spark, get_checkpoint_dir(spark), "scratch")
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self, prefix: str = "rows") -> str:
        """Return an unused path inside the scratch directory."""
        return f"{self._folder.path}/{prefix}-{next(self._numbers)}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize ``rows`` and return a DataFrame backed by the written files."""
        return self.save_measured(rows)[0]

    def save_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`save`, but also return the row count and ``metrics``."""
        return materialize_with_metrics(rows, self.new_path(), **metrics)
