"""Tests for scratch storage and export directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from tallyhouse.errors import TallyhouseError
from tallyhouse.session import session_settings
from tallyhouse.sources.exports import Export
from tallyhouse.storage.scratch import Scratch, get_checkpoint_dir
from tests.helpers import SimulatedCrash, values


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = Scratch(spark).save(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        scratch.save(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert values(retained_df, "id") == [0, 1]


def test_checkpoint_dir_is_required_on_a_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_task_retries_do_not_lose_or_duplicate_saved_rows(spark, scratch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(100, numPartitions=3).mapInArrow(fail_first_attempt, "id bigint")
    saved_df, metrics = scratch.save_measured(df)
    assert values(saved_df, "id") == list(range(100))
    assert metrics["rows"] == 100


def test_current_export_is_the_last_successful_write(spark, tmp_path):
    export = Export(spark, str(tmp_path))
    for row_count in (1, 2):
        with export.replacing() as path:
            spark.range(row_count).write.parquet(path)
    with pytest.raises(SimulatedCrash), export.replacing() as path:
        spark.range(3).write.parquet(path)
        raise SimulatedCrash
    assert spark.read.parquet(export.current()).count() == 2


def test_session_settings_are_restored_after_an_error(spark):
    with pytest.raises(SimulatedCrash), session_settings(
        spark, {"spark.sql.shuffle.partitions": "1", "own.setting": "x"}
    ):
        raise SimulatedCrash
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("own.setting", None) is None
