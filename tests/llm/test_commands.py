"""Tests for the corpus operators' CLI."""

import json

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm import __main__ as commands
from tallyhouse.llm.queries import secret_report
from tests.helpers import assert_rows_equal, get_data_dir, collect_sorted_tuples


def test_command_writes_output_and_refuses_to_overwrite(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(commands, "build_session", lambda master, settings: spark)
    input_dir = get_data_dir("sf0.001")
    output_dir = str(tmp_path / "secrets")
    args = ["find-secrets", "--data", input_dir, "--output", output_dir]
    expected = collect_sorted_tuples(secret_report(spark, input_dir))
    commands.main(args)
    assert json.loads(capsys.readouterr().out) == {"rows": len(expected)}
    with pytest.raises(AnalysisException, match="already exists"):
        commands.main(args)
    assert_rows_equal(spark.read.parquet(output_dir), expected)
