"""Tests for the command-line interface."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.cli import main as cli
from tallyhouse.cli.commands import COMMANDS
from tallyhouse.sources.parquet import dataset_path
from tests.awkward_rows import BASE_TIME, make_artist, make_api_page, make_event_payload
from tests.helpers import get_data_dir, read_dataset_rows


def get_test_dataset_path(dataset_name):
    return dataset_path(get_data_dir("sf0.001"), dataset_name)


def size(dataset_name):
    return len(read_dataset_rows(get_data_dir("sf0.001"), dataset_name))


def build_cli_args(command, options):
    return [
        command,
        *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
    ]


@pytest.fixture
def call(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command in the test SparkSession and returns its parsed JSON report."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(command, **options):
        cli.main(build_cli_args(command, options))
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: tallyhouse {name}" in capsys.readouterr().out


def test_builds_ledger_and_applies_batches_idempotently(call, namespace):
    pending_path = get_test_dataset_path("trade_inserts")
    batch_options = {"ledger": namespace.name, "batch_no": 1}
    build_report = call(
        "build-ledger",
        namespace=namespace.name,
        instruments=get_test_dataset_path("instruments"),
        pending=pending_path,
    )
    assert build_report["trades"] + build_report["trades_rejects"] == size(
        "trade_inserts"
    )
    assert [
        call("insert-trades", pending=pending_path, **batch_options)["inserted"]
        for _ in range(2)
    ] == [build_report["trades"], 0]
    assert (
        call(
            "transfer",
            requests=get_test_dataset_path("transfer_requests"),
            policy="floor",
            **batch_options,
        )["applied"]
        > 0
    )
    assert (
        call(
            "transfer",
            requests=get_test_dataset_path("transfer_requests"),
            policy="floor",
            **batch_options,
        )
        == {}
    )
    assert call("maintain-ledger", ledger=namespace.name)[0]["matched"] > 0


def test_close_day_reports_metrics_per_step(call, ledger):
    feeds = {
        "pending_trades": "trade_inserts",
        "changes": "trade_changes",
        "transfer_requests": "transfer_requests",
    }
    paths = {option: get_test_dataset_path(name) for option, name in feeds.items()}
    report = call("close-day", ledger=ledger.namespace.name, day="2024-11-04", **paths)
    assert sum(report["insert_trades"].values()) == size("trade_inserts")
    assert report["apply_transfers"] == {"requests": size("transfer_requests")}


def test_stage_load_purge_reports_row_and_file_counts(call, namespace, tmp_path):
    options = {
        "folder": tmp_path,
        "target": f"{namespace.name}.copy",
        "run_id": "first",
    }
    report = call("stage-load-purge", source=get_test_dataset_path("trades"), **options)
    assert report == {
        "rows_staged": size("trades"),
        "rows_loaded": size("trades"),
        "files_purged": 1,
    }


def test_profiles_reloads_and_screens_trips(call, namespace, tmp_path):
    trips_path = get_test_dataset_path("taxi_trips")
    assert [
        column["column_no"] for column in call("profile", source=trips_path)
    ] == list(range(1, 20))
    cleaned_count = call(
        "reload-month", trips=trips_path, namespace=namespace.name, month="2024-01"
    )["rows"]
    metrics = call(
        "train-fare-model", trips=trips_path, cutoff="2024-01-25", models=tmp_path
    )
    assert metrics["model_error"] < metrics["mean_fare_error"]
    assert (
        call(
            "screen-fares",
            trips=trips_path,
            models=tmp_path,
            target=f"{namespace.name}.odd",
        )["rows"]
        < cleaned_count / 10
    )


def test_loaded_table_supports_reports_updates_and_deletes(call, namespace):
    trips_table = f"{namespace.name}.trips"
    refunds_view = f"{namespace.name}.refunds"
    call("load-trips", source=get_test_dataset_path("taxi_trips"), target=trips_table)
    assert list(call("refresh-reports", namespace=namespace.name)) == [
        "daily_zone_totals",
        "top_routes",
    ]
    refund_count = call(
        "materialize",
        view=refunds_view,
        query=f"SELECT * FROM {trips_table} WHERE fare_amount < 0",
    )["rows"]
    assert refund_count > 0
    assert call(
        "update",
        table=trips_table,
        column="vendorid",
        value="-1",
        where="fare_amount < 0",
    ) == {"updated": refund_count}
    assert call("delete", table=trips_table, where="vendorid = -1") == {
        "deleted": refund_count
    }
    assert call("materialize", view=refunds_view) == {"rows": 0}


def test_fetch_artists_paginates(call, namespace, tmp_path):
    for offset in range(0, 901, 50):
        (tmp_path / f"jazz-{offset}").write_text(
            make_api_page(make_artist(f"id {offset}"))
        )
    url = tmp_path.as_uri() + "/{search_term}-{page_offset}"
    assert (
        call(
            "fetch-artists", url=url, terms="jazz", target=f"{namespace.name}.artists"
        )["rows_loaded"]
        == 19
    )


@pytest.mark.parametrize(
    "job", ["land", "flatten", "route", "deduplicate", "count", "sessions"]
)
def test_stream_command_reads_json_lines(spark, call, namespace, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    record = {
        "sequence_no": 1,
        "arrived_at": BASE_TIME.isoformat(),
        "payload": make_event_payload("a", 0),
    }
    (tmp_path / "inbox" / "records.json").write_text(json.dumps(record))
    path_options = {
        "source": tmp_path / "inbox",
        "progress_folder": tmp_path / "progress",
    }
    call(
        f"stream-{job}",
        file_format="json",
        target=f"{namespace.name}.target",
        **path_options,
    )
    assert spark.table(namespace.sql_name("target")).count() == 1


def test_invalid_argument_exits_with_error_message(call):
    with pytest.raises(SystemExit, match="NAMESPACE.TABLE"):
        call("load-trips", source=get_test_dataset_path("taxi_trips"), target="trips")


def test_incremental_load_resumes_across_processes(tmp_path):
    def run_catch_up():
        options = {
            "pending": get_test_dataset_path("trade_inserts"),
            "target": "desk.trade_log",
        }
        result = subprocess.run(
            [
                sys.executable,
                "-m",
                "tallyhouse",
                "--master=local[2]",
                *build_cli_args("catch-up", options),
            ],
            cwd=tmp_path,
            env=os.environ | {"PYTHONPATH": str(Path(tallyhouse.__file__).parents[1])},
            capture_output=True,
            text=True,
            timeout=300,
        )
        assert result.returncode == 0, result.stderr[-3000:]
        return json.loads(result.stdout.splitlines()[-1])["inserted"]

    assert run_catch_up() > 0
    assert run_catch_up() == 0
