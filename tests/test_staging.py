"""Tests for staging areas and staged file loads."""

from pathlib import Path

import pytest

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.plans.staged_loads import (
    STAGED_TRADES,
    TRADE_FILE_FIELDS,
    StagedLoadReport,
    load_and_purge,
    load_new_files,
)
from tallyhouse.plans.staged_refresh import StagedRefreshReport, stage_load_purge
from tallyhouse.sources.staging import StagingArea, read_staged_files
from tallyhouse.tables.spec import TableSpec
from tests.helpers import (
    assert_rows_equal,
    make_failing_df,
    create_df,
    stopping_at,
    values,
)

VALID_CSV = "any header\nAAA,BUY,1.5,2,\n"
# Intentionally malformed: the quantity is not numeric.
INVALID_CSV = "any header\nAAA,BUY,1.5,two,\n"


@pytest.fixture
def target(namespace):
    return namespace.table("staged").create(STAGED_TRADES)


@pytest.fixture
def area(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staging area"))


def put(area, *files):
    area.put(
        create_df(
            area.spark, "load_id bigint, file_name string, csv_text string", files
        )
    )


def list_staged_file_names(area):
    return values(read_staged_files(area.spark, area.path), "file_name")


def test_interruption_between_load_and_purge_does_not_reload_files(area, target):
    put(
        area,
        (1, "a.csv", VALID_CSV),
        (2, "b.csv", VALID_CSV),
        (2, "c.csv", INVALID_CSV),
    )
    assert load_new_files(area.path, target) == StagedLoadReport(
        rows_loaded=1, failed_loads=1
    )
    put(area, (3, "d.csv", VALID_CSV))
    assert load_and_purge(area, target) == StagedLoadReport(
        rows_loaded=1, failed_loads=1, files_purged=2
    )
    assert values(target.read(), "file_name") == ["a.csv", "d.csv"]
    assert list_staged_file_names(area) == ["b.csv", "c.csv"]
    assert area.expired_files().isEmpty()


def test_run_without_valid_loads_leaves_table_unchanged(area, target):
    put(area, (1, "a.csv", INVALID_CSV))
    state_before = target.state()
    assert load_and_purge(area, target) == StagedLoadReport(failed_loads=1)
    assert target.state() == state_before


def test_failed_load_keeps_staged_files_and_succeeds_on_retry(area, target):
    put(area, (1, "a.csv", VALID_CSV))
    with stopping_at(target, "append"):
        load_and_purge(area, target)
    assert list_staged_file_names(area) == ["a.csv"]
    assert load_and_purge(area, target) == StagedLoadReport(
        rows_loaded=1, files_purged=1
    )


def test_file_arriving_mid_run_stays_staged_for_next_run(area, target, monkeypatch):
    put(area, (1, "early.csv", VALID_CSV))
    original_append = target.append
    monkeypatch.setattr(
        target,
        "append",
        lambda *args: put(area, (2, "late.csv", VALID_CSV)) or original_append(*args),
    )
    load_and_purge(area, target)
    assert values(target.read(), "file_name") == ["early.csv"]
    assert list_staged_file_names(area) == ["late.csv"]


def test_external_file_is_loaded_once_and_purged_but_not_deleted(area, target):
    staging_dir = Path(area.path.removeprefix("file:"))
    staging_dir.mkdir(parents=True)
    (staging_dir / "theirs 100%.csv").write_text(VALID_CSV)
    assert [load_and_purge(area, target) for _ in range(2)] == [
        StagedLoadReport(1, 0, 1),
        StagedLoadReport(),
    ]
    assert list_staged_file_names(area) == []
    assert (staging_dir / "theirs 100%.csv").read_text() == VALID_CSV
    assert values(area.expired_files(), "staged_name") == ["theirs 100%.csv"]


def test_another_process_finishes_the_purge(spark, area, target):
    put(area, (1, "a.csv", VALID_CSV), (2, "b.csv", INVALID_CSV))
    load_new_files(area.path, target)
    assert load_and_purge(StagingArea(spark, area.path), target) == StagedLoadReport(
        failed_loads=1, files_purged=1
    )
    assert list_staged_file_names(area) == ["b.csv"]


def test_only_latest_export_from_two_processes_is_loaded(spark, area, target):
    df = create_df(spark, TRADE_FILE_FIELDS, [("AAA", "BUY", 1.5, 2, None)]).coalesce(1)
    first_export_path, _ = (
        StagingArea(spark, area.path).export(df, "staged") for _ in range(2)
    )
    assert load_new_files(area.path, target).rows_loaded == 1
    assert [
        f"{area.path}/{name}".rpartition("/")[0]
        for name in values(area.expired_files(), "staged_name")
    ] == [first_export_path]


def test_staged_refresh_preserves_table_on_invalid_value_and_resumes_purge(
    spark, area, namespace, monkeypatch
):
    def refresh(run_id, *raw_values):
        df = create_df(
            spark, "any_name string", [(raw_value,) for raw_value in raw_values]
        ).coalesce(1)
        return stage_load_purge(df, StagingArea(spark, area.path), target, run_id)

    target = namespace.table("typed").create(TableSpec({"price": "double"}))
    assert refresh("first", "1.5") == StagedRefreshReport(1, 1, 1)
    assert area.expired_files().isEmpty()
    with pytest.raises(ConstraintViolationError, match="price_unreadable"):
        refresh("second", "2.5", "1e3")
    assert (values(target.read(), "price"), len(list_staged_file_names(area))) == (
        [1.5],
        1,
    )
    with monkeypatch.context() as patch, pytest.raises(
        AttributeError, match="purge_export"
    ):
        patch.delattr(StagingArea, "purge_export")
        refresh("third", "3.5")
    assert [refresh("third", "9") for _ in range(2)] == [
        StagedRefreshReport(0, 0, 1),
        StagedRefreshReport(0, 0, 0),
    ]
    assert (values(target.read(), "price"), list_staged_file_names(area)) == ([3.5], [])


def test_file_with_invalid_encoding_fails_only_its_own_load(target, tmp_path):
    (tmp_path / "1~sound.csv").write_text(VALID_CSV)
    (tmp_path / "2~latin.csv").write_bytes(
        "any header\nAAA,BUY,1.5,2,crème\n".encode("latin-1")
    )
    assert load_new_files(str(tmp_path), target) == StagedLoadReport(
        rows_loaded=1, failed_loads=1
    )
    assert values(target.beside("failures").read(), "first_bad_record.reason") == [
        "encoding"
    ]


def test_export_replaces_previous_export_and_can_be_loaded(spark, area, target):
    rows = [
        ("AAA", " BUY", 1.5, 2, 'say "hi",\nthen go'),
        ("ABB", "SELL", 12_500_000.0, 3, None),
    ]
    area.export(create_df(spark, TRADE_FILE_FIELDS, rows * 2), "staged")
    area.export(create_df(spark, TRADE_FILE_FIELDS, rows), "staged")
    with pytest.raises(Exception, match="broken on purpose"):
        area.export(
            make_failing_df(create_df(spark, TRADE_FILE_FIELDS, rows)), "staged"
        )
    assert all("/staged-20" in path for path in values(area.files(), "staged_name"))
    load_and_purge(area, target)
    assert_rows_equal(target.read().select(*TRADE_FILE_FIELDS), rows)
    assert list_staged_file_names(area) == []
