"""Tests for streaming jobs with late data, duplicate input and mid-batch failures."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta

import pytest

from tallyhouse.datasets.web_logs import RECORD_COLUMNS
from tallyhouse.ledger.replay import build_transfer_statement
from tallyhouse.ledger.schema import (
    CHANGE_COLUMNS,
    PENDING_TRADE_COLUMNS,
    TRADES,
    TRANSFER_REQUEST_COLUMNS,
)
from tallyhouse.plans.staged_loads import STAGED_TRADES
from tallyhouse.queries.ledger_changes import copy_stored_ledger
from tallyhouse.queries.shared_sql import LOG_EVENTS, MERGED_TRADES
from tallyhouse.session import session_settings
from tallyhouse.sources.parquet import read_dataset
from tallyhouse.streaming import trades, web_logs
from tallyhouse.streaming.runner import Inbox, StreamRun, read_staged_file_stream
from tallyhouse.streaming.seen import EVENT_HOUR_COLUMN, SeenEvents
from tallyhouse.tables import clustering
from tallyhouse.tables.partitioned import PartitionedTable
from tallyhouse.tables.views import View
from tests import brute_force, small_ledger
from tests.awkward_rows import BASE_TIME, make_event_payload
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_dataset_rows,
    create_df,
    stopping_at,
    collect_sorted_tuples,
    values,
)
from tests.small_ledger import make_change_row, make_transfer_request

SECONDS_PER_YEAR = 365 * 86400


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the inbox directory and returns a stream over it."""
    batch_ids = itertools.count()

    def write_batch(schema, *rows):
        create_df(spark, schema, rows).write.parquet(
            f"{tmp_path}/inbox/{next(batch_ids)}"
        )
        return Inbox(spark, f"{tmp_path}/inbox").stream(schema)

    return write_batch


def make_timestamp(offset_seconds):
    return BASE_TIME + timedelta(seconds=offset_seconds)


def make_stream_record(sequence_no, event_id, offset_seconds, delay=0, **overrides):
    return (
        sequence_no,
        make_timestamp(offset_seconds + delay),
        make_event_payload(event_id, offset_seconds, **overrides),
    )


def test_restart_ingests_only_new_records(namespace, deliver, run):
    first_batch = [(1, BASE_TIME, None), (1, BASE_TIME, None)]
    second_batch = [(2, make_timestamp(86400), "not json")]
    stream = deliver(RECORD_COLUMNS, *first_batch)
    for _ in range(2):
        web_logs.land_records(stream, namespace, "raw", run)
    raw_df = web_logs.land_records(
        deliver(RECORD_COLUMNS, *second_batch), namespace, "raw", run
    )
    assert_rows_equal(
        raw_df, [(*row, row[1].date()) for row in first_batch + second_batch]
    )


def test_crash_between_quarantine_and_target_writes_creates_no_duplicates(
    namespace, deliver, run
):
    target = namespace.table("flat")
    stream = deliver(
        RECORD_COLUMNS, make_stream_record(1, "a", 0), (2, BASE_TIME, '{"id": ')
    )
    with stopping_at(target, "append"):
        web_logs.flatten_records(stream, target, run)
    web_logs.flatten_records(stream, target, run)
    assert values(target.read(), "event_id") == ["a"]
    assert_rows_equal(target.beside("quarantine").read(), [(2, BASE_TIME, '{"id": ')])


def test_new_checkpoint_dir_is_not_treated_as_a_restart(namespace, deliver, tmp_path):
    fresh_table = namespace.table("fresh")
    dead_letter_table = namespace.table("dead")
    stream = deliver(
        RECORD_COLUMNS,
        make_stream_record(1, "a", 0, delay=60),
        make_stream_record(2, "b", 0, delay=61),
        (3, BASE_TIME, "{}"),
    )
    for name in ("first", "second"):
        web_logs.route_by_age(
            stream, fresh_table, dead_letter_table, StreamRun(str(tmp_path / name))
        )
    assert values(fresh_table.read(), "sequence_no") == [1, 1]
    assert_rows_equal(
        dead_letter_table.read().select("payload", "reason"),
        [(make_event_payload("b", 0), "expired"), ("{}", "unreadable")] * 2,
    )


def test_deduplication_drops_duplicates_a_year_later_and_keeps_late_events(
    namespace, deliver, run
):
    initial_stream = deliver(
        RECORD_COLUMNS,
        make_stream_record(1, "a", 0),
        make_stream_record(2, "b", SECONDS_PER_YEAR),
    )
    web_logs.deduplicate_events(initial_stream, namespace, "once", run)
    late_stream = deliver(
        RECORD_COLUMNS,
        make_stream_record(3, "a", 0, delay=SECONDS_PER_YEAR),
        make_stream_record(4, "c", 1, delay=SECONDS_PER_YEAR),
    )
    assert values(
        web_logs.deduplicate_events(late_stream, namespace, "once", run), "event_id"
    ) == ["a", "b", "c"]


def test_windows_count_each_record_once_across_batches_and_a_crash(
    namespace, deliver, run
):
    target = namespace.table("totals")
    stream = deliver(
        RECORD_COLUMNS,
        make_stream_record(1, "a", 0),
        make_stream_record(2, "b", SECONDS_PER_YEAR),
    )
    with stopping_at(
        PartitionedTable(namespace, "totals_seen", EVENT_HOUR_COLUMN), "append"
    ):
        web_logs.count_in_windows(stream, target, run)
    error_record = make_stream_record(
        4, "c", 29, response={"status": 500, "bytes": "-"}
    )
    stream = deliver(
        RECORD_COLUMNS,
        make_stream_record(1, "a", 0),
        make_stream_record(3, "a", 0),
        error_record,
        make_stream_record(5, "d", 0, delay=61),
    )
    web_logs.count_in_windows(stream, target, run)
    assert_rows_equal(
        target.read(),
        [(BASE_TIME, 3, 1, 20), (make_timestamp(SECONDS_PER_YEAR), 1, 0, 10)],
    )


def test_late_events_merge_two_sessions_and_move_the_start_of_another(
    namespace, deliver, run
):
    target = namespace.table("sessions")
    stream = deliver(
        RECORD_COLUMNS,
        make_stream_record(1, "a", 0),
        make_stream_record(2, "b", 3600),
        make_stream_record(3, "c", 7000),
    )
    web_logs.track_sessions(stream, target, run)
    assert target.read().count() == 3
    stream = deliver(
        RECORD_COLUMNS,
        make_stream_record(4, "bridge", 1800),
        make_stream_record(5, "a", 0),
        make_stream_record(6, "d", 5401),
    )
    with stopping_at(target, "rewrite"):
        web_logs.track_sessions(stream, target, run)
    web_logs.track_sessions(stream, target, run)
    assert_rows_equal(
        target.read(),
        [
            ("edge", BASE_TIME, make_timestamp(3600), 3),
            ("edge", make_timestamp(5401), make_timestamp(7000), 2),
        ],
    )


@pytest.mark.parametrize("job", [web_logs.count_in_windows, web_logs.track_sessions])
def test_out_of_order_batches_match_single_batch_result(
    spark, data_dir, namespace, tmp_path, job
):
    read_dataset(spark, data_dir, "web_logs").repartition(4).write.parquet(
        str(tmp_path / "inbox")
    )
    for name, files_per_batch in (("whole", None), ("batched", 1)):
        stream = Inbox(
            spark, str(tmp_path / "inbox"), files_per_batch=files_per_batch
        ).stream(RECORD_COLUMNS)
        job(stream, namespace.table(name), StreamRun(str(tmp_path / name)))
    assert_rows_equal(
        namespace.table("batched").read(),
        collect_sorted_tuples(namespace.table("whole").read()),
    )


@pytest.fixture
def whole(spark, data_dir, tmp_path):
    """Return a function that streams a full dataset in two micro-batches."""

    def stream_dataset(name):
        df = read_dataset(spark, data_dir, name)
        df.repartition(2).write.parquet(str(tmp_path / name))
        return Inbox(spark, str(tmp_path / name), files_per_batch=1).stream(
            dict(df.dtypes)
        )

    return stream_dataset


def test_deduplicating_full_dataset_yields_each_complete_event_once(
    data_dir, namespace, whole, run
):
    events_sql = f"SELECT event_id, event_time, visitor_id, path FROM {LOG_EVENTS}"
    expected_sql = f"SELECT DISTINCT * FROM ({events_sql}) WHERE COLUMNS(*) IS NOT NULL"
    assert_matches_sql(
        web_logs.deduplicate_events(whole("web_logs"), namespace, "once", run),
        expected_sql,
        data_dir,
    )


def test_all_parseable_web_logs_are_flattened(data_dir, namespace, whole, run):
    web_logs.flatten_records(whole("web_logs"), namespace.table("flat"), run)
    expected_sql = f"SELECT * EXCLUDE (event) FROM {LOG_EVENTS} WHERE event IS NOT NULL"
    assert_matches_sql(namespace.table("flat").read(), expected_sql, data_dir)


def test_all_changes_then_all_transfers_are_applied_to_the_ledger(
    spark, data_dir, whole, deliver, tmp_path
):
    ledger = copy_stored_ledger(spark, data_dir, divided=True)
    trades.follow_changes(
        whole("trade_changes"), ledger, StreamRun(str(tmp_path / "merged"))
    )
    assert_matches_sql(
        spark.table(ledger.trades.sql_name), f"FROM {MERGED_TRADES}", data_dir
    )
    merged_rows = collect_sorted_tuples(ledger.trades.read())
    requests = read_dataset_rows(data_dir, "transfer_requests")
    trades.follow_transfers(
        deliver(TRANSFER_REQUEST_COLUMNS, *requests),
        ledger,
        StreamRun(str(tmp_path / "moved")),
    )
    assert_rows_equal(
        build_transfer_statement(ledger), brute_force.replay(merged_rows, requests)
    )


@contextmanager
def running(spark, folder, job, stream, target):
    """Run a job on a trigger interval until the context exits, yielding its `processAllAvailable` method."""
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, stream, target, StreamRun(str(folder / "progress"), "1 second")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            yield query.processAllAvailable
        finally:
            query.stop()
        future.result()


def test_query_with_trigger_interval_runs_until_stopped(
    spark, namespace, deliver, tmp_path
):
    target = namespace.table("flat")
    stream = deliver(RECORD_COLUMNS, make_stream_record(1, "a", 0))
    with running(
        spark, tmp_path, web_logs.flatten_records, stream, target
    ) as process_available:
        deliver(RECORD_COLUMNS, make_stream_record(2, "b", 0))
        process_available()
    assert values(target.read(), "event_id") == ["a", "b"]


@pytest.mark.parametrize(
    ("job", "columns", "row"),
    [
        (trades.follow_changes, CHANGE_COLUMNS, make_change_row(1, "update", 1, 90)),
        (
            trades.follow_transfers,
            TRANSFER_REQUEST_COLUMNS,
            make_transfer_request(1, 1, 2, "10"),
        ),
    ],
)
def test_small_batch_is_visible_in_the_ledger_while_the_stream_runs(
    spark, ledger, deliver, tmp_path, job, columns, row
):
    ledger.trades.append(
        create_df(
            spark,
            TRADES.columns,
            [(n, "AAA", "BUY", 9.0, 1, "XTB") for n in range(10, 1000)],
        )
    )
    clustering.divide(ledger.trades, "transaction_id")
    query = f"SELECT quantity FROM {ledger.trades.sql_name} WHERE transaction_id = 1"
    view = View(ledger.namespace, "first_trade").define(query)
    reader_session = spark.newSession()
    with running(spark, tmp_path, job, deliver(columns), ledger) as process_available:
        assert values(reader_session.sql(query), "quantity") == [100]
        deliver(columns, row)
        process_available()
        assert (
            values(reader_session.sql(query), "quantity")
            == values(view.read(), "quantity")
            == [90]
        )


@pytest.mark.parametrize(
    ("job", "count"),
    [(web_logs.count_in_windows, "requests"), (web_logs.track_sessions, "event_count")],
)
def test_small_batch_is_visible_immediately_and_rewrites_only_its_day_partition(
    spark, namespace, deliver, tmp_path, job, count
):
    target = namespace.table("target")
    stream = deliver(
        RECORD_COLUMNS, *(make_stream_record(i, str(i), 3600 * i) for i in range(40))
    )
    with running(spark, tmp_path, job, stream, target) as process_available:
        view = View(namespace, "total").define(
            f"SELECT sum({count}) AS total FROM {target.sql_name}"
        )
        dirs_before = target.state().folders()
        deliver(RECORD_COLUMNS, make_stream_record(99, "late", 1))
        process_available()
        assert (
            [sum(values(spark.table(target.sql_name), count))]
            == values(view.read(), "total")
            == [41]
        )
    assert len(set(dirs_before) - set(target.state().folders())) == 1 < len(dirs_before)


def test_history_lookup_is_limited_to_the_batch_time_ranges(spark, namespace):
    schema = {"event_time": "timestamp_ntz"}
    seen_events = SeenEvents(namespace, "seen", schema)
    seen_events.add(
        create_df(spark, schema, [(make_timestamp(600 * i),) for i in range(30)])
    )
    batch_df = seen_events.table.read().filter(
        "hour(event_time) IN (12, 15) AND minute(event_time) IN (10, 30)"
    )
    assert values(seen_events.history_around(batch_df), "event_time") == [
        make_timestamp(600 * i) for i in (1, 2, 3, 19, 20, 21)
    ]


def test_incoming_files_are_loaded_once_and_failures_are_recorded(
    spark, namespace, run, tmp_path
):
    target = namespace.table("staged").create(STAGED_TRADES)
    staging_dir = tmp_path / "staging"
    staging_dir.mkdir()
    (staging_dir / "bad.csv").write_text("header\nAAA,BUY,1,1,\nAAA,BUY,one,1,\n")
    for name in ("first.csv", "second.csv"):
        (staging_dir / name).write_text("header\nAAA,BUY,1,1,\n")
        trades.load_arriving_files(
            read_staged_file_stream(spark, str(staging_dir)), target, run
        )
    assert values(target.read(), "file_name") == ["first.csv", "second.csv"]
    assert_rows_equal(
        target.beside("failures").read().select("first_bad_record.*"),
        [("bad.csv", 2, "price")],
    )


def test_stale_update_does_not_restore_a_deleted_trade(ledger, deliver, run):
    stream = deliver(CHANGE_COLUMNS, make_change_row(9, "delete", 1))
    with stopping_at(ledger.trades, "replace"):
        trades.follow_changes(stream, ledger, run)
    assert_rows_equal(ledger.trades.read(), small_ledger.TRADES)
    trades.follow_changes(
        deliver(
            CHANGE_COLUMNS,
            make_change_row(8, "update", 1),
            make_change_row(7, "insert", 8),
        ),
        ledger,
        run,
    )
    assert values(ledger.trades.read(), "transaction_id") == [2, 3, 4, 5, 6, 7, 8]


def test_buy_totals_recover_from_a_crash_and_update_the_top_tickers(
    ledger, deliver, run
):
    def deliver_buys(*ticker_quantities):
        return deliver(
            PENDING_TRADE_COLUMNS,
            *(
                (0, None, ticker, "BUY", None, quantity, None, None)
                for ticker, quantity in ticker_quantities
            ),
        )

    target = ledger.namespace.table("bought")
    instruments_df = ledger.instruments.read()
    with stopping_at(target, "replace"):
        trades.maintain_buy_totals(
            deliver_buys(("AAA", 5), ("ABB", 3), ("ZZZ", 99)),
            instruments_df,
            target,
            run,
        )
    trades.maintain_buy_totals(
        deliver_buys(("ABB", 3), ("CCC", 6), ("AAA", 0)), instruments_df, target, run
    )
    assert_rows_equal(
        target.read().drop("company_name"),
        [("AAA", 1, 5, False), ("ABB", 2, 6, True), ("CCC", 1, 6, True)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_totals_for_late_arriving_instrument_include_earlier_buys(
    spark, namespace, deliver, run, broadcast_limit
):
    target = namespace.table("bought")
    buy_row = (0, None, "NEW", "BUY", None, 5, None, None)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        for ticker in ("OLD", "NEW"):
            instruments_df = create_df(
                spark, "ticker_symbol string, company_name string", [(ticker, "Name")]
            )
            trades.maintain_buy_totals(
                deliver(PENDING_TRADE_COLUMNS, buy_row), instruments_df, target, run
            )
    assert_rows_equal(target.read(), [("NEW", "Name", 2, 10, True)])


def test_transfers_build_on_earlier_batches_and_are_applied_exactly_once(
    ledger, deliver, run
):
    first_request = make_transfer_request(1, 3, 1, "100")
    second_request = make_transfer_request(2, 1, 2, "100")
    with stopping_at(ledger.trades, "replace"):
        trades.follow_transfers(
            deliver(TRANSFER_REQUEST_COLUMNS, first_request), ledger, run
        )
    trades.follow_transfers(
        deliver(
            TRANSFER_REQUEST_COLUMNS, first_request, second_request, second_request
        ),
        ledger,
        run,
    )
    assert_rows_equal(
        build_transfer_statement(ledger),
        brute_force.replay(small_ledger.TRADES, [first_request, second_request]),
    )
