"""Tests for transfer requests that arrive late, are duplicated, or are redelivered with a different amount."""

from tallyhouse.ledger.replay import (
    get_outcome_log,
    replay_deliveries,
    replay_transfers,
    build_transfer_statement,
)
from tallyhouse.ledger.schema import TRANSFER_DELIVERY_COLUMNS, TRANSFER_REQUEST_COLUMNS
from tallyhouse.streaming.runner import Inbox, StreamRun
from tallyhouse.streaming.trades import apply_transfer_deliveries
from tests import brute_force, small_ledger
from tests.helpers import assert_rows_equal, create_df, stopping_at, values
from tests.small_ledger import make_transfer_request


def deduplicate_in_delivery_order(receipts):
    """Keep the first receipt of each request, replacing its ID with the sort key ``(delivery_no, request_id)``."""
    first_by_request_id = {}
    for delivery_no, _, request_id, *request_fields in sorted(
        receipts, key=lambda row: row[:2]
    ):
        first_by_request_id.setdefault(
            request_id, ((delivery_no, request_id), *request_fields)
        )
    return list(first_by_request_id.values())


def test_duplicate_request_id_in_batch_is_applied_once(spark, ledger):
    smaller_request = make_transfer_request(1, 3, 1, "10")
    larger_request = make_transfer_request(1, 3, 1, "20")
    replay_transfers(
        ledger,
        create_df(spark, TRANSFER_REQUEST_COLUMNS, [larger_request, smaller_request]),
    )
    assert_rows_equal(
        build_transfer_statement(ledger),
        brute_force.replay(small_ledger.TRADES, [smaller_request]),
    )
    assert values(get_outcome_log(ledger).confirmed(), "request_id") == [1]


def test_receipt_with_null_delivery_number_is_processed_last(spark, ledger):
    first_request = make_transfer_request(2, 3, 1, "100")
    late_request = make_transfer_request(1, 1, 2, "100")
    receipts = [
        (None, 1, *make_transfer_request(2, 3, 1, "5")),
        (None, 2, *late_request),
        (1, 3, *first_request),
    ]
    assert (
        replay_deliveries(ledger, create_df(spark, TRANSFER_DELIVERY_COLUMNS, receipts))
        == 2
    )
    assert_rows_equal(
        build_transfer_statement(ledger),
        brute_force.replay(
            small_ledger.TRADES, [first_request, (3, *late_request[1:])]
        ),
    )


def test_restarted_stream_applies_first_version_of_each_request_in_delivery_order(
    spark, ledger, tmp_path
):
    # Late-arriving request 1 has sufficient balance only because request 2 is applied first.
    receipts = [
        (1, 7, *make_transfer_request(2, 3, 1, "100")),
        (1, 8, *make_transfer_request(2, 3, 1, "5")),
        (2, 3, *make_transfer_request(2, 3, 1, "1")),
        (2, 9, *make_transfer_request(1, 1, 2, "100")),
    ]
    create_df(spark, TRANSFER_DELIVERY_COLUMNS, receipts).write.parquet(
        str(tmp_path / "inbox")
    )
    stream_df = Inbox(spark, str(tmp_path / "inbox")).stream(TRANSFER_DELIVERY_COLUMNS)
    stream_run = StreamRun(str(tmp_path / "progress"))
    with stopping_at(ledger.trades, "replace"):
        apply_transfer_deliveries(stream_df, ledger, stream_run)
    apply_transfer_deliveries(stream_df, ledger, stream_run)
    assert_rows_equal(
        build_transfer_statement(ledger),
        brute_force.replay(
            small_ledger.TRADES, deduplicate_in_delivery_order(receipts)
        ),
    )
    assert values(get_outcome_log(ledger).confirmed(), "outcome") == [
        "applied",
        "applied",
    ]
