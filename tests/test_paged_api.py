"""Tests for reading from a paginated API."""

from dataclasses import replace
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import paged_api
from tallyhouse.sources.paged_api import HttpFetcher, PagedApi, Response
from tests.helpers import assert_rows_equal, create_df, values

OUTCOME_COLUMNS = ("page_offset", "status", "attempts", "item_count")


@pytest.fixture
def api():
    """Return a fake API with a list of responses per offset, where None simulates a connection reset."""
    responses_by_offset = {
        0: ["<html>", None, '{"items": [1, null]}'],
        10: ['{"items": []}'],
        20: [
            '{"items": [NaN]}',
            '{"items": {}}',
            "[]",
            '{"items": [1',
            '{"items": [1]}',
        ],
        40: ['{"items": [1]}'],
    }

    def fetch(request, attempt):
        if request["page_offset"] not in responses_by_offset:
            return None
        body = responses_by_offset[request["page_offset"]][attempt]
        if body is None:
            raise ConnectionResetError
        return Response(attempt, body)

    return PagedApi(
        fetch, ["items"], page_size=10, last_offset=40, first_pause_seconds=0
    )


def test_pagination_continues_after_failed_empty_and_missing_pages(spark, api):
    pages_df = api.read(create_df(spark, "search_term string", [("jazz",), ("jazz",)]))
    expected = [
        (0, "ok", 3, 2),
        (10, "ok", 1, 0),
        (20, "failed", 4, None),
        (30, "absent", 0, None),
        (40, "ok", 1, 1),
    ]
    assert_rows_equal(pages_df.select(*OUTCOME_COLUMNS), expected)


def test_max_concurrent_calls_limits_partition_count(spark, api):
    pages_df = replace(api, max_concurrent_calls=3).read(
        spark.range(30).selectExpr("string(id) AS search_term")
    )
    assert values(
        pages_df.select(F.spark_partition_id().alias("task")).distinct(), "task"
    ) == [0, 1, 2]


def test_http_fetcher_formats_and_encodes_url(tmp_path):
    (tmp_path / "r&b #1-50.json").write_text("{}")
    fetcher = HttpFetcher(tmp_path.as_uri() + "/{search_term}-{page_offset}.json")
    assert fetcher({"search_term": "r&b #1", "page_offset": 50}, 0).body == "{}"


def test_http_fetcher_distinguishes_missing_page_from_transient_error(monkeypatch):
    errors = [HTTPError("", code, "", {}, None) for code in (404, 429)]
    monkeypatch.setattr(paged_api, "urlopen", Mock(side_effect=errors))
    fetcher = HttpFetcher("https://music.example/search")
    assert fetcher({}, 0) is None
    with pytest.raises(OSError, match="429"):
        fetcher({}, 0)
