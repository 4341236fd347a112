"""Read a paginated API in parallel.

All offsets are known in advance, so each page request is a row and the executors make the API calls.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_PAGES_PER_BATCH = 256

_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "search_term": pa.string(),
        "page_offset": pa.int32(),
        "status": pa.string(),
        "attempts": pa.int32(),
        "fetch_id": pa.int64(),
        "item_count": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "response_body": pa.string(),
    }
)


class Response(NamedTuple):
    """The result of one API call. ``fetch_id`` increases with each call."""

    fetch_id: int
    body: str | None


# Takes a request row and the zero-based attempt number. Returns None if the page does not exist,
# and raises OSError for a retryable failure.
Fetcher = Callable[[Mapping[str, Any], int], Response | None]


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches pages with HTTP GET. ``url`` has placeholders for request columns, such as ``{page_offset}``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, request: Mapping[str, Any], attempt: int) -> Response | None:
        page_url = self.url.format_map(
            {name: quote(str(value), safe="") for name, value in request.items()}
        )
        try:
            with urlopen(
                Request(page_url, headers=dict(self.headers)),
                timeout=self.timeout_seconds,
            ) as response:
                return Response(
                    time.time_ns(), response.read().decode(errors="replace")
                )
        except HTTPError as error:
            if error.code == 404:
                return None
            raise
        except HTTPException as error:
            raise ConnectionError(f"broken reply: {error}") from error


@dataclass(frozen=True)
class PagedApi:
    """A paginated API source. A valid page is well-formed JSON with an array at ``items_path``."""

    fetcher: Fetcher
    items_path: Sequence[str]
    page_size: int = 50
    last_offset: int = 900
    max_attempts: int = 4
    max_concurrent_calls: int = 8
    first_pause_seconds: float = 1.0

    def requests(self, searches: DataFrame) -> DataFrame:
        """Build one request per page offset for each distinct row of ``searches``, which needs a ``search_term``."""
        offsets = F.sequence(F.lit(0), F.lit(self.last_offset), F.lit(self.page_size))
        return searches.distinct().select(
            "*",
            F.explode(offsets).alias("page_offset"),
            F.lit(self.page_size).alias("page_size"),
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each requested page, retrying with exponential backoff until it is valid or attempts run out.

        ``status`` is ``ok``, ``failed`` or, if the page does not exist, ``absent``. An empty or failed page
        doesn't stop pagination. Each evaluation of the result repeats the API calls, so write it out once.
        """
        # Each task makes one call at a time, so the partition count limits concurrency.
        partitioned_df = requests.repartition(
            self.max_concurrent_calls, "search_term", "page_offset"
        )
        schema = from_arrow_schema(_FETCH_RESULT_SCHEMA, prefer_timestamp_ntz=True)
        return partitioned_df.mapInArrow(partial(_fetch_batches, self), schema)

    def read(self, searches: DataFrame) -> DataFrame:
        """Fetch every page of every search."""
        return self.fetch(self.requests(searches))


def _fetch_batches(
    api: PagedApi, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            pages = [
                _fetch_page(api, request)
                for request in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(pages, _FETCH_RESULT_SCHEMA)


def _fetch_page(api: PagedApi, request: Mapping[str, Any]) -> dict[str, Any]:
    page = {
        "search_term": request["search_term"],
        "page_offset": request["page_offset"],
    }
    page |= {"status": "absent", "attempts": 0}
    for attempt in range(api.max_attempts):
        if attempt:
            time.sleep(api.first_pause_seconds * 2 ** (attempt - 1))
        try:
            response = api.fetcher(request, attempt)
        except OSError:
            response = Response(0, None)
        if response is None:
            break
        now = datetime.now(UTC).replace(tzinfo=None)
        page |= {
            "status": "failed",
            "attempts": attempt + 1,
            "fetched_at": now,
            "response_body": response.body,
        }
        items = _extract_items(response.body, api.items_path)
        if items is not None:
            return page | {
                "status": "ok",
                "fetch_id": response.fetch_id,
                "item_count": len(items),
            }
    return page


def _extract_items(body: str | None, path: Sequence[str]) -> list[Any] | None:
    try:
        # json.loads accepts NaN and Infinity by default, but they are not valid JSON; int() rejects them.
        value = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, list) else None
