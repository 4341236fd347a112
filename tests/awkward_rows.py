"""Edge-case rows for every rule. All names, addresses and malformed strings are synthetic test data."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_ID = 10_000_000

EDGE_CASE_TEXTS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends\\",
    '\\"',
    "two\nlines",
    "crlf\r\ninside",
    "lone\rreturn",
    "\n",
    "\ttab",
    "#hash",
    "é ü ñ",
    "日本語 🎵",
    "NA",
    "null",
    " ",
    "",
]

_BASE_TRIP = {
    "vendorid": 1,
    "tpep_pickup_datetime": datetime(2024, 1, 10, 8, 0),
    "tpep_dropoff_datetime": datetime(2024, 1, 10, 8, 12, 0, 1),
    "passenger_count": 1.0,
    "trip_distance": 2.5,
    "ratecodeid": 1.0,
    "store_and_fwd_flag": "N",
    "pulocationid": 900,
    "dolocationid": 901,
    "payment_type": 1,
    "fare_amount": 14.0,
    "total_amount": 14.0,
    **dict.fromkeys(
        ("extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"), 0.0
    ),
    **dict.fromkeys(("congestion_surcharge", "airport_fee"), 0.0),
}

_TRIP_OVERRIDES = [
    {},
    {},
    {"extra": -0.0},
    {"dolocationid": 902},
    {"airport_fee": nan},
    {"airport_fee": None},
    {"tpep_pickup_datetime": None},
    # This local time falls in the daylight saving time gap.
    {"tpep_pickup_datetime": datetime(2024, 3, 10, 2, 30)},
    {"tpep_pickup_datetime": datetime(2024, 1, 31, 23, 59, 59, 999999)},
    {"tpep_pickup_datetime": datetime(1500, 2, 28)},
    {"tpep_dropoff_datetime": datetime(2024, 1, 10, 8, 0)},
    {"total_amount": inf, "tip_amount": 0.125},
    {"total_amount": -0.125, "tip_amount": -inf},
    {"trip_distance": 0.0, "tolls_amount": 5e-324, "extra": 0.1 + 0.2},
    *({"store_and_fwd_flag": flag} for flag in ("n", "", "NA", " N", None)),
    dict.fromkeys(_BASE_TRIP),
]

_BASE_TRADE = {
    "ticker_symbol": "NZV",
    "trade_type": "SELL",
    "price": 5000.0,
    "quantity": 100,
    "trading_platform": "XTB",
}

_HOLDINGS = [
    (100.25, 2),
    (2000.0, 10),
    (50000.0, 5000),
    (20000.0, 5001),
    (10000.0, 9999),
    (12933.6, 7),
    (1.5, 1),
    (16777216.0, 16777215),
    (3e9, 2**31 - 1),
    (3e9, 2**31 - 5),
    *[(5000.0, 100)] * 30,
]

_INVALID_TRADE_OVERRIDES = [
    *({name: None} for name in _BASE_TRADE),
    *({"ticker_symbol": ticker} for ticker in ("nzv", "NZV ", "", "TOOLONG", "NA")),
    *({"trade_type": side} for side in ("", "BUY ", "SHORT", "🎵🎵🎵🎵", "SHORTS")),
    *({"trading_platform": platform} for platform in ("", "LONG")),
    *({"quantity": quantity} for quantity in (0, -1, 5000, 5001)),
]

_PRICE_TEXTS = [
    "100",
    "100.000001",
    "+500",
    "-0",
    "1e5",
    "500.",
    ".5",
    " 500",
    "500\n",
    "1,250.00",
    "NaN",
    "500f",
    "٥٠٠",
]

# (source, target, amount, credit). Source and target are indexes into the trades above.
_TRANSFERS = [
    (10, 11, "50", None),
    (12, 13, "50.01", "7"),
    (14, 14, "0.5", None),
    (15, 15, "99.5", "1"),
    (16, 17, "-30.5", None),
    (None, 18, "10", None),
    (19, None, "10", None),
    (None, None, "1", None),
    (999, 20, "10", "-9000"),
    (21, 998, "10", None),
    (22, 23, None, "5"),
    (24, 9, "5", None),
    (25, 26, "2500", None),
    (27, 28, "5000", None),
    (29, 30, "5000.01", None),
    (7, 31, "0.4", None),
    (32, 33, "0", None),
    (11, 34, "20", None),
    (34, 10, "20", None),
    (35, 36, "9999999999.99", None),
]

_HEADER = "ticker_symbol,trade_type,price,quantity,description\n"

CSV_TEXTS = [
    None,
    "",
    _HEADER,
    _HEADER.strip(),
    _HEADER + 'A,BUY,1.5,2,"one, ""two""\r\nthree"\r\n\r\n\nNA, x ,"","",back\\',
    _HEADER + ',,,,\n"",,+1,-0,""""\n',
    "\nA,BUY,1,1,after a blank header\n",
    _HEADER + "A,BUY,1,9223372036854775807,日本語 🎵\n" * 2,
    _HEADER + f'A,BUY,1,1,"{"long, " * 20_000}"\n',
    _HEADER + "A,BUY,1,9223372036854775808,x\n",
    _HEADER
    + 'A,BUY,1,1,"sound\nrecord"\nA,BUY,1e3,1,x\nA,BUY,1,12.5,x\nA,BUY,NA,y,x\nA,BUY,1,1\nA,B,1,1,x,\n \n""\n',
]

_BASE_CUSTOMER = {
    "customer_fullname": "Ada Example",
    "email_of_customer": "ada@example.com",
    "address_of_customer": "1 Example Way",
    "active_bool": True,
    "create_date": date(2020, 2, 29),
    "phone_of_customer": "0012",
    "district": "North",
    "postal_code": "00420",
    "city_customer": "Town",
    "country_customer": "Land",
}

_CUSTOMER_OVERRIDES = [
    *(
        {
            "address_of_customer": text,
            "email_of_customer": text,
            "phone_of_customer": text,
        }
        for text in EDGE_CASE_TEXTS
    ),
    {"district": "🎵" * 20},
    {"district": "🎵" * 21, "postal_code": "0" * 11},
    {"email_of_customer": " ADA@example.com ", "phone_of_customer": "000"},
    {"email_of_customer": "bo@example.com", "phone_of_customer": "000"},
    {"email_of_customer": "cy@example.com", "phone_of_customer": "12"},
    {"customer_id": None},
    {"customer_key": None},
    {"customer_id": 2**63 - 1},
    {"customer_id": -(2**63)},
    *(
        {"customer_id": FIRST_ID, "customer_key": 2 * FIRST_ID, "active_bool": active}
        for active in (None, False, True, True)
    ),
]

_BASE_INVOICE_LINE = {
    "invoiceno": "900000",
    "stockcode": "X1",
    "description": "CUP",
    "quantity": "2",
    "invoicedate": "3/12/2023 2:30",
    "unitprice": "2.5",
    "customerid": "16777217",
    "country": "Edge",
}

_INVOICE_LINE_OVERRIDES = [
    {},
    *({"description": text} for text in EDGE_CASE_TEXTS),
    *(
        {"unitprice": price}
        for price in (
            "2.50",
            "3.35",
            "0.125",
            "0.001",
            "-0",
            "1,25",
            "1e3",
            "2.",
            "n/a",
            None,
        )
    ),
    *(
        {"quantity": quantity}
        for quantity in ("+2", "002", "-3", "0", "2.0", "2147483648", " 2", "NULL")
    ),
    *(
        {"invoicedate": time}
        for time in (
            "03/12/2023 02:30",
            "2/30/2023 9:00",
            "1/1/2023 24:00",
            "1/1/23 9:00",
            "x",
        )
    ),
    *(
        {"customerid": customer_id}
        for customer_id in ("16777216.0", "116777217", "99999999999")
    ),
    {"country": "edge", "quantity": "-1"},
    {"country": "edge", "quantity": "-1", "stockcode": "x1"},
    {"invoiceno": "#1"},
    dict.fromkeys(_BASE_INVOICE_LINE),
]


def make_artist(artist_id: str | None, **changes: object) -> dict:
    """Build an artist item for an API page, with ``changes`` overriding the default fields."""
    defaults = {
        "name": "Band",
        "type": "artist",
        "popularity": 5,
        "followers": {"total": 10},
        "genres": ["a, b", "c"],
    }
    return {
        "id": artist_id,
        "external_urls": {"web": "https://music.example/x"},
        **defaults,
        **changes,
    }


def make_api_page(*items: dict | None) -> str:
    """Build the JSON body of a valid API page."""
    return json.dumps({"artists": {"items": items}})


_PAGES = [
    make_api_page(
        make_artist("x1"),
        None,
        make_artist("x1", name="Later", popularity=None),
        {},
        make_artist(None),
    ),
    make_api_page(
        make_artist("x2", genres=["c", None, "c"]),
        make_artist("x3", name="None"),
        make_artist("x4", followers=None),
    ),
    make_api_page(
        make_artist("x5", genres=[]),
        make_artist("x6", genres=[None]),
        make_artist("x7", genres=None),
        make_artist("X7", name=" é\n"),
    ),
    make_api_page(),
    make_api_page(make_artist("cut"))[:-1],
    make_api_page(make_artist("trailing")) + " x",
    f"[{make_api_page(make_artist('in a list'))}]",
    make_api_page(make_artist("quotes")).replace('"', "'"),
    '{"artists": {"items": null}}',
    '{"artists": {"items": {"id": "no list"}}}',
    '{"artists": {"items": ""}}',
    '{"artists": []}',
    "<html>busy</html>",
    "",
    None,
]

BASE_TIME = datetime(2024, 10, 20, 12)


def make_event_payload(
    event_id: str | None, seconds: int, visitor: str | None = "edge", **changes: object
) -> str:
    """Build the JSON payload of a web log event timestamped ``seconds`` after ``BASE_TIME``."""
    event = {
        "id": event_id,
        "time": (BASE_TIME + timedelta(seconds=seconds)).isoformat(),
        "visitor": {"id": visitor},
    }
    return json.dumps(
        event
        | {"request": {"path": "/"}, "response": {"status": 200, "bytes": 10}}
        | changes
    )


MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    '{"id": "a"} x',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"}]',
    "{'id': 'a'}",
    '{"id": "a", "n": 01}',
    '{"id": "a", "x": "\\q"}',
    '{"id": "a", "x": "raw\ttab"}',
    '{"id": "a", "visitor": {"id": tru}}',
    '{"id": "a", "n": 1.}',
]

_PAYLOADS = [
    *MALFORMED_PAYLOADS,
    "{}",
    ' \n{"a": {"b": {"c": {"d": [1, {"e": 2}], "f": null, "g": {}}}}, "A": -1e3, "a.b": true, "k\\"y: 1": "v\\": 2"} ',
    *(
        make_event_payload(f"gap {seconds}", seconds)
        for seconds in (-61, -60, -30, 0, 29, 1829, 3630)
    ),
    make_event_payload("gap 0", 0),
    make_event_payload(None, 0),
    make_event_payload("no visitor", 0, None),
    make_event_payload("empty visitor", 0, ""),
    *(
        make_event_payload("tags", 0, tags=tags)
        for tags in ([], ["a", None, "é"], None)
    ),
    *(
        make_event_payload("size", 0, response={"status": 503, "bytes": size})
        for size in ("-", "12", 1.5, 2.0, True, 2**40)
    ),
    make_event_payload("status", 0, response={"status": "500", "bytes": 1}),
    make_event_payload("flat", 0, response="none", request=["/"]),
    *(
        make_event_payload("time", 0, time=time)
        for time in (
            "2024-02-30T00:00:00",
            "2024-10-20 12:00:00",
            "2024-10-20T12:00:00Z",
            "2024-03-10T02:30:00",
            "",
        )
    ),
]


def _get_trade_id(index: int | None) -> int | None:
    return None if index is None else FIRST_ID + index


def _assign_ids(rows: list[dict], *id_columns: str) -> list[dict]:
    return [
        dict.fromkeys(id_columns, row_id) | row
        for row_id, row in enumerate(rows, start=FIRST_ID)
    ]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    insert_overrides = [
        *_INVALID_TRADE_OVERRIDES,
        *({"price": text} for text in _PRICE_TEXTS),
        *({"description": text} for text in EDGE_CASE_TEXTS),
        *(
            {"run_date": run_date, "description": ""}
            for run_date in (None, date(2024, 10, 31))
        ),
        {"price": "16777220", "quantity": 16777219},
    ]
    change_overrides = [
        *(
            {"change_kind": "update", **overrides}
            for overrides in (*_INVALID_TRADE_OVERRIDES, {"price": nan}, {})
        ),
        *(
            {"change_kind": kind}
            for kind in (None, "DELETE", "upsert", "delete", "insert")
        ),
        {"change_kind": "delete", "transaction_id": None},
        *(
            {"change_kind": kind, "transaction_id": trade_id}
            for trade_id in (FIRST_ID + 39, FIRST_ID + 500)
            for kind in ("update", "delete", "delete", "insert", "insert", "delete")
        ),
    ]
    requests = [
        {
            "asset": asset,
            "from_id": _get_trade_id(source),
            "to_id": _get_trade_id(target),
        }
        | {"amount": amount and Decimal(amount), "credit": credit and Decimal(credit)}
        for asset in ("quantity", "price", "Price", None)
        for source, target, amount, credit in _TRANSFERS
    ]
    pages = [
        {
            "search_term": "edge",
            "page_offset": 50 * (index // 5),
            "fetched_at": BASE_TIME,
            "response_body": body,
        }
        for index, body in enumerate(reversed(_PAGES))
    ]
    base_insert = _BASE_TRADE | {"price": "5000.5", "run_date": date(2024, 11, 1)}
    return {
        "instruments": [],
        "taxi_trips": [_BASE_TRIP | overrides for overrides in _TRIP_OVERRIDES],
        "trades": _assign_ids(
            [
                _BASE_TRADE | {"price": price, "quantity": qty}
                for price, qty in _HOLDINGS
            ],
            "transaction_id",
        ),
        "trade_inserts": _assign_ids(
            [base_insert | overrides for overrides in insert_overrides], "row_no"
        ),
        "trade_changes": _assign_ids(
            [_BASE_TRADE | overrides for overrides in change_overrides],
            "change_id",
            "transaction_id",
        )
        * 2,
        "transfer_requests": _assign_ids(requests, "request_id"),
        "staged_files": _assign_ids(
            [
                {"file_name": f"_é {index}+%2F/~*.csv.gz", "csv_text": text}
                for index, text in enumerate(CSV_TEXTS)
            ],
            "load_id",
        ),
        "customer_details": _assign_ids(
            [_BASE_CUSTOMER | overrides for overrides in _CUSTOMER_OVERRIDES],
            "customer_key",
            "customer_id",
        ),
        "retail_lines": [
            _BASE_INVOICE_LINE | overrides for overrides in _INVOICE_LINE_OVERRIDES
        ],
        "artist_pages": _assign_ids(pages, "fetch_id"),
        "web_logs": _assign_ids(
            [{"arrived_at": BASE_TIME, "payload": text} for text in _PAYLOADS],
            "sequence_no",
        )
        * 2,
    }


def write_with_edge_case_rows(source_dir: str, target_dir: Path) -> None:
    """Copy the datasets from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    for name, rows in _build_edge_case_rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
