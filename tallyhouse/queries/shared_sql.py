"""DuckDB SQL for intermediate results shared by several queries.

Constants are hardcoded here rather than imported from the jobs, so a wrong constant in a job fails the comparison.
"""

# Strings that represent a missing value.
NULL_MARKERS = """(
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)"""

# Maximum length, in characters, of each string column in the warehouse customers table.
CUSTOMER_LENGTHS = {
    **dict.fromkeys(
        ("customer_fullname", "email_of_customer", "address_of_customer"), 256
    ),
    **{
        "phone_of_customer": 20,
        "district": 20,
        "postal_code": 10,
        "city_customer": 50,
        "country_customer": 50,
    },
}

# The trip schema, in column order.
TRIP_TYPES = {
    "vendorid": "bigint",
    **dict.fromkeys(("tpep_pickup_datetime", "tpep_dropoff_datetime"), "timestamp_ntz"),
    **dict.fromkeys(("passenger_count", "trip_distance", "ratecodeid"), "double"),
    "store_and_fwd_flag": "string",
    **dict.fromkeys(("pulocationid", "dolocationid", "payment_type"), "bigint"),
    **dict.fromkeys(
        ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"), "double"
    ),
    **dict.fromkeys(
        (
            "improvement_surcharge",
            "total_amount",
            "congestion_surcharge",
            "airport_fee",
        ),
        "double",
    ),
}

INTEGER_PATTERN = "'[+-]?[0-9]+'"
DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"

TRADE_FIELDS = (
    "transaction_id, ticker_symbol, trade_type, price, quantity, trading_platform"
)

PASSES_LEDGER_RULES = """(
    ticker_symbol IN (SELECT ticker_symbol FROM instruments) AND length(ticker_symbol) <= 5
    AND length(trade_type) <= 4 AND length(trading_platform) <= 3
    AND NOT isnan(price) AND price::DOUBLE > quantity AND quantity > 0
)"""

PRICED_INSERTS = f"""(
    SELECT * REPLACE (CASE WHEN regexp_full_match(price, {DECIMAL}) THEN try_cast(price AS FLOAT) END AS price),
           price AS price_text
    FROM trade_inserts
)"""

ACCEPTED_INSERTS = f"""(
    SELECT * FROM (SELECT * REPLACE (coalesce(trading_platform, 'XTB') AS trading_platform) FROM {PRICED_INSERTS})
    WHERE {PASSES_LEDGER_RULES}
)"""

VALID_CHANGES = f"""(
    SELECT DISTINCT * FROM trade_changes
    WHERE transaction_id IS NOT NULL
      AND (change_kind = 'delete' OR change_kind IN ('insert', 'update') AND {PASSES_LEDGER_RULES})
)"""

MERGED_TRADES = f"""(
    SELECT {TRADE_FIELDS} FROM (FROM trades UNION ALL BY NAME FROM {VALID_CHANGES})
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_kind IS DISTINCT FROM 'delete'
)"""

_WITHOUT_NAN = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name, dtype in TRIP_TYPES.items()
    if dtype == "double"
)

TRIPS_WITHOUT_NAN = f"(SELECT * REPLACE ({_WITHOUT_NAN}) FROM taxi_trips)"

TRIPS_THROUGH_CSV = f"""(
    SELECT * REPLACE (CASE WHEN store_and_fwd_flag NOT IN {NULL_MARKERS} THEN store_and_fwd_flag END AS store_and_fwd_flag)
    FROM {TRIPS_WITHOUT_NAN}
)"""

CLEAN_TRIPS = (
    f"(SELECT DISTINCT * FROM {TRIPS_WITHOUT_NAN} WHERE COLUMNS(*) IS NOT NULL)"
)

RETAIL_VALUES = {
    "quantity": f"CASE WHEN regexp_full_match(quantity, {INTEGER_PATTERN}) THEN try_cast(quantity AS INTEGER) END",
    "invoicedate": (
        r"CASE WHEN regexp_full_match(invoicedate, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') "
        "THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END"
    ),
    "unitprice": f"CASE WHEN regexp_full_match(unitprice, {DECIMAL}) THEN try_cast(unitprice AS FLOAT) END",
    "customerid": f"CASE WHEN regexp_full_match(customerid, {DECIMAL}) THEN try_cast(customerid AS FLOAT) END",
}


def _shortest_decimal(float_expr: str) -> str:
    candidates = ", ".join(
        f"printf('%.{precision}e', {float_expr})" for precision in (5, 6, 7, 8)
    )
    return f"list_filter([{candidates}], lambda text: text::FLOAT = {float_expr})[1]::DOUBLE"


CLEAN_LINES = f"""(
    SELECT DISTINCT * FROM (
        SELECT invoiceno AS orderid, stockcode AS productid, description,
               ({RETAIL_VALUES["quantity"]})::BIGINT AS quantity,
               {RETAIL_VALUES["invoicedate"]} AS orderdate,
               {_shortest_decimal(RETAIL_VALUES["unitprice"])} AS unitprice,
               {_shortest_decimal(RETAIL_VALUES["customerid"])} AS customerid,
               country
        FROM retail_lines WHERE COLUMNS(*) NOT IN {NULL_MARKERS}
    ) WHERE COLUMNS(*) IS NOT NULL
)"""

PARSED_PAGES = """(
    SELECT * EXCLUDE (page), CASE WHEN json_type(page, '$.artists.items') = 'ARRAY'
                                  THEN json_extract(page, '$.artists.items[*]') END AS items
    FROM (SELECT *, CASE WHEN json_valid(response_body) THEN response_body END AS page FROM artist_pages)
)"""

ARTIST_ITEMS = f"""(
    SELECT fetch_id, fetched_at, place, item ->> '$.external_urls.web' AS personal_page,
           (item ->> '$.followers.total')::BIGINT AS followers, (item -> '$.genres')::VARCHAR[] AS genres,
           item ->> '$.id' AS id, item ->> '$.name' AS name, (item ->> '$.popularity')::BIGINT AS popularity,
           item ->> '$.type' AS type
    FROM (SELECT fetch_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
          FROM {PARSED_PAGES})
)"""

FLAT_ARTISTS = f"""(
    SELECT personal_page, followers,
           array_to_string([coalesce(genre, 'None') FOR genre IN genres], ', ') AS genres, id, name, popularity, type
    FROM {ARTIST_ITEMS}
)"""

LOG_EVENTS = r"""(
    SELECT sequence_no, arrived_at, event, event ->> '$.id' AS event_id,
           CASE WHEN regexp_full_match(event ->> '$.time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(event ->> '$.time', '%Y-%m-%dT%H:%M:%S') END AS event_time,
           event ->> '$.visitor.id' AS visitor_id, event ->> '$.visitor.ip' AS ip,
           event ->> '$.visitor.agent' AS agent, event ->> '$.request.method' AS method,
           event ->> '$.request.path' AS path,
           CASE WHEN json_type(event, '$.response.status') LIKE '%BIGINT'
                THEN try_cast(event ->> '$.response.status' AS INTEGER) END AS status,
           CASE WHEN json_type(event, '$.response.bytes') LIKE '%BIGINT'
                THEN try_cast(event ->> '$.response.bytes' AS BIGINT) END AS bytes,
           array_to_string([coalesce(tag, 'None') FOR tag IN try_cast(event -> '$.tags' AS VARCHAR[])], ', ') AS tags
    FROM (
        SELECT *, CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
                       THEN payload END AS event
        FROM web_logs
    )
)"""
