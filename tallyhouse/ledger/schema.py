"""Schemas and constraints for the two ledger tables, and schemas for their input feeds."""

from tallyhouse.operators.quality import Check, max_length, not_null
from tallyhouse.tables.spec import ForeignKey, TableSpec, primary_key

# Used when a trade doesn't specify a platform.
DEFAULT_PLATFORM = "XTB"

# Columns that a trading desk must supply; the id is generated and the platform has a default.
REQUIRED_COLUMNS = ("ticker_symbol", "trade_type", "price", "quantity")

LENGTH_CHECKS = (
    max_length("ticker_symbol", 5),
    max_length("trade_type", 4),
    max_length("trading_platform", 3),
)

QUANTITY_POSITIVE = Check("quantity_positive", "quantity > 0", ("quantity",))

# The price is the total trade value, so price > quantity requires a price per share above 1.
VALUE_CHECKS = (
    Check("price_positive", "price > 0", ("price",)),
    QUANTITY_POSITIVE,
    Check("price_above_quantity", "double(price) > quantity", ("price", "quantity")),
)

DESCRIPTION_NOT_EMPTY = Check(
    "description_not_empty", "description <> ''", ("description",)
)

INSTRUMENTS = TableSpec(
    columns={"ticker_symbol": "string", "company_name": "string"},
    rules=(
        *primary_key("ticker_symbol"),
        max_length("ticker_symbol", 5),
        not_null("company_name"),
        max_length("company_name", 255),
    ),
)

TRADES = TableSpec(
    columns={
        "transaction_id": "bigint",
        "ticker_symbol": "string",
        "trade_type": "string",
        "price": "float",
        "quantity": "int",
        "trading_platform": "string",
    },
    rules=(
        *primary_key("transaction_id"),
        *map(not_null, (*REQUIRED_COLUMNS, "trading_platform")),
        Check("price_is_number", "NOT isnan(price)", ("price",)),
        *LENGTH_CHECKS,
        *VALUE_CHECKS,
        ForeignKey("known_ticker", "ticker_symbol", "instruments", "ticker_symbol"),
    ),
    defaults={"trading_platform": DEFAULT_PLATFORM},
    serial="transaction_id",
)

PENDING_TRADE_COLUMNS = {
    "row_no": "bigint",
    "run_date": "date",
    "ticker_symbol": "string",
    "trade_type": "string",
    "price": "string",
    "quantity": "int",
    "trading_platform": "string",
    "description": "string",
}

CHANGE_COLUMNS = {
    "change_id": "bigint",
    "issued_at": "timestamp_ntz",
    "change_kind": "string",
    **TRADES.columns,
}

TRANSFER_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "asset": "string",
    "from_id": "bigint",
    "to_id": "bigint",
    "amount": "decimal(12,2)",
    "credit": "decimal(12,2)",
}

# A transfer request with its delivery metadata. Deliveries arrive in delivery_no order.
TRANSFER_DELIVERY_COLUMNS = {
    "delivery_no": "int",
    "receipt_no": "bigint",
    **TRANSFER_REQUEST_COLUMNS,
}
