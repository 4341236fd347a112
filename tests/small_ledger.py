"""Ledger test data small enough to verify by hand. Every price is exactly representable as a 32-bit float."""

from decimal import Decimal

INSTRUMENTS = [
    ("AAA", "Alpha"),
    ("ABB", "Abbey"),
    ("CCC", "Cobalt"),
    ("DDD", "Never traded"),
]

TRADES = [
    (1, "AAA", "BUY", 1999.5, 100, "XTB"),
    (2, "AAA", "BUY", 2000.0, 200, "XTB"),
    (3, "AAA", "BUY", 50000.0, 300, "XTB"),
    (4, "ABB", "BUY", 9000.25, 600, "XTB"),
    (5, "ABB", "SELL", 49999.5, 6000, "XTB"),
    (6, "CCC", "BUY", 100.25, 2, "XTB"),
    (7, "CCC", "SELL", 20000.0, 40, "XTB"),
]


def make_change_row(
    change_id: int,
    change_type: str | None,
    trade_id: int | None,
    quantity: int = 1,
    ticker: str = "AAA",
) -> tuple:
    """Build a change feed row."""
    trade_values = (
        (None,) * 5
        if change_type == "delete"
        else (ticker, "BUY", 5000.0, quantity, "XTB")
    )
    return (change_id, None, change_type, trade_id, *trade_values)


def make_transfer_request(
    request_id: int,
    from_id: int | None,
    to_id: int | None,
    amount: str | None,
    asset: str | None = "quantity",
    credit: str | None = None,
) -> tuple:
    """Build a transfer request row."""
    return (
        request_id,
        asset,
        from_id,
        to_id,
        amount and Decimal(amount),
        credit and Decimal(credit),
    )
