"""The ledger's maintenance script of bulk updates and deletes."""

from collections.abc import Sequence

from tallyhouse.ledger.book import Ledger
from tallyhouse.tables.statements import (
    Delete,
    Statement,
    StatementReport,
    Update,
    run_script,
)

# Suffix appended to the names of companies whose ticker starts with N.
NAME_SUFFIX = " (Fresher Data Engineer)"

DELETE_BLOCK_TRADES = Delete("quantity > 5000")
RAISE_LOW_PRICES = Update({"price": "double(price) * 1.10D"}, "price <= 20000")

# (table name, statement) pairs in execution order.
MAINTENANCE_SCRIPT = (
    ("trades", Update({"price": "double(price) * 2"}, "price < 10000")),
    (
        "instruments",
        Update(
            {"company_name": f"company_name || '{NAME_SUFFIX}'"},
            "ticker_symbol LIKE 'N%'",
        ),
    ),
    ("trades", DELETE_BLOCK_TRADES),
    ("trades", RAISE_LOW_PRICES),
    (
        "trades",
        Update({"quantity": "500"}, "ticker_symbol = 'NZV' AND trade_type = 'BUY'"),
    ),
    (
        "trades",
        Update({"trade_type": "'BUY'"}, "transaction_id = 7 AND ticker_symbol = 'QRX'"),
    ),
)


def run_maintenance(
    ledger: Ledger, script: Sequence[tuple[str, Statement]] = MAINTENANCE_SCRIPT
) -> list[StatementReport]:
    """Run a script on the ledger. A statement that would violate a constraint has no effect; later ones still run."""
    return run_script(ledger.namespace, script)
