"""The trade ledger: two tables with constraints, their reports, and the feeds and transfers that update them."""
