"""Warehouse datasets: schemas, cleaning logic, and the reports and models built on them."""
