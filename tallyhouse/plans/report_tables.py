"""Report tables derived from the warehouse tables after they are loaded."""

from tallyhouse.datasets import retail, trips
from tallyhouse.tables.catalog import Namespace
from tallyhouse.tables.spec import TableSpec

# Maps each report table to its source warehouse table and transformation function.
REPORTS = {
    "daily_zone_totals": ("trips", trips.daily_zone_totals),
    "top_routes": ("trips", trips.top_routes),
    "retail_monthly_totals": ("retail", retail.monthly_totals),
    "retail_top_products": ("retail", retail.top_products),
}


def refresh_reports(namespace: Namespace) -> dict[str, int]:
    """Overwrite each report whose source table exists and return the row count per report."""
    row_counts = {}
    for report_name, (source_table, build_report) in REPORTS.items():
        if namespace.table(source_table).exists():
            report_df = build_report(namespace.table(source_table).read())
            row_counts[report_name] = namespace.table(report_name).replace(
                report_df, TableSpec.of(report_df)
            )
    return row_counts
