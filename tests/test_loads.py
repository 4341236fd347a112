"""Tests for warehouse loads: load reports, rejected rows and state after a failure."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from tallyhouse.queries import loads as load_queries
from tests.awkward_rows import BASE_TIME
from tests.helpers import create_df, values

# Synthetic export with a duplicate row, a missing customer ID and an unparseable price.
RETAIL_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1,A,CRÈME,2,1/2/2023 9:05,3.35,16777217,Land
1,A,CRÈME,+2,01/02/2023 09:05,3.350,16777216,Land
2,B,JUG,1,1/2/2023 9:05,1,NA,Land
3,B,JUG,1,1/2/2023 9:05,"1,25",5,Land
"""


@pytest.fixture
def retail_source(tmp_path):
    (tmp_path / "retail.csv").write_bytes(RETAIL_CSV.encode("latin-1"))
    return str(tmp_path / "retail.csv")


def create_pages_df(spark, *bodies):
    rows = [(fetch_id, BASE_TIME, body) for fetch_id, body in enumerate(bodies)]
    return create_df(
        spark, "fetch_id bigint, fetched_at timestamp_ntz, response_body string", rows
    )


def test_trip_reconciliation_flags_only_date_with_modified_value(
    spark, data_dir, monkeypatch
):
    converted_df = load_queries._converted(spark, data_dir)["parquet"]
    pickup_time = (
        converted_df.filter("month(tpep_pickup_datetime) = 1")
        .first()
        .tpep_pickup_datetime
    )
    modified_df = converted_df.withColumn(
        "vendorid", F.expr(f"if(tpep_pickup_datetime = '{pickup_time}', -1, vendorid)")
    )
    monkeypatch.setattr(load_queries, "_converted", lambda *_: {"parquet": modified_df})
    assert values(
        load_queries.reconciled_trips(spark, data_dir).filter("NOT same_rows"),
        "pickup_date",
    ) == [pickup_time.date()]
