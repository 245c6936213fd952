"""The JDBC upsert's merge statement, checked as text: no database runs in
the tests."""

import pytest

from tickwise import config as C
from tickwise import schemas
from tickwise.sinks.jdbc import merge_statement


def test_postgres_statement_upserts_every_value_column():
    sql = merge_statement("jdbc:postgresql://db:5432/quotes", "stock_raw_data", "stage_1")
    assert sql.startswith("INSERT INTO stock_raw_data (symbol, timestamp, open_price")
    assert "ON CONFLICT (symbol, timestamp) DO UPDATE SET" in sql
    for c in ["open_price", "high_price", "low_price", "close_price", "volume", "data_type"]:
        assert f"{c} = EXCLUDED.{c}" in sql


def test_metric_statement_leaves_the_other_metric():
    sql = merge_statement("jdbc:postgresql://db:5432/quotes", "stock_analytics", "stage_2", C.ANALYTICS_KEY, ["avg_price"])
    assert sql == ("INSERT INTO stock_analytics (symbol, timestamp, window_size, avg_price) "
                   "SELECT DISTINCT symbol, timestamp, window_size, avg_price FROM stage_2 "
                   "ON CONFLICT (symbol, timestamp, window_size) DO UPDATE SET avg_price = EXCLUDED.avg_price")


@pytest.mark.parametrize("ddl, schema", [
    (schemas.RAW_TABLE_DDL, schemas.STOCK_RAW_DATA), (schemas.ANALYTICS_TABLE_DDL, schemas.STOCK_ANALYTICS),
    (schemas.INDICATORS_TABLE_DDL, schemas.STOCK_INDICATORS)])
def test_relational_tables_have_the_result_columns(ddl, schema):
    lines = [line.split()[0] for line in ddl.format(table="t").splitlines()[1:-1]]
    assert [c for c in lines if c.islower()] == schema.names


def test_standard_merge_statement():
    sql = merge_statement("jdbc:derby:memory:q", "RAW", "STAGE")
    assert sql.startswith("MERGE INTO RAW t USING (SELECT DISTINCT symbol, timestamp, ")
    assert "FROM STAGE) s ON t.symbol = s.symbol AND t.timestamp = s.timestamp" in sql
    assert "WHEN MATCHED THEN UPDATE SET open_price = s.open_price" in sql
    assert "WHEN NOT MATCHED THEN INSERT" in sql
