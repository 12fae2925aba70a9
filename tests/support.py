"""Helpers for building small tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from salesmart import plain_sql
from salesmart.sources import tables

INPUT_TABLES = (
    tables.RAW_TRANSACTIONS,
    tables.TRANSACTION_RECORDS,
    tables.PRICE_PAYLOADS,
    tables.INDICATOR_PAYLOADS,
    tables.DAILY_PRICES,
    tables.INGESTION_LOG,
    tables.VALIDATION_LOG,
    *tables.STAR_TABLES,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day, 6) for day in (8, 9, 10))


def sale(transaction_id="t1", **changes):
    """Build a valid raw transaction with optional column overrides."""
    return {
        "transaction_id": transaction_id,
        "date": datetime(2024, 1, 7, 12),
        "customer_id": "CUST-1",
        "product_sku": "SKU-1",
        "region": "EMEA",
        "revenue_usd": 100.0,
        "units_sold": 2,
        "channel": "Direct",
        "rep_id": "REP-1",
        "batch_at": MONDAY,
    } | changes


def make_price_body(close_by_day):
    """Build a mock price feed response with the given closing price for each day."""
    bar = {"1. open": "1", "2. high": 2, "3. low": "0.5", "5. volume": 2**40}
    series = {day: bar | {"4. close": close} for day, close in close_by_day.items()}
    return json.dumps({"Time Series (Daily)": series})


def make_growth_body(value):
    """Build a mock GDP growth feed response with one observation."""
    return json.dumps(
        [{"page": 1}, [{"countryiso3code": "XAB", "date": "2023", "value": value}]]
    )


def write_star(data_dir, sales):
    """Write star schema tables for `sales`, each a dict of overrides to the default `sale`."""
    sales = [
        sale(f"t{n}", date=date(2024, 1, 7)) | overrides
        for n, overrides in enumerate(sales)
    ]
    for row in sales:
        day = row["date"]
        row |= {"date_key": int(f"{day:%Y%m%d}"), "year": day.year, "month": day.month}
        row |= {"quarter": (day.month + 2) // 3, "category": "General"}
        row |= {"region_name": row["region"], "acquisition_channel": row["channel"]}
    natural_keys = {
        "region_key": "region",
        "product_key": "product_sku",
        "customer_key": "customer_id",
    }
    for key, natural_key in natural_keys.items():
        surrogate_keys = {}
        for row in sales:
            row[key] = surrogate_keys.setdefault(row[natural_key], len(surrogate_keys))
    for table in tables.STAR_TABLES:
        key = next(iter(table.columns))
        write_table(data_dir, table, list({row[key]: row for row in sales}.values()))


def write_file(path, table, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_table(data_dir, table, rows):
    """Write rows (dicts or tuples) to a single Parquet file named after the table."""
    write_file(Path(data_dir) / f"{table.name}.parquet", table, rows)


def read_table(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def list_parquet_files(data_dir):
    """Recursively find all Parquet paths under `data_dir`."""
    return set(Path(data_dir).rglob("*.parquet"))


def collect_sorted_rows(df):
    """Collect rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in `data_dir` and return column names and rows."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'").fetchall()
    result = connection.execute(sql)
    return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, query_name):
    columns, expected = run_sql(data_dir, plain_sql.statement(query_name))
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_table_paths(spark):
    """Disable auto-broadcast and partition coalescing so small inputs use large-table plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
