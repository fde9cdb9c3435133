"""Helpers for building small test tables and comparing results."""

import datetime as dt
import math
from contextlib import contextmanager
from itertools import count
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from peerprice import files, schemas
from peerprice.operators.normalize import normalize_listings
from peerprice.queries.definitions import build_query_sql

DEPARTURE_DATE = dt.date(2025, 9, 5)
BASE_TIMESTAMP = dt.datetime(2025, 9, 1, 12)

_DELIVERY_SCHEMA = schemas.schema(
    file_id=schemas.BIGINT, file_name=schemas.STRING, received_at=schemas.TIMESTAMP
)
TABLE_SCHEMAS = {
    "listings": schemas.LISTINGS,
    "listing_changes": schemas.LISTING_CHANGES,
    "fare_tiers": schemas.FARE_TIERS,
    "workbooks": schemas.schema(_DELIVERY_SCHEMA, content=BinaryType()),
    "csv_exports": schemas.schema(_DELIVERY_SCHEMA, content=schemas.STRING),
}


def listing(listing_id, operator="Rival", price=500, **fields):
    """Build a valid raw listing. Any two are comparable unless `fields` overrides the defaults."""
    return {
        "listing_id": listing_id,
        "route_number": 1,
        "departure_date": DEPARTURE_DATE,
        "departure_time": "21:00:00",
        "operator_name": operator,
        "bus_type": "AC Sleeper",
        "srp_rank": "50/100",
        "is_ac": "1.0",
        "is_seater": None,
        "is_sleeper": "1.0",
        "weighted_average_price": None if price is None else str(price),
        "total_ratings": "4.4",
        "number_of_reviews": "120",
        "journey_duration_min": "450",
        "available_seats": "20",
        "total_seats": "40",
        "extracted_at": BASE_TIMESTAMP,
        **fields,
    }


def make_change(change_id, change_kind, minute, row):
    return {
        **row,
        "change_id": change_id,
        "change_kind": change_kind,
        "changed_at": BASE_TIMESTAMP + dt.timedelta(minutes=minute),
    }


def make_delivery(file_id, content, name="desk 1.dat", hour=0):
    return {
        "file_id": file_id,
        "file_name": name,
        "received_at": BASE_TIMESTAMP + dt.timedelta(hours=hour),
        "content": content,
    }


def make_arrow_table(rows, table="listings"):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(spark, rows, table="listings"):
    return spark.createDataFrame(make_arrow_table(rows, table), TABLE_SCHEMAS[table])


def make_normalized_df(spark, rows):
    return normalize_listings(make_df(spark, rows))


def write_rows(path, rows, table="listings"):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table), path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write every table to `data_dir` and return its path. Tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", tables.get(name, ()), name)
    return str(data_dir)


def read_rows(data_dir, table="listings"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df):
    """Collect the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_id(df, key="listing_id"):
    return {row[key]: row for row in collect_dicts(df)}


def run_reference_query(name, data_dir=None, **tables):
    """Run a query's reference SQL in DuckDB. Rows passed in `tables` override those in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            if data_dir and table not in tables:
                connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
            else:
                connection.register(
                    table, make_arrow_table(tables.get(table, ()), table)
                )
        result = connection.sql(build_query_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual_df, expected):
    """Assert that rows match on the columns of `actual_df`, ignoring order and float rounding error."""

    def sort_rows(rows):
        def sort_key(row):
            exact_values = [
                (value is None, value) for value in row if not isinstance(value, float)
            ]
            return repr(exact_values), [
                float(f"{value:.6g}") for value in row if isinstance(value, float)
            ]

        return sorted(
            ([row[name] for name in actual_df.columns] for row in rows), key=sort_key
        )

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(collect_dicts(actual_df))
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_df.columns}\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop_at_write(place, skip=0):
    """Simulate a crash before `_SUCCESS` is written to a directory whose path contains the subpath `place`."""
    original_write = DataFrameWriter.parquet
    write_counter = count()

    def failing_write(writer, path, **options):
        if f"/{place}/" not in f"{path}/" or next(write_counter) < skip:
            return original_write(writer, path, **options)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False),
            path,
            **options,
        )
        raise Stopped(path)

    return mock.patch.object(DataFrameWriter, "parquet", failing_write)


def stop_at_move(table, skip=0):
    """Simulate a crash after a partition of `table` is removed but before its replacement is moved in."""
    original_move, move_counter = files._move, count()

    def failing_move(spark, source, target):
        if f"/{table}/{files.PENDING}/" in source and next(move_counter) >= skip:
            raise Stopped(source)
        original_move(spark, source, target)

    return mock.patch.object(files, "_move", failing_move)


def list_data_files(table_dir):
    """Return the Parquet file names in each partition of a table."""
    return {
        partition.name: {file.name for file in partition.rglob("*.parquet")}
        for partition in table_dir.glob("*=*")
    }
