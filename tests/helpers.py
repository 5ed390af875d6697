"""Helpers for building small test tables and comparing results."""

import gzip
import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quadpulse.queries.defaults import NOW
from quadpulse.schemas import TABLE_SCHEMAS
from quadpulse.sources.tables import create_local_df


def action(event_type, user="u", target=None, at=NOW - 1, year=None, metric=None):
    """Build an action row without its arrival number."""
    return at, event_type, target, metric, user, year


def with_arrival_numbers(actions):
    return [(number, *row) for number, row in enumerate(actions, start=1)]


def action_table(spark, actions):
    """Build an `app_actions` DataFrame, assigning arrival numbers in input order."""
    return create_local_df(
        spark, with_arrival_numbers(actions), TABLE_SCHEMAS["app_actions"]
    )


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def log_line(timestamp=NOW - 1, **payload):
    return json.dumps({"timestamp": timestamp, "payload": json.dumps(payload)})


def gzip_lines(*lines, end="\n"):
    return gzip.compress("".join(line + end for line in lines).encode())


def write_tables(directory, tables):
    """Write each {table name: row tuples} entry as Parquet and return the directory."""
    Path(directory).mkdir(exist_ok=True)
    for name, rows in tables.items():
        records = [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, f"{directory}/{name}.parquet")
    return str(directory)


def read_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_document(directory):
    """Read an exported dashboard by concatenating its part files."""
    return json.loads(
        "".join(part.read_text() for part in sorted(directory.glob("part-*")))
    )


def read_committed_document(directory):
    """Read the dashboard document listed in the latest manifest, as a front end would."""
    manifest = json.loads(max(directory.glob("manifests/*.json")).read_text())
    return json.loads(
        "".join((directory / part).read_text() for part in manifest["document"])
    )


def run_sql(data_dir, statement):
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


class CollectedResult:
    """An eagerly collected result exposing the subset of the DataFrame API that assertions use."""

    def __init__(self, df):
        self.columns = df.columns
        self.dtypes = df.dtypes
        self._rows = df.collect()

    def collect(self):
        return self._rows


@contextmanager
def running_ahead(request, spark, data_dir):
    """Submit the `query` of each selected test in the module and yield {query: future}.

    Spark scheduling dominates run time on small tables, so several queries run concurrently.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            q: pool.submit(lambda query: CollectedResult(query(spark, data_dir)), q)
            for q in queries
        }
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(df, data_dir, statement):
    columns, rows = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_rows(df, rows)


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows, in any order and within float tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
