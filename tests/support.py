"""Helpers for building small tables and comparing results."""

import math
import re
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema

from dealsift.schemas import INPUT_TABLES
from dealsift.sources.tables import table_path

SQL_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def table_rows(folder, table_name):
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    df = spark.range(1).select(
        explode(lit(list(values)).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_column_results(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, cases, data_type)))
        == cases
    )


def run_sql(folder, query):
    """Run a DuckDB query on the tables in ``folder`` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(table_path(folder, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(query)
        return [
            (name, SQL_TYPES[str(sql_type)])
            for name, sql_type, *_ in result.description
        ], result.fetchall()


def assert_equals_sql(result, folder, query):
    expected_dtypes, expected_rows = run_sql(folder, query)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)


def assert_same_rows(result, expected):
    """Assert that a DataFrame matches the expected tuples or dicts, ignoring row order and float rounding error."""
    expected = [
        tuple(row[name] for name in result.columns) if isinstance(row, dict) else row
        for row in expected
    ]
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (result.collect(), expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def plan_of(result):
    return result._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(result):
    """Return the names of all columns that are shuffled in the physical plan."""
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of the stages that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # A long session evicts skipped stages, which have no metrics, but retains the last 900 executed stages.
    assert len(stage_ids) < 900
    for stage_id in stage_ids:
        try:
            stages.append(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            assert "No stage with id" in str(error)
    assert stages


@contextmanager
def stop_before_commit(folder):
    """Inject a crash between writing and committing a new version of ``folder``, and assert that the block raises."""
    original_commit = folder.commit

    @contextmanager
    def failing_commit(*args, **kwargs):
        with original_commit(*args, **kwargs) as version:
            yield version
            raise SimulatedCrash("stopped before the commit")

    with patch.object(folder, "commit", failing_commit), pytest.raises(
        Exception, match="stopped before the commit"
    ):
        yield


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
