"""Helpers for building test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigilog import schemas
from vigilog.relational.lookup import BROADCAST_BYTES_CONF

# Simulate large tables by disabling broadcast joins and shuffle partition coalescing.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in schema order, or dicts whose missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_attack_log(spark, records):
    """Build an attack log DataFrame from partial records, assigning row IDs starting at 1."""
    rows = [{"row_id": row_id, **record} for row_id, record in enumerate(records, 1)]
    return make_df(spark, schemas.ATTACK_LOG, rows)


def write_tables(output_dir, **tables):
    """Write the given tables as Parquet and return the directory path. Omitted tables are empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def evaluate_expression(spark, expression, values, data_type="string"):
    """Apply ``expression`` to each of ``values`` and return the results in input order."""
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    results = df.select("position", expression(F.col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def to_sorted_tuples(df, *columns):
    """Collect ``df`` as deterministically sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _sort_key(row):
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert rows are equal in any order, within float tolerance. Either side may be a DataFrame."""
    actual, expected = (
        sorted(
            map(tuple, side.collect() if hasattr(side, "collect") else side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, query, data_dir):
    columns, rows = run_sql(query, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def read_table_rows(data_dir, table_name):
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Return the number of records written by each shuffle when ``df`` was collected."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with the physical plan of each action run in the block."""
    plans = []
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_executions(n):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - n), n
        )
        return [executions.apply(i) for i in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in get_latest_executions(1)), default=-1
    )
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in get_latest_executions(200)
        if e.executionId() > last_execution_id
    ]


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def get_file_mtimes(directory):
    """Map the path of every file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
