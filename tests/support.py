"""Test helpers for building landing directories and comparing results with reference SQL."""

import io
import json
import math
import re
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.plain_sql import load_plain_sql
from wardhouse.sources.schemas import SCHEMAS, TICKET_KEYS


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples with a known size, so the optimizer treats it as small."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def append_to_landing(landing_dir, table: str, rows: list[dict]) -> None:
    """Append the rows to a landing table as one Parquet file. Omitted columns are null."""
    table_dir = Path(landing_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
    pq.write_table(
        arrow_table, table_dir / f"file-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_landing(landing_dir, **tables: list[dict]) -> str:
    """Create a landing directory with the given rows. All other tables are empty."""
    for name in SCHEMAS:
        append_to_landing(landing_dir, name, tables.get(name, []))
    return str(landing_dir)


def ticket(idchamado, fields=(), without=(), **overrides) -> dict:
    """Build a helpdesk ticket with every required key except those listed in `without`."""
    defaults = dict.fromkeys(TICKET_KEYS) | {
        "idchamado": idchamado,
        "campospersonalizados": fields,
    }
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if key not in without
    }


def make_page_body(*items, total=None) -> str:
    return json.dumps(
        {"total_itens": len(items) if total is None else total, "data": items}
    )


def run_sql(landing_dir, sql: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a landing directory."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for path in Path(landing_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def run_reference_query(landing_dir, name: str) -> pa.Table:
    return run_sql(landing_dir, load_plain_sql(name))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows in a deterministic order, with nulls first and floats as the last sort keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_results_equal(actual: DataFrame | pa.Table, wanted: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    schemas = [
        [(c.name, str(c.type)) for c in table.schema] for table in (actual, wanted)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    for row, expected_row in zip(to_sorted_rows(actual), to_sorted_rows(wanted)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"row {row}, expected {expected_row}"
    assert (
        actual.num_rows == wanted.num_rows
    ), f"{actual.num_rows} rows, not {wanted.num_rows}"


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return value == wanted


def run_concurrently(tasks: Mapping[object, Callable]) -> dict[object, Future]:
    """Run tasks in a thread pool, since single-threaded planning dominates small Spark jobs."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


def get_selected_params(request, param_name: str) -> list:
    """Return a parameter's values for this module's selected tests that use the calling fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return [
        test.callspec.params[param_name]
        for test in tests
        if test.module is request.module
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_shuffle_rows(df: DataFrame) -> float:
    """Return the largest row count of any shuffle stage. Call after collecting `df`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    row_counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue())
    return max(map(float, row_counts), default=0)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
