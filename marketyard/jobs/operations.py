"""Jobs that run the end-to-end pipeline from extract to dashboard and monitor its recurring refreshes."""

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.times import timestamp_lit
from marketyard.jobs.defaults import RUN_TIME
from marketyard.jobs.marts import write_marts
from marketyard.jobs.sync import build_collection, build_collections
from marketyard.model.documents import COLLECTIONS
from marketyard.operators.ids import replace_ids_with_surrogates
from marketyard.operators.rows import union_all
from marketyard.parallel import run_in_parallel
from marketyard.plans.document_queries import CONTROL_QUERIES
from marketyard.plans.marts import MARTS, sales_dashboard, segments_dashboard
from marketyard.sources.core_tables import load_core
from marketyard.sources.document_store import read_collection
from marketyard.sources.extract import LazyTables, open_tables
from marketyard.sources.months import read_core
from marketyard.sources.warehouse import Release, Warehouse

REFRESH_RUNS_TABLE = "refresh_runs"

_DASHBOARDS = {
    "sales_by_category_monthly": sales_dashboard,
    "customer_segments": segments_dashboard,
}


def run_load_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load an extract, derive the marts and documents from the loaded rows, and return the sales dashboard.

    Each stage commits as one release. A rerun with the same arguments skips completed stages.
    With `strict`, any invalid row fails the first stage and nothing is published.
    """
    warehouse = Warehouse(spark, output_dir)
    core_tables = LazyTables(
        lambda name: replace_ids_with_surrogates(read_core(warehouse, name))
    )
    stages = {
        "core": lambda release: load_core(
            release, open_tables(spark, data_dir), run_time, strict
        ),
        "marts": lambda release: write_marts(release, core_tables),
        "documents": lambda release: build_collections(release, core_tables, run_time),
        "controls": _write_controls,
    }
    run_params = {
        "data_dir": str(data_dir),
        "run_time": run_time.isoformat(),
        "strict": strict,
    }
    finished_stages = (
        warehouse.marks["finished_stages"]
        if warehouse.marks.get("run") == run_params
        else []
    )
    for name, stage in stages.items():
        if name not in finished_stages:
            finished_stages = [*finished_stages, name]
            with warehouse.release() as release:
                stage(release)
                release.marks.update(run=run_params, finished_stages=finished_stages)
    return warehouse.read("sales_dashboard").orderBy("position")


def monitor_refresh_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh each mart and collection, log its duration and stored size, and return the log of all runs.

    Refreshes run sequentially so that resource contention does not distort the timings.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    log_entries = []
    for name in [*MARTS, *COLLECTIONS]:
        start_time = time.perf_counter()
        with warehouse.release() as release:
            if name in MARTS:
                write_marts(release, tables, [name])
            else:
                build_collection(release, tables, name, run_time)
        duration_seconds = time.perf_counter() - start_time
        usage = warehouse.usage(name)
        log_entry = warehouse.read(name).agg(
            timestamp_lit(run_time).alias("run_time"),
            F.lit("mart" if name in MARTS else "collection").alias("output_kind"),
            F.lit(name).alias("output_name"),
            F.lit(duration_seconds).alias("duration_seconds"),
            F.count("*").alias("row_count"),
            F.lit(usage.files).cast("long").alias("file_count"),
            F.lit(usage.bytes).cast("long").alias("stored_bytes"),
        )
        log_entries.append(log_entry)
    with warehouse.release() as release:
        release.append(REFRESH_RUNS_TABLE, union_all(log_entries))
    return warehouse.read(REFRESH_RUNS_TABLE)


def _write_controls(release: Release) -> None:
    """Run each dashboard and document query on the stored outputs, and store the result under the query's name."""
    queries = _DASHBOARDS | CONTROL_QUERIES

    def write_query_result(name: str) -> None:
        source_df = (
            read_collection(release, COLLECTIONS[name])
            if name in COLLECTIONS
            else release.read(name)
        )
        release.replace(queries[name].__name__, queries[name](source_df))

    run_in_parallel(release.spark, queries, write_query_result)
