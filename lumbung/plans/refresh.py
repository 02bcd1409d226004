"""One daily warehouse run: calendar, dimensions, facts, then the dashboard exports.

Runs are identified by their business date and run timestamp. A table already published by the
same run is not loaded again, so restarting a stopped run (or rerunning a finished one) with the
same arguments resumes where it stopped and leaves the warehouse as one complete run would.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame

from lumbung.plans import dimensions, facts, marts
from lumbung.plans.context import RunContext
from lumbung.schemas import DIMENSIONS, FACTS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from lumbung.sources.csv import dated_export

MODES = ("full", "dimension_only", "fact_only")


@dataclass
class RefreshResult:
    loaded: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    exports: dict[str, str] = field(default_factory=dict)


def warehouse_init(ctx: RunContext) -> list[str]:
    """Publish an empty, typed version of every warehouse table that does not exist yet, so
    readers (and a fact-only run) always find all eleven tables. Returns the tables created."""
    created = []
    for table in WAREHOUSE_TABLES:
        if ctx.warehouse.head(table) is None:
            empty = ctx.spark.createDataFrame([], WAREHOUSE_SCHEMAS[table])
            ctx.warehouse.publish(table, empty, f"{ctx.run_id}_init")
            created.append(table)
    return created


def _done_by_this_run(ctx: RunContext, table: str) -> bool:
    load = ctx.warehouse.last_load(table)
    return load is not None and load.run_id == ctx.run_id


# Tables of one wave depend only on earlier waves, so each wave's loads run as concurrent Spark
# jobs: the calendar and the four independent dimensions, then the policy dimension (it reads
# the customer and product dimensions), then the five facts.
DIMENSION_WAVES = (
    ("dim_time", "dim_customer", "dim_product", "dim_employee", "dim_marketing_program"),
    ("dim_policy",),
)
FACT_WAVES = (FACTS,)
CONCURRENT_JOBS = 6


def _load(ctx: RunContext, table: str) -> None:
    if table == "dim_time":
        dimensions.load_calendar(ctx)
    elif table in DIMENSIONS:
        dimensions.load_dimension(ctx, table)
    else:
        facts.load_fact(ctx, table)


def run_concurrently(tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions from a few driver threads; the first failure is raised after
    every task has finished, so no load is left half-submitted."""
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=min(CONCURRENT_JOBS, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    return [f.result() for f in futures]


def load_tables(
    ctx: RunContext,
    waves: tuple[tuple[str, ...], ...],
    on_published: Callable[[str], None] | None = None,
    result: RefreshResult | None = None,
) -> RefreshResult:
    """Load the tables of each wave (concurrently within a wave), skipping those this run
    already published."""
    result = result or RefreshResult()
    lock = Lock()

    def step(table: str) -> None:
        if _done_by_this_run(ctx, table):
            with lock:
                result.skipped.append(table)
            return
        _load(ctx, table)
        with lock:
            result.loaded.append(table)
        if on_published:
            on_published(table)

    for wave in waves:
        run_concurrently([lambda t=t: step(t) for t in wave])
    return result


def refresh(
    ctx: RunContext,
    mode: str = "full",
    export_dir: str | None = None,
    months_lookback: int = marts.DEFAULT_LOOKBACK_MONTHS,
    on_published: Callable[[str], None] | None = None,
    exports: tuple[str, ...] = marts.MART_NAMES,
) -> RefreshResult:
    """Load the warehouse for ``ctx.as_of`` and export the six marts.

    ``fact_only`` uses the dimensions present; ``dimension_only`` skips the facts. Marts are
    exported in every mode (``exports`` names which). ``on_published`` is called with each table
    name after it is published.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    result = RefreshResult()
    if mode == "fact_only":
        warehouse_init(ctx)  # facts need typed dimension tables, even empty ones
    else:
        load_tables(ctx, DIMENSION_WAVES, on_published, result)
    if mode != "dimension_only":
        load_tables(ctx, FACT_WAVES, on_published, result)

    out_dir = export_dir or f"{ctx.warehouse.root}/exports"

    def export(name: str) -> str:
        df = marts.build_mart(name, ctx.warehouse, ctx.as_of, months_lookback, stored=True)
        return dated_export(df, out_dir, name, ctx.as_of)

    paths = run_concurrently([lambda n=n: export(n) for n in exports]) if exports else []
    result.exports = dict(zip(exports, paths))
    return result


def table_counts(ctx: RunContext) -> DataFrame:
    """Row count of every warehouse table as published now."""
    rows = []
    for table in WAREHOUSE_TABLES:
        head = ctx.warehouse.head(table)
        rows.append((table, head.rows if head else 0))
    return ctx.spark.createDataFrame(rows, "table_name string, row_count long")
