"""Recompute all 22 funnel reports and write each to its own table.

Each report is written with Spark's commit protocol to ``<out>/<report>``,
replacing the table of the previous run. The call log is first reduced once
to one row per (lead, calling junior), and converted leads, latest states,
team lead counts and aging are derived from that summary; with the stage
flags per (stage, lead), all of them are written to a fresh folder under the
session's ``spark.checkpoint.dir``. The 20 reports that need them read those
small tables instead of each passing over the call log again. The reports are then independent Spark jobs,
submitted a few at a time from threads of the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.shared import CallReductions
from leadflow.plans import business, leadership, managers
from leadflow.sources.storage import path_exists, remove_own_folder, work_dir
from leadflow.sources.tables import FunnelTables

# Each report is built from the tables and, when given, the shared reductions of the call log.
Report = Callable[[FunnelTables, CallReductions | None], DataFrame]

REPORTS: tuple[tuple[str, Report], ...] = (
    ("call_reasons", lambda t, r: business.call_reasons(t.calls)),
    ("conversion_count", lambda t, r: business.conversion_count(t.calls, r)),
    ("current_conversions", lambda t, r: business.current_conversions(t.calls, r)),
    ("stage_success_rate", lambda t, r: business.stage_success_rate(t.calls, r)),
    ("demo_coverage", lambda t, r: business.demo_coverage(t.leads, t.demos)),
    ("stage_drop_off_rate", lambda t, r: business.stage_drop_off_rate(t.calls, r)),
    ("demo_watch_by_language", lambda t, r: business.demo_watch_by_language(t.demos)),
    ("lead_volume_by_source", lambda t, r: business.lead_volume_by_source(t.leads)),
    ("city_conversion_rate", lambda t, r: business.city_conversion_rate(t.leads, t.calls, r)),
    ("objection_counts", lambda t, r: business.objection_counts(t.objections)),
    ("funnel_stage_counts", lambda t, r: business.funnel_stage_counts(t.calls, r)),
    ("team_performance", lambda t, r: leadership.team_performance(t.calls, t.assignments, r)),
    ("cycle_conversions", lambda t, r: leadership.cycle_conversions(t.assignments, t.calls, r)),
    ("age_conversion_share", lambda t, r: leadership.age_conversion_share(t.leads, t.calls, r)),
    ("senior_aging", lambda t, r: leadership.senior_aging(t.calls, t.assignments, r)),
    ("junior_aging_rank", lambda t, r: leadership.junior_aging_rank(t.calls, r)),
    ("best_juniors", lambda t, r: leadership.best_juniors(t.calls, r)),
    ("team_score", lambda t, r: managers.team_score(t.calls, t.assignments, r)),
    ("team_contribution", lambda t, r: managers.team_contribution(t.calls, t.assignments, r)),
    ("city_lead_distribution", lambda t, r: managers.city_lead_distribution(t.leads, t.calls, r)),
    ("follow_up_attempts", lambda t, r: managers.follow_up_attempts(t.calls, t.assignments)),
    ("top_juniors", lambda t, r: managers.top_juniors(t.calls, t.assignments, shared=r)),
)


def write_reports(spark: SparkSession, tables: FunnelTables, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Write every report to ``out_dir/<report>`` (replacing it) and return ``report, row_count``.

    The (lead, junior) summary of the call log and the reductions derived
    from it are written first, to a folder of this run under
    ``spark.checkpoint.dir``, which is removed again once the reports are
    written (or have failed). The reports are submitted as concurrent Spark
    jobs, up to ``parallel_jobs`` at a time, so the small reports run while
    the large ones wait on their shuffles and the cluster stays busy. Each
    write commits on its own; a failed report fails the refresh after the
    others have finished. The returned frame reads the written tables back,
    so its counts are those of the committed output.
    """
    root = out_dir.rstrip("/")
    shared_dir = f"{work_dir(spark)}/leadflow/refresh-shared/{uuid.uuid4().hex}"

    def write(item: tuple[str, Report]) -> str:
        name, build = item
        path = f"{root}/{name}"
        build(tables, shared).write.mode("overwrite").parquet(path)
        return path

    try:
        shared = CallReductions(tables.calls, tables.assignments).written(shared_dir, parallel_jobs)
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            paths = list(pool.map(write, REPORTS))
    finally:
        # The folder is this run's own scratch space; the reports no longer read it.
        if path_exists(spark, shared_dir):
            remove_own_folder(spark, shared_dir)
    counts = [
        spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for (name, _), path in zip(REPORTS, paths)
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
