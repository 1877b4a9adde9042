"""Reductions of the call log that several reports share, derived once when wanted.

Reports that need one of these reductions take an optional ``shared``
argument. Without it a report derives what it needs from the call log
itself. With it, all reports read the same reductions, so a job that builds
many reports, such as the report refresh, does not pass over the call log
once per report. :meth:`CallReductions.written` reduces the call log once to
one row per (lead, calling junior), from which every shared reduction
follows (:func:`~leadflow.operators.funnel.lead_junior_calls`), writes that
summary and each reduction derived from it to a folder on shared storage and
reads them back. Writing them also cuts the lineage: a lost executor then
costs a re-read of small written tables, not another pass over the call log.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from leadflow.operators.funnel import (
    UNLISTED_FIRST,
    UNLISTED_LAST,
    aging_from,
    converted_from,
    converted_leads,
    latest_from,
    latest_state,
    lead_aging,
    lead_junior_calls,
    stage_lead_flags,
    team_counts_from,
    team_lead_counts,
)


class CallReductions:
    """The shared reductions of one call log (and its assignments).

    ``converted``: distinct converted leads; ``latest`` and ``latest_first``:
    each lead's latest successful call, unlisted reasons last and first, with
    calls without a lead as a lead of their own;
    ``team_counts``: distinct leads called and converted per (senior,
    junior), which needs the assignments; ``aging``: days from introduction
    to conversion per (junior, lead); ``stage_leads``: success and failure
    flags per (stage, lead), which is always read from the call log.

    Given a ``summary`` from :func:`~leadflow.operators.funnel.lead_junior_calls`,
    the other reductions are derived from it (the latest calls only if it has
    the picks); otherwise each is derived from the call log by its own
    operator. Reductions given in ``frames`` are used as they are.
    """

    NAMES = ("converted", "latest", "latest_first", "team_counts", "aging", "stage_leads")

    def __init__(self, calls: DataFrame, assignments: DataFrame | None = None, summary: DataFrame | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.calls = calls
        self.assignments = assignments
        self.summary = summary
        self._frames = dict(frames or {})

    @property
    def converted(self) -> DataFrame:
        if "converted" in self._frames:
            return self._frames["converted"]
        if self.summary is not None:
            return converted_from(self.summary)
        return converted_leads(self.calls)

    @property
    def latest(self) -> DataFrame:
        if "latest" in self._frames:
            return self._frames["latest"]
        if self.summary is not None and "pick" in self.summary.columns:
            return latest_from(self.summary)
        return latest_state(self.calls, unlisted=UNLISTED_LAST, null_lead=True)

    @property
    def latest_first(self) -> DataFrame:
        if "latest_first" in self._frames:
            return self._frames["latest_first"]
        if self.summary is not None and "pick_first" in self.summary.columns:
            return latest_from(self.summary, UNLISTED_FIRST)
        return latest_state(self.calls, unlisted=UNLISTED_FIRST, null_lead=True)

    @property
    def team_counts(self) -> DataFrame:
        if "team_counts" in self._frames:
            return self._frames["team_counts"]
        if self.assignments is None:
            raise ValueError("team lead counts need the assignments")
        if self.summary is not None:
            return team_counts_from(self.summary, self.assignments)
        return team_lead_counts(self.calls, self.assignments)

    @property
    def aging(self) -> DataFrame:
        if "aging" in self._frames:
            return self._frames["aging"]
        if self.summary is not None:
            return aging_from(self.summary)
        return lead_aging(self.calls)

    @property
    def stage_leads(self) -> DataFrame:
        if "stage_leads" in self._frames:
            return self._frames["stage_leads"]
        return stage_lead_flags(self.calls)

    def written(self, folder: str, parallel_jobs: int = 4) -> CallReductions:
        """Reduce the call log once, derive every reduction from it, and write them all under ``folder``.

        The (lead, junior) summary is written first, to ``folder/lead_junior``;
        the reductions are then derived from the written summary (the stage
        flags from the call log), as concurrent jobs, and written to
        ``folder/<name>``. The returned
        reductions read those tables, so each report reads a small table and
        no report reads the call log. ``folder`` must not exist yet: every
        table is written once, with Spark's commit protocol, and nothing there
        is replaced.
        """
        spark = self.calls.sparkSession
        root = folder.rstrip("/")
        lead_junior_calls(self.calls, with_latest=True).write.mode("errorifexists").parquet(f"{root}/lead_junior")
        derived = CallReductions(self.calls, self.assignments, spark.read.parquet(f"{root}/lead_junior"))
        names = [n for n in self.NAMES if n != "team_counts" or self.assignments is not None]

        def write(name: str) -> str:
            path = f"{root}/{name}"
            getattr(derived, name).write.mode("errorifexists").parquet(path)
            return path

        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            paths = list(pool.map(write, names))
        frames = {name: spark.read.parquet(path) for name, path in zip(names, paths)}
        return CallReductions(self.calls, self.assignments, derived.summary, frames)


def reductions(calls: DataFrame, assignments: DataFrame | None = None,
               shared: CallReductions | None = None) -> CallReductions:
    """``shared`` if given, else reductions derived from ``calls`` (and ``assignments``) directly."""
    return shared if shared is not None else CallReductions(calls, assignments)
