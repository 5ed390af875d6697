"""Backfill missed daily runs from the actions table in a few passes instead of one per day.

Most of a daily run's output is overwritten by the next run. Totals for all runs are therefore
computed in one pass, and full summaries are built only for the last run of each week and for
runs that refresh the monthly rollup. The summary store and dashboard are each updated once, at
the end. The monthly report is written if the missed runs include the first day of a month.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from quadpulse.functions import calendar
from quadpulse.functions.actions import is_event_type, points, all_not_null, total
from quadpulse.functions.calendar import DAY, date_to_day_number, run_week_key
from quadpulse.functions.literals import array_literal
from quadpulse.layout import MONTHLY_STUDENTS, TOP_POST
from quadpulse.operators import dashboard, monthly, weekly
from quadpulse.operators.activity import count_by_recency
from quadpulse.operators.dashboard import Sections
from quadpulse.operators.periods import WINDOW_DAYS, between
from quadpulse.plans.daily import DailyJob, is_monthly_refresh_due
from quadpulse.schemas import LONG, SUMMARY_SCHEMAS, STRING, build_schema
from quadpulse.session import run_concurrently
from quadpulse.sources import summary_catalog as catalog
from quadpulse.sources.summary_catalog import Summary
from quadpulse.sources.summary_store import SummaryStore
from quadpulse.sources.tables import create_local_df
from quadpulse.vocabulary import CHECK_IN, LIKE, POST_START

RUN_LOG = build_schema(
    run_date=DateType(),
    week_key=STRING,
    evicted_week=STRING,
    refreshed=BooleanType(),
    weekly_students=LONG,
    weekly_score=LONG,
    monthly_students=LONG,
    monthly_score=LONG,
    top_post=STRING,
)


class _RunStats(NamedTuple):
    run_date: date
    students: int
    score: int


class _MonthlyMetrics(NamedTuple):
    students: int = 0
    score: int = 0
    top_post: str | None = None


def replay_daily_runs(
    job: DailyJob, actions: DataFrame, start: date, end: date
) -> DataFrame:
    """Replay the midnight UTC runs from `start` to `end` inclusive and return one row per run.

    Each run covers the previous seven days. Runs with no actions in that window are skipped
    and omitted from the result.
    """
    runs = _collect_run_stats(actions, start, end)
    if not runs:
        return create_local_df(job.spark, [], RUN_LOG)
    monthly_sections, metrics = {}, _MonthlyMetrics()
    if published_students := job.publication.size(MONTHLY_STUDENTS):
        monthly_sections = job.published_month()
        metrics = _compute_monthly_metrics(monthly_sections)._replace(
            students=published_students
        )
    staged = _stage_summaries(
        job.store, actions, _select_runs_to_persist(runs, metrics.students)
    )

    retained, run_log = job.store.summaries(), []
    for run_date, students, score in runs:
        week_key = run_week_key(run_date)
        placeholders = [Summary(family, week_key, ()) for family in SUMMARY_SCHEMAS]
        retained = catalog.upsert_summaries(
            retained, staged.get(run_date, placeholders)
        )
        evicted = catalog.get_complete_weeks(retained)[catalog.RETENTION_WEEKS :]
        retained = [summary for summary in retained if summary.week_key not in evicted]
        refresh_due = is_monthly_refresh_due(run_date, metrics.students)
        if refresh_due:
            weekly_summaries = job.store.read(
                catalog.select_monthly_summaries(retained)
            )
            monthly_sections = dashboard.monthly_sections(
                monthly.roll_up(weekly_summaries)
            )
            metrics = _compute_monthly_metrics(monthly_sections)
        latest_evicted = max(evicted, default=None)
        run_log.append(
            (run_date, week_key, latest_evicted, refresh_due, students, score, *metrics)
        )

    last_run_date = runs[-1].run_date
    latest_week = {
        family: df.drop("week_key")
        for family, df in job.store.read(staged[last_run_date]).items()
    }
    run_time = datetime.combine(last_run_date, time(), timezone.utc)
    job.publish(
        {**dashboard.weekly_sections(latest_week), **monthly_sections}, run_time
    )
    job.store.commit(retained)
    job.store.evict()
    job.store.discard(summary for summaries in staged.values() for summary in summaries)
    if any(run.run_date.day == calendar.MONTHLY_REPORT_DAY for run in runs):
        job.write_report(f"{job.new_run_folder(run_time)}/report")
    return create_local_df(job.spark, run_log, RUN_LOG)


def _collect_run_stats(actions: DataFrame, start: date, end: date) -> list[_RunStats]:
    """Collect each run's weekly totals to the driver: one row per date regardless of input size."""
    window_actions = _filter_to_run_windows(actions, start, end)
    day = F.col("day")

    def count_rolling_distinct(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
        return count_by_recency(df, keys, WINDOW_DAYS).select(
            day, F.col("count").alias(alias)
        )

    counts = (
        window_actions.groupBy(calendar.day_number().alias("day"))
        .agg(
            F.count_if(all_not_null("user_id") & is_event_type(POST_START)).alias(
                "posts"
            ),
            F.count_if(all_not_null("user_id") & is_event_type(LIKE)).alias("likes"),
        )
        .withColumn("day", F.explode(F.sequence(day, day + (WINDOW_DAYS - 1))))
    )
    students = count_rolling_distinct(window_actions, ["user_id"], "students")
    attendances = count_rolling_distinct(
        window_actions.where(is_event_type(CHECK_IN)),
        ["user_id", "target_id"],
        "attended",
    )
    totals = (
        counts.unionByName(students, allowMissingColumns=True)
        .unionByName(attendances, allowMissingColumns=True)
        .groupBy(calendar.day_to_date(day + 1).alias("run_date"))
        .agg(
            total("students"), points(total("attended"), total("posts"), total("likes"))
        )
        .where(F.col("run_date").between(start, end))
    )
    return sorted(_RunStats(*row) for row in totals.collect())


def _select_runs_to_persist(
    runs: Sequence[_RunStats], monthly_students: int
) -> list[date]:
    """Return the dates of each week's last run and of runs that may need a monthly refresh."""
    dates_to_persist = set(
        {run_week_key(run.run_date): run.run_date for run in runs}.values()
    )
    for run in runs:
        if is_monthly_refresh_due(run.run_date, monthly_students):
            dates_to_persist.add(run.run_date)
            monthly_students = run.students
    return sorted(dates_to_persist)


def _stage_summaries(
    store: SummaryStore, actions: DataFrame, run_dates: Sequence[date]
) -> dict[date, list[Summary]]:
    """Stage the summaries for all `run_dates`, using one job per family."""
    run_days = [date_to_day_number(run_date) for run_date in run_dates]
    action_days = range(run_days[0] - WINDOW_DAYS, run_days[-1])
    run_days_by_offset = [
        [day for day in run_days if 0 < day - action_day <= WINDOW_DAYS]
        for action_day in action_days
    ]
    offset = (calendar.day_number() - action_days.start).cast("int")
    window_actions = _filter_to_run_windows(
        actions, run_dates[0], run_dates[-1]
    ).withColumn(
        "day", F.explode(F.get(array_literal(run_days_by_offset, "array<int>"), offset))
    )
    run_cols = {
        "week_key": calendar.week_key(F.col("day")),
        "run": calendar.day_to_date(F.col("day")),
    }
    summaries = weekly.summarize(window_actions, by=["day"])
    run_summaries = {
        family: df.withColumns(run_cols).drop("day") for family, df in summaries.items()
    }
    folders = store.stage_families(run_summaries, "run")
    return {
        run_date: [
            Summary(
                family,
                run_week_key(run_date),
                schema.names,
                folders[family].get(str(run_date)),
            )
            for family, schema in SUMMARY_SCHEMAS.items()
        ]
        for run_date in run_dates
    }


def _filter_to_run_windows(actions: DataFrame, start: date, end: date) -> DataFrame:
    return between(
        actions,
        (date_to_day_number(start) - WINDOW_DAYS) * DAY,
        date_to_day_number(end) * DAY,
    )


def _compute_monthly_metrics(sections: Sections) -> _MonthlyMetrics:
    totals_df = sections[MONTHLY_STUDENTS].agg(
        F.count("total_score"), total("total_score")
    )
    top_post_df = sections[TOP_POST].select("target_id")
    totals, top_post = run_concurrently(
        top_post_df.sparkSession, totals_df.first, top_post_df.first
    )
    return _MonthlyMetrics(*totals, top_post.target_id if top_post else None)
