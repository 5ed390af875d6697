"""Hourly app traffic metrics: volume alerts and peak concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadpulse.functions.actions import all_not_null, total
from quadpulse.functions.calendar import DAY, HOUR
from quadpulse.operators.routing import action_family
from quadpulse.vocabulary import VISIT_GAP_SECONDS

BASELINE_DAYS = 7
# Alert when the hourly count or its baseline exceeds twice the other by at least this margin.
ALERT_MARGIN = 20


def compute_alerts(actions: DataFrame, now: int) -> DataFrame:
    """Compute each family's `actions`, `baseline` and alert `status` per hour before `now`.

    The baseline is the median for the same hour on preceding days, including idle days. Each count
    is exploded to the later hours whose baseline uses it, so hours without actions also appear.
    """
    days_ago = F.col("days_ago")
    count = F.col("count")
    shifted_hour = F.try_add("hour_start", days_ago * DAY).alias("hour_start")
    prior_counts_desc = F.sort_array(
        F.collect_list(F.when(days_ago > 0, count)), asc=False
    )
    observed = F.col("actions")
    baseline = F.col("baseline")
    status = (
        F.when(observed >= 2 * baseline + ALERT_MARGIN, "spike")
        .when(baseline >= 2 * observed + ALERT_MARGIN, "drop")
        .otherwise("normal")
    )
    return (
        actions.where(F.col("server_timestamp") < now + HOUR)
        .groupBy(
            _period_start(HOUR).alias("hour_start"), action_family().alias("family")
        )
        .count()
        .withColumn("days_ago", F.explode(F.lit(list(range(BASELINE_DAYS + 1)))))
        .groupBy(shifted_hour, "family")
        .agg(
            total(F.when(days_ago == 0, count)).alias("actions"),
            F.zeroifnull(F.get(prior_counts_desc, BASELINE_DAYS // 2)).alias(
                "baseline"
            ),
        )
        .where((F.col("hour_start") < now) & (observed + baseline > 0))
        .withColumn("status", status)
    )


def compute_hourly_peak_concurrency(actions: DataFrame) -> DataFrame:
    """Compute each hour's peak concurrent users, first second at that peak, and total user-seconds.

    A user is online between consecutive actions at most VISIT_GAP_SECONDS apart. Within a period
    of that length only their first and last actions matter, so even a continuously active account
    is pre-aggregated to two rows per hour before any sort.
    """
    period = F.col("period")
    first_ts = F.col("first")
    last_ts = F.col("last")
    user_window = Window.partitionBy("user_id").orderBy(period)
    continues_from_prev = (
        F.try_subtract(first_ts, F.lag(last_ts).over(user_window)) <= VISIT_GAP_SECONDS
    )
    continues_into_next = (
        F.try_subtract(F.lead(first_ts).over(user_window), last_ts) <= VISIT_GAP_SECONDS
    )
    online_intervals = (
        actions.where(all_not_null("user_id", "server_timestamp"))
        .groupBy("user_id", _period_start(VISIT_GAP_SECONDS).alias("period"))
        .agg(
            F.min("server_timestamp").alias("first"),
            F.max("server_timestamp").alias("last"),
        )
        .select(
            period,
            F.when(continues_from_prev, 0)
            .otherwise(first_ts - period)
            .alias("arrives"),
            F.when(continues_into_next, VISIT_GAP_SECONDS)
            .otherwise(last_ts - period + 1)
            .alias("leaves"),
        )
    )

    offset_in_hour = F.pmod(period, F.lit(HOUR))
    second = F.col("second")
    hour_window = Window.partitionBy("hour_start").orderBy(second)
    duration = F.lead(second, default=HOUR).over(hour_window) - second
    peak_second = F.min_by(second, second - F.col("users") * (HOUR + 1))
    return (
        online_intervals.unpivot("period", ["arrives", "leaves"], "move", "offset")
        .groupBy(
            F.try_subtract(period, offset_in_hour).alias("hour_start"),
            (offset_in_hour + F.col("offset")).alias("second"),
        )
        .agg(F.sum(F.when(F.col("move") == "arrives", 1).otherwise(-1)).alias("change"))
        .withColumns({"users": F.sum("change").over(hour_window), "lasts": duration})
        .groupBy("hour_start")
        .agg(
            F.max("users").alias("peak_users"),
            (F.col("hour_start") + peak_second).alias("peak_at"),
            F.sum(F.col("users") * F.col("lasts")).alias("user_seconds"),
        )
    )


def _period_start(period_seconds: int) -> Column:
    return F.try_subtract(
        "server_timestamp", F.pmod("server_timestamp", F.lit(period_seconds))
    )
