"""Erase references to deleted users while preserving aggregate activity counts."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import (
    is_event_type,
    when_event_type,
    all_not_null,
    total,
)
from quadpulse.operators.skew import join_totals
from quadpulse.session import run_concurrently
from quadpulse.sources.scratch import clear_scratch, write_scratch_table
from quadpulse.sources.tables import fits_broadcast, write_table

# Event type whose `target_id` is a user ID.
PROFILE_PRESS = "profile_press"
# Tables containing user IDs, mapped to their grouping column in the erasure report.
SLICE_COLUMNS = {
    "app_actions": "event_type",
    "stored_student_weeks": "week_key",
    "stored_event_weeks": "week_key",
}


def erase_deleted_users(
    tables: Mapping[str, DataFrame], users: DataFrame, output: str
) -> DataFrame:
    """Write and verify copies of the SLICE_COLUMNS tables, removing user IDs not in `users`.

    Nothing is written if `users` is unreadable. Returns the `report` table, with `ids_removed`,
    `rows_left` and distinct `users_left` per `source` table and `slice`.
    """
    spark = users.sparkSession
    with clear_scratch(spark):
        accounts = write_scratch_table(users.select("id"))
        totals_before, orphaned_ids = _audit_user_references(
            _extract_user_references(tables), accounts
        )
        deleted_users = write_scratch_table(orphaned_ids.toDF("departed"))
        cleaned = {
            "app_actions": _anonymous_actions(tables["app_actions"], deleted_users),
            "stored_student_weeks": tables["stored_student_weeks"].join(
                deleted_users, F.col("user_id") == F.col("departed"), "left_anti"
            ),
            "stored_event_weeks": _remove_deleted_attendees(
                tables["stored_event_weeks"], deleted_users
            ),
        }
        writes = (
            partial(write_table, df, f"{output}/{name}") for name, df in cleaned.items()
        )
        output_tables = dict(zip(cleaned, run_concurrently(spark, *writes)))
        totals_after, remaining_orphans = _audit_user_references(
            _count_user_references(output_tables), accounts
        )
        if not remaining_orphans.isEmpty():
            raise RuntimeError(f"the copies in {output} still name departed students")

        report = (
            totals_before.select(
                "source", "slice", F.col("mentions").alias("mentions_before")
            )
            .unionByName(totals_after, allowMissingColumns=True)
            .groupBy("source", "slice")
            .agg(
                (total("mentions_before") - total("mentions")).alias("ids_removed"),
                total("rows").alias("rows_left"),
                total("ids").alias("users_left"),
            )
        )
        return write_table(report, f"{output}/report")


def _audit_user_references(
    mentions: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute totals per `source` and `slice`, and distinct IDs not in `accounts`, in one pass.

    The totals are `mentions`, `rows` and `ids` (the number of input rows with a non-null ID).
    """
    totals = mentions.groupingSets(
        [["source", "slice"], ["id"]], "source", "slice", "id"
    ).agg(
        total("mentions").alias("mentions"),
        total("rows").alias("rows"),
        F.count("id").alias("ids"),
    )
    staged = write_scratch_table(totals)
    orphaned_ids = (
        staged.where(all_not_null("id")).select("id").join(accounts, "id", "left_anti")
    )
    return staged.where(all_not_null("source")).drop("id"), orphaned_ids


def _count_user_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sum `mentions` and `rows` by `source`, `slice` and nullable user `id`.

    Each source row counts towards `rows` only for its first ID.
    """
    grouped = _extract_user_references(tables).groupBy("source", "slice", "id")
    return grouped.agg(total("mentions").alias("mentions"), total("rows").alias("rows"))


def _extract_user_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per field or array element that can contain a user ID.

    The output has the same columns as `_count_user_references`.
    """
    profile_press_ids = F.when(
        is_event_type(PROFILE_PRESS), F.array("user_id", "target_id")
    )
    id_arrays = {
        "app_actions": profile_press_ids.otherwise(F.array("user_id")),
        "stored_student_weeks": F.array("user_id"),
        "stored_event_weeks": F.col("attendee_user_ids"),
    }
    reference_dfs = (
        tables[name].select(
            F.lit(name).alias("source"),
            F.col(column).alias("slice"),
            F.posexplode_outer(id_arrays[name]).alias("position", "id"),
        )
        for name, column in SLICE_COLUMNS.items()
    )
    is_first_id = F.zeroifnull("position") == 0
    counts = {
        "mentions": all_not_null("id").cast("long"),
        "rows": is_first_id.cast("long"),
    }
    return reduce(DataFrame.union, reference_dfs).withColumns(counts).drop("position")


def _anonymous_actions(actions: DataFrame, deleted_users: DataFrame) -> DataFrame:
    def mask_columns(df: DataFrame, join_key: Column, *columns: str) -> DataFrame:
        joined = df.join(deleted_users, join_key == F.col("departed"), "left")
        masked_cols = {
            name: F.when(F.col("departed").isNull(), F.col(name)) for name in columns
        }
        return joined.withColumns(masked_cols).drop("departed")

    if fits_broadcast(deleted_users):
        with_masked_targets = mask_columns(
            actions, when_event_type(PROFILE_PRESS, "target_id"), "target_id"
        )
    else:
        # Scanning again for profile presses is cheaper than shuffling the full log twice.
        is_profile_press = F.col("event_type").eqNullSafe(PROFILE_PRESS)
        profile_presses = mask_columns(
            actions.where(is_profile_press), F.col("target_id"), "target_id"
        )
        with_masked_targets = actions.where(~is_profile_press).union(profile_presses)
    return mask_columns(
        with_masked_targets, F.col("user_id"), "user_id", "college_year"
    )


def _remove_deleted_attendees(weeks: DataFrame, deleted_users: DataFrame) -> DataFrame:
    """Remove deleted users from the `attendee_user_ids` arrays.

    Only the indices to remove are joined back. The join key includes a hash of the array to
    distinguish different arrays with the same week and event.
    """
    attendees = F.col("attendee_user_ids")
    join_keys = ("week_key", "target_id", "list_hash")
    with_hash = weeks.withColumn("list_hash", F.xxhash64(F.to_json(attendees)))
    deleted_indices = (
        with_hash.select(
            *join_keys, F.posexplode(attendees).alias("position", "departed")
        )
        .join(deleted_users, "departed", "left_semi")
        .groupBy(*join_keys)
        .agg(F.collect_set("position").alias("leaving"))
    )

    def get_index(_: Column, index: Column) -> Column:
        return index

    retained_indices = F.array_except(F.transform(attendees, get_index), "leaving")
    remaining = F.coalesce(
        F.transform(retained_indices, lambda i: F.get(attendees, i)), attendees
    )
    joined = join_totals(with_hash, deleted_indices, *join_keys, how="left")
    return joined.withColumn("attendee_user_ids", remaining).select(weeks.columns)
