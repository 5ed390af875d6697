"""Joins and ordered window functions that stay parallel under data skew.

A window sorts all rows of a key in one task. `split_hot_groups` range-partitions each hot group
into buckets (also called pieces), so windows run per bucket. Cross-bucket state, such as the
previous row or a running count, comes from one summary row per bucket. Results are exact for any
split points, and without hot groups Catalyst reduces the plan to a plain window.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Row, Window, WindowSpec
from pyspark.sql import functions as F

from quadpulse.functions.literals import array_literal
from quadpulse.session import get_shuffle_partitions
from quadpulse.sources.scratch import write_scratch_table

# A group is hot if it fills half a shuffle partition and has at least this many rows.
MIN_HOT_ROWS = 20_000

# The sample is sized so that a borderline hot group has about HOT_KEY_SAMPLE_THRESHOLD rows in it.
HOT_KEY_SAMPLE_THRESHOLD = 16
SAMPLES_PER_BUCKET = 4
MAX_SAMPLES = 200_000

_GROUP_COL = "_group"
_BUCKET_COL = "_piece"


def join_totals(
    rows: DataFrame, totals: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that has one row per key, using null-safe equality.

    A plain join would reuse the aggregate's partitioning, but adaptive query execution splits a
    skewed partition only if both sides come directly from a shuffle. Null-safe join keys hash
    differently, which reshuffles the small aggregate and allows the hot key to be split.
    """
    key_aliases = {key: f"_total_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(totals.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into per-bucket and cross-bucket steps."""

    within_piece: Callable[[WindowSpec], Column]
    summarize_piece: Callable[[Column], Column]
    over_pieces: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""

    def last_preceding_value(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(_preceding_frame(window))

    return WindowMeasure(
        within_piece=lambda window: last_preceding_value(value, window),
        summarize_piece=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        over_pieces=last_preceding_value,
        combine=F.coalesce,
    )


def lead_value(value: Column) -> WindowMeasure:
    """Return a measure for the next row's value. `value` must not be null."""
    return WindowMeasure(
        within_piece=F.lead(value).over,
        summarize_piece=lambda order: F.min_by(value, order),
        over_pieces=lambda first_value, window: F.lead(first_value).over(window),
        combine=F.coalesce,
    )


def running_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum value up to and including the current row."""
    return WindowMeasure(
        within_piece=lambda window: F.max(value).over(_cumulative_frame(window)),
        summarize_piece=lambda _: F.max(value),
        over_pieces=lambda bucket_max, window: F.max(bucket_max).over(
            _preceding_frame(window)
        ),
        combine=F.greatest,
    )


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        within_piece=F.row_number().over,
        summarize_piece=lambda _: F.count("*"),
        over_pieces=lambda rows, window: F.sum(rows).over(_preceding_frame(window)),
        combine=_add_offset,
    )


def group_size() -> WindowMeasure:
    """Return a measure for the group's row count."""
    return WindowMeasure(
        within_piece=lambda window: F.count("*").over(_unbounded_frame(window)),
        summarize_piece=lambda _: F.count("*"),
        over_pieces=lambda rows, window: F.sum(rows).over(_unbounded_frame(window))
        - rows,
        combine=_add_offset,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, as returned by `split_hot_groups`."""

    pieces: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    in_cut_group: Column

    @property
    def rows(self) -> DataFrame:
        return self.pieces.drop(_BUCKET_COL)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Calling `measure` again on the result does not reshuffle them."""
        return replace(self, pieces=self.pieces.where(condition))

    def measure(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add one column per measure, equivalent to a window function over the whole group."""
        bucket_window = Window.partitionBy(*self.keys, _BUCKET_COL).orderBy(*self.order)
        partial_results = self.pieces.withColumns(
            {n: m.within_piece(bucket_window) for n, m in measures.items()}
        )
        # Safe to broadcast: at most two rows per split point, and those come from a bounded sample.
        cross_bucket_state = F.broadcast(self._from_other_pieces(measures))
        joined = join_totals(
            partial_results, cross_bucket_state, *self.keys, _BUCKET_COL, how="left"
        )
        combined = {
            n: m.combine(F.col(n), F.col("_carried")[n]) for n, m in measures.items()
        }
        return replace(self, pieces=joined.withColumns(combined).drop("_carried"))

    def _from_other_pieces(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        order = F.struct(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(_BUCKET_COL)
        cross_bucket_cols = (
            m.over_pieces(F.col(n), group_window).alias(n) for n, m in measures.items()
        )
        return (
            self.pieces.where(self.in_cut_group)
            .groupBy(*self.keys, _BUCKET_COL)
            .agg(*(m.summarize_piece(order).alias(n) for n, m in measures.items()))
            .select(
                *self.keys, _BUCKET_COL, F.struct(*cross_bucket_cols).alias("_carried")
            )
        )


@dataclass(frozen=True)
class Sample:
    """A random sample of a table, with its row count (`size`) and sampling fraction (`share`)."""

    rows: DataFrame
    size: int
    share: float


def stage_ungrouped_and_sample(
    rows: DataFrame, is_ungrouped: Column
) -> tuple[DataFrame, Sample]:
    """In one pass, stage the ungrouped rows and sample the rest for choosing split points.

    `is_ungrouped` must not be null.
    """
    fraction = min(1.0, HOT_KEY_SAMPLE_THRESHOLD / MIN_HOT_ROWS)
    observation = Observation()
    selected = rows.where(is_ungrouped | (F.rand(seed=1) < fraction))
    staged = write_scratch_table(
        selected.observe(observation, F.count_if(~is_ungrouped).alias("size"))
    )
    return staged.where(is_ungrouped), Sample(
        staged.where(~is_ungrouped), observation.get["size"], fraction
    )


def split_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample: Sample | None = None,
) -> OrderedGroups:
    """Split each hot group into range buckets. If `keys` is empty, all rows form one group.

    The `order` columns must be non-null integers that are jointly unique within a group. Without a
    `sample`, finding split points reads `rows` twice, so it should be a scan or be materialized.
    """
    group_hash = F.xxhash64(F.lit(0), *keys)
    bucketed = rows.withColumn(_GROUP_COL, group_hash)
    sort_cols = [_GROUP_COL, *order]
    sample = sample or Sample(rows, rows.count(), share=1.0)
    split_points = _find_split_points(
        replace(sample, rows=sample.rows.select(group_hash.alias(_GROUP_COL), *order))
    )
    in_split_group = (
        group_hash.isin(sorted({point[_GROUP_COL] for point in split_points}))
        if split_points
        else F.lit(False)
    )
    bucketed = bucketed.withColumn(_BUCKET_COL, F.when(in_split_group, 0))
    if split_points:
        bucketed = _assign_buckets(bucketed, sort_cols, split_points)
    return OrderedGroups(bucketed.drop(_GROUP_COL), keys, order, in_split_group)


def _find_split_points(sample: Sample) -> list[Row]:
    """Return sorted, evenly spaced split points for each hot group."""
    estimated_rows = sample.size / sample.share
    hot_threshold = max(
        MIN_HOT_ROWS,
        estimated_rows / (2 * get_shuffle_partitions(sample.rows.sparkSession)),
    )
    if estimated_rows <= hot_threshold:
        return []
    fraction = min(
        1.0, HOT_KEY_SAMPLE_THRESHOLD / hot_threshold, MAX_SAMPLES / estimated_rows
    )
    points = sorted(sample.rows.sample(fraction / sample.share, seed=0).collect())
    group_counts = Counter(point[_GROUP_COL] for point in points)
    hot_points = [
        point
        for point in points
        if group_counts[point[_GROUP_COL]] >= HOT_KEY_SAMPLE_THRESHOLD
    ]
    return hot_points[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]


def _assign_buckets(
    rows: DataFrame, sort_cols: Sequence[str], split_points: Sequence[Row]
) -> DataFrame:
    """Assign each row a bucket by binary search over the split points, one projection per bit."""
    for bit in reversed(range(len(split_points).bit_length())):
        in_upper_half = _is_at_or_after_split(
            sort_cols, split_points[(1 << bit) - 1 :: 2 << bit]
        )
        rows = rows.withColumn(
            _BUCKET_COL, 2 * F.col(_BUCKET_COL) + F.when(in_upper_half, 1).otherwise(0)
        )
    # Catalyst traces join keys back through projections, so this expression would grow
    # exponentially. The explode acts as an optimizer barrier, since tracing stops at a generator.
    return rows.withColumn(_BUCKET_COL, F.explode(F.array(_BUCKET_COL)))


def _is_at_or_after_split(
    sort_cols: Sequence[str], split_points: Sequence[Row]
) -> Column:
    """Check if the row sorts at or after the split point indexed by its partial bucket number."""
    if not sort_cols:
        return F.lit(True)
    row_value = F.col(sort_cols[0])
    bound = F.get(
        array_literal([point[sort_cols[0]] for point in split_points], "long"),
        _BUCKET_COL,
    )
    return F.when(
        row_value == bound, _is_at_or_after_split(sort_cols[1:], split_points)
    ).otherwise(row_value > bound)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_offset(own: Column, others: Column) -> Column:
    return own + F.coalesce(others, F.lit(0))
