"""Control totals and validation for weekly summaries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.layout import FAMILIES
from quadpulse.schemas import ROLLUP_COLUMNS
from quadpulse.sources.summary_catalog import parse_summary_names

# The column summed to produce each family's control total.
_CONTROL_TOTAL_COLUMNS = {"students": "like_count", "events": "views", "posts": "views"}


def with_control_totals(
    listing: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `row_count`, `total` and `listed_ids` to a listing of `family` and `week_key`."""
    totals = reduce(
        DataFrame.union, (_compute_family_totals(*entry) for entry in tables.items())
    )
    joined = listing.join(totals, ["family", "week_key"], "left")
    return joined.fillna(0, ["row_count", "total", "listed_ids"])


def validate_summaries(
    listing: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Check that each listed summary is non-empty and has all the columns a rollup requires."""
    required_cols = F.coalesce(
        *(
            F.when(F.col("family") == family, F.lit(sorted(columns)))
            for family, columns in ROLLUP_COLUMNS.items()
        )
    )
    missing_cols = F.coalesce(
        F.array_except(required_cols, "column_names"), required_cols
    )
    status = (
        F.when(F.col("row_count") == 0, "empty")
        .when(F.size(missing_cols) > 0, "missing_columns")
        .otherwise("usable")
    )
    return with_control_totals(parse_summary_names(listing), tables).select(
        "family",
        "week_key",
        "row_count",
        F.array_join(missing_cols, ",").alias("missing_columns"),
        status.alias("status"),
    )


def _compute_family_totals(family: str, summaries: DataFrame) -> DataFrame:
    id_list_col = FAMILIES[family].list_column
    id_count = F.array_size(id_list_col) if id_list_col else F.lit(0)
    return summaries.groupBy(F.lit(family).alias("family"), "week_key").agg(
        F.count("*").alias("row_count"),
        F.sum(_CONTROL_TOTAL_COLUMNS[family]).alias("total"),
        F.sum(id_count).alias("listed_ids"),
    )
