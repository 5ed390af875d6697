"""Classify actions into families so that consumers can read only the family they need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import is_event_type
from quadpulse.vocabulary import ACTION_FAMILIES, OTHER_FAMILY


def action_family() -> Column:
    family_exprs = (
        F.when(is_event_type(*event_types), family)
        for family, event_types in ACTION_FAMILIES.items()
    )
    return F.coalesce(*family_exprs, F.lit(OTHER_FAMILY))


def with_family(actions: DataFrame) -> DataFrame:
    """Add `family`, defaulting all rows to `OTHER_FAMILY` if there is no `event_type` column."""
    has_event_type = "event_type" in actions.columns
    return actions.withColumn(
        "family", action_family() if has_event_type else F.lit(OTHER_FAMILY)
    )
