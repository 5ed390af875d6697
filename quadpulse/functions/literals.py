"""Literals that are too large to build element by element."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string and constant-folded there."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
