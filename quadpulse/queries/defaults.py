"""Default reference time for queries, fixed so that results are reproducible."""

from datetime import datetime, timezone

NOW = int(datetime(2027, 1, 1, tzinfo=timezone.utc).timestamp())
