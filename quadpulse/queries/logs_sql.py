"""DuckDB SQL for the log queries.

Queries on segment contents have no SQL equivalent because SQL can't decompress gzip blobs.
"""

from quadpulse.queries.defaults import NOW
from quadpulse.queries.shared_sql import FAMILY, json_object_sql

SEGMENT_SELECTION = f"""
WITH named AS (
    SELECT object_name,
           starts_with(object_name, 'segment_') AND ends_with(object_name, '.gz') AS is_segment,
           split_part(split_part(object_name, '_', 2), '.', 1) AS digits
    FROM log_segments)
SELECT object_name,
       CASE WHEN is_segment AND regexp_full_match(digits, '[0-9]+')
            THEN TRY_CAST(digits AS BIGINT) END AS name_epoch,
       CASE WHEN NOT is_segment THEN 'ignored'
            WHEN name_epoch < {NOW} - 14 * 86400 THEN 'too_old'
            ELSE 'selected' END AS decision
FROM named
"""

_PARSED_LINES = f"""
WITH lines AS (SELECT *, {json_object_sql("line_text")} AS line FROM hot_log),
     payloads AS (SELECT *, line ->> 'payload' AS payload_text FROM lines)
SELECT *, {json_object_sql("payload_text")} AS payload FROM payloads
"""


def _json_integer_sql(json_column: str, key: str) -> str:
    return f"""CASE WHEN json_type({json_column}, '$.{key}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST({json_column} ->> '{key}' AS BIGINT) END"""


DECODE_LOG = f"""
SELECT line_no, {_json_integer_sql("line", "timestamp")} AS server_timestamp,
       payload ->> 'e' AS event_type, payload ->> 'id' AS target_id,
       {_json_integer_sql("payload", "t")} AS metric_value,
       payload ->> 'u' AS user_id, payload ->> 'yr' AS college_year
FROM ({_PARSED_LINES})
WHERE event_type IS NOT NULL
"""

LOG_LINE_REJECTS = rf"""
SELECT line_no,
       CASE WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
            WHEN line IS NULL THEN 'bad_line'
            WHEN payload_text IS NULL THEN 'no_payload'
            WHEN payload IS NULL THEN 'bad_payload'
            ELSE 'no_event_type' END AS reason,
       line_text
FROM ({_PARSED_LINES})
WHERE (payload ->> 'e') IS NULL
"""

PAYLOAD_DRIFT_PROFILE = f"""
WITH fields AS (
    SELECT line_no, unnest(json_keys(payload)) AS field, unnest(json_type(payload, '$.*')) AS type
    FROM ({_PARSED_LINES}))
SELECT field,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
                 WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                 ELSE lower(type) END AS json_type,
       count(*) AS line_count, min(line_no) AS first_line, max(line_no) AS last_line,
       field IN ('e', 'id', 'u', 'yr') AND json_type IN ('string', 'null')
           OR field = 't' AND json_type IN ('integer', 'null') AS expected
FROM fields
GROUP BY field, json_type
"""

ROUTE_FAMILIES = f"""
SELECT {FAMILY} AS family, event_type, count(*) AS row_count FROM app_actions GROUP BY ALL
"""
