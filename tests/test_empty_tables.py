"""Tests that every query handles empty input tables."""

import pytest

from quadpulse.cli import QUERY_REGISTRY
from quadpulse.schemas import TABLE_SCHEMAS
from tests.helpers import running_ahead, write_tables

PRIMITIVE_TYPES = {"string", "bigint", "double", "boolean", "date"}
# Even on empty input, the standard columns are profiled and a document has its section structure.
EMPTY_INPUT_ROW_COUNTS = {"segment_union_extra_fields": 6, "dashboard_document": 8}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )
    with running_ahead(request, spark, empty_dir) as futures:
        yield futures


@pytest.mark.parametrize("query", QUERY_REGISTRY.values())
def test_empty_input_returns_expected_row_count_and_primitive_types(
    on_empty_tables, query
):
    result_df = on_empty_tables[query].result()
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)
    assert {dtype for _, dtype in result_df.dtypes} <= PRIMITIVE_TYPES
