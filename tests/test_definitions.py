"""Check that each query with a reference SQL definition returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from cabstand import catalog
from cabstand.definitions import has_definition
from tests.comparison import assert_same_rows, run_reference_query

QUERIES_WITH_SQL = {
    f"{topic}/{name}": query
    for topic in catalog.TOPICS
    for name, query in catalog.get_topic_queries(topic).items()
    if has_definition(f"{topic}/{name}")
}
ORDERED_QUERIES = [
    "reports/hourly_stats",
    "reports/zone_revenue",
    "reports/daily_summary",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_case_data(spark, odd, name):
    expected = run_reference_query(name, odd)
    assert expected.num_rows > 0
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, odd), expected, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize(
    "name", ["trips/trips_cleaned", "quality/row_count_audit", *ORDERED_QUERIES]
)
def test_published_table_matches_reference_sql_on_six_months_of_data(spark, city, name):
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, city),
        run_reference_query(name, city),
        ordered=name in ORDERED_QUERIES,
    )
