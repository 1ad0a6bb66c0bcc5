"""Tests for queries against their reference SQL on sample, edge-case and empty tables."""

import pytest

from buyerscope.llm import queries, sql
from tests.llm.corpora import run_sql
from tests.support import assert_same_rows
from tests.test_recovery import losing_shuffles

SQL_BY_QUERY = {
    queries.nearest_vectors: sql.NEAREST_VECTORS,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_duplicate_groups: sql.EXACT_DUPLICATE_GROUPS,
    queries.url_verdicts: sql.URL_VERDICTS,
    queries.repeated_line_removal: sql.REPEATED_LINE_REMOVAL,
    queries.archive_round_trip: sql.ARCHIVE_ROUND_TRIP,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, any_corpus, query):
    result_df = query(spark, any_corpus)
    expected = run_sql(any_corpus, SQL_BY_QUERY[query])
    type_mapping = {"VARCHAR": "string", "INTEGER": "int"}
    spark_types = [
        type_mapping.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, spark_types))
    assert_same_rows(result_df.collect(), expected.fetchall())


# These queries use each row's partition assignment as part of the computation.
@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.exact_duplicate_groups]
)
def test_shuffle_data_loss_does_not_change_results(
    spark, odd_corpus, many_partitions, query
):
    with losing_shuffles(spark, every_seconds=0.7):
        actual = query(spark, odd_corpus).collect()
    assert_same_rows(actual, run_sql(odd_corpus, SQL_BY_QUERY[query]).fetchall())
