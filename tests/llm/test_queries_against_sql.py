"""Compare queries that have a SQL equivalent against DuckDB on full tables."""

from __future__ import annotations

import pytest

from feedgate.llm import queries, queries_sql
from tests.comparison import run_sql

REFERENCE_SQL = {
    queries.chat_transcripts: queries_sql.MAXIMAL_TRANSCRIPTS,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    actual = query(spark, data_dir).select(expected.column_names).toArrow()
    assert sorted(map(str, actual.to_pylist())) == sorted(
        map(str, expected.to_pylist())
    )
