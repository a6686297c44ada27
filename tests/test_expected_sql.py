"""Every query with expected-result SQL returns the same rows as that SQL, on the clean and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import compare
from tickvault.expected_sql import expected_sql
from tickvault.plans import queries

NAMES = sorted(expected_sql())
# Queries whose job writes; their non-writing form returns the same rows.
PREVIEWS = {
    "apply_delete_requests": queries.apply_delete_requests_preview,
    "publish_kline_events": queries.publish_kline_events_preview,
    "ingest_provider_responses": queries.ingest_provider_responses_preview,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    fn = PREVIEWS.get(name) or getattr(queries, f"{name}_query")
    df = fn(spark, path)
    problems = compare(df, path, expected_sql()[name])
    assert not problems, "\n".join(problems)
