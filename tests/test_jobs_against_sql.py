"""Test every job expressible in SQL against DuckDB on sample, edge-case and empty data."""

import pytest
from spinmart.quality.best_match import best_matches
from spinmart.sources.dataset import Dataset
from spinmart.warehouse import jobs as warehouse
from tests.support import assert_matches_sql


@pytest.mark.parametrize("crowded_from", [1, 3])
def test_best_matches_are_independent_of_skew_threshold(
    spark, awkward_dir, crowded_from
):
    data = Dataset(spark, awkward_dir)
    matches = best_matches(data.events(), data.songs(), crowded_from)
    assert_matches_sql(matches, "best_matches", awkward_dir)
