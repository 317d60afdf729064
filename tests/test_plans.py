"""Physical-plan properties of the read queries: no pairwise joins, batch filters reach the scan."""

import pytest

from paddock.plans import analysis, lookups, marts

READ_QUERIES = [
    marts.race_results, marts.driver_standings, marts.constructor_standings, marts.calculated_race_results,
    analysis.dominant_drivers_by_year, analysis.top_drivers_with_ties, analysis.driver_season_rank,
    analysis.drivers_age_order,
    
     lookups.circuits_races_left,
    lookups.circuits_without_races, lookups.approx_drivers_per_season, lookups.approx_heavy_lap_drivers,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", READ_QUERIES, ids=lambda f: f.__name__)
def test_no_pairwise_join(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_snapshot_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(lookups.circuits_races_inner(spark, sf001))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in plan
