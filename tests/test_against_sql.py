"""Every query with oracle SQL against DuckDB on the sf0.01 tables."""

import pytest

from matchmart import jobs


def test_approximate_activity_within_bounds(spark, sf001):
    exact = {r.tournament_id: r for r in jobs.mart_tournament_activity(spark, sf001).collect()}
    approx = jobs.approx_tournament_activity(spark, sf001).collect()
    assert len(approx) == len(exact)
    cols = ["team_count", "total_matches", "finished_matches", "upcoming_matches"]
    misses = 0
    for r in approx:
        for c in cols:
            e, x = r[c], exact[r.tournament_id][c]
            assert e is not None and e >= 0
            assert abs(e - x) <= 0.15 * x + 2
            if x == 0:
                assert e == 0
            misses += abs(e - x) > max(1, 0.05 * x)
    assert misses <= 0.01 * len(approx) * len(cols)
