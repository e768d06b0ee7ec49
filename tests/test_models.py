"""The warehouse models on a small hand-worked history (values made up for the tests)."""

from matchmart.operators.counts import team_counts
from matchmart.plans.reports import (
    head_to_head,
    league_activity_summary,
    most_active_tournaments,
    team_match_history,
    team_recent_form,
    team_results_by_month,
    team_win_rates,
    tournament_size_distribution,
    tournament_standings,
)
from tests.rows import LOAD_1, LOAD_2, match, raw


def test_roster_changes(spark):
    from matchmart.plans.reports import roster_changes

    rosters = raw(
        spark,
        "tournament_rosters",
        [
            {"tournament_id": 1, "team_id": 10, "ingested_at": LOAD_1, "_ingest_seq": 0},
            {"tournament_id": 1, "team_id": 20, "ingested_at": LOAD_1, "_ingest_seq": 1},
            {"tournament_id": 1, "team_id": 10, "ingested_at": LOAD_2, "_ingest_seq": 0},
            {"tournament_id": 1, "team_id": 30, "ingested_at": LOAD_2, "_ingest_seq": 1},
            {"tournament_id": 1, "team_id": 30, "ingested_at": LOAD_2, "_ingest_seq": 1},
            {"tournament_id": 1, "team_id": None, "ingested_at": LOAD_2, "_ingest_seq": 2},
            {"tournament_id": None, "team_id": 40, "ingested_at": LOAD_1, "_ingest_seq": 0},
        ],
    )
    got = sorted((r.load_at.day, r.team_id, r.change) for r in roster_changes(rosters).collect())
    assert got == [(1, 10, "joined"), (1, 20, "joined"), (2, 20, "left"), (2, 30, "joined")]


def test_plans_scan_once_and_stay_in_the_jvm(spark, sf001):
    import re

    from matchmart import jobs

    m = jobs.models(spark, sf001)
    sides_plan = m["int_match_opponents"]._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet", sides_plan.split("Initial Plan")[-1])) == 1
    for model in ("stg_matches", "fact_matches", "mart_team_match_results", "mart_tournament_activity"):
        plan = m[model]._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Python|ArrowEval|BatchEval", plan), model


def test_lengths_of_matches_do_not_depend_on_the_time_zone(spark):
    import datetime as dt

    from matchmart.plans.timing import match_timing

    # Clocks in New York skip an hour on the night of 10 March 2024.
    begin = dt.datetime(2024, 3, 10, 1)
    rows = [
        match(k, LOAD_1, 1, "finished", 1, 2, 1, videogame_name=game, scheduled_at=begin, begin_at=begin, end_at=begin + dt.timedelta(minutes=m))
        for k, (game, m) in enumerate([("a", 120)] * 3 + [("a", 240)] * 2 + [(None, k) for k in range(1, 11)])
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r.videogame_name: tuple(r)[2:] for r in match_timing(raw(spark, "matches", rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {"a": (5, 120.0, 240.0, 0.0, 0.0), None: (10, 5.0, 9.0, 0.0, 0.0)}
