"""Per-tournament counts and the tournament activity mart.

The counts are aggregated before any join, so the joins only ever meet one row
per tournament on each side, and a tournament holding a large share of all
matches is reduced by map-side partial aggregation before the shuffle.

The facts passed in hold one row per key (latest row per match, latest row per
tournament and team), so a distinct count of a key equals a plain count of its
non-NULL values.  That keeps each count a single hash aggregate, where a
``count(DISTINCT ...)`` would add an Expand and a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import zero_fill
from matchmart.schemas import FINISHED, NOT_STARTED

DIM_TOURNAMENT_HEAD = [
    "tournament_id",
    "tournament_name",
    "tournament_slug",
    "tournament_status",
    "begin_at",
    "end_at",
    "league_id",
    "league_name",
    "videogame_name",
]


def team_counts(participation: DataFrame) -> DataFrame:
    """Distinct non-NULL teams per tournament of the participation fact (NULL is a group)."""
    return participation.groupBy("tournament_id").agg(
        F.count("team_id").alias("team_count")
    )


def team_counts_from_history(raw_rosters: DataFrame) -> DataFrame:
    """The same counts as :func:`team_counts`, read straight from the raw roster history.

    Roster rows are never deleted, so the participation fact holds exactly one
    row per distinct (tournament_id, team_id) pair of the history: the teams of
    a tournament are the same set either way.  Counting them here reads two
    columns and needs no latest-row window.  The distinct count is planned as a
    partial aggregate on (tournament, team) before the shuffle, so a tournament
    listed in millions of loads is reduced on the map side.
    """
    return raw_rosters.groupBy("tournament_id").agg(
        F.count_distinct("team_id").alias("team_count")
    )


def _status_count(status: str):
    return F.count_if((F.col("match_status") == status) & F.col("match_id").isNotNull())


def match_counts(fact_matches: DataFrame) -> DataFrame:
    """Distinct non-NULL current matches per tournament, any status (NULL is a group)."""
    return fact_matches.groupBy("tournament_id").agg(F.count("match_id").alias("total_matches"))


def match_status_counts(fact_matches: DataFrame) -> DataFrame:
    """Finished and not-started current matches per tournament; exact status text only."""
    return fact_matches.groupBy("tournament_id").agg(
        _status_count(FINISHED).alias("finished_matches"),
        _status_count(NOT_STARTED).alias("upcoming_matches"),
    )


def match_activity_counts(fact_matches: DataFrame) -> DataFrame:
    """Total, finished and upcoming matches per tournament in one aggregate."""
    return fact_matches.groupBy("tournament_id").agg(
        F.count("match_id").alias("total_matches"),
        _status_count(FINISHED).alias("finished_matches"),
        _status_count(NOT_STARTED).alias("upcoming_matches"),
    )


def zero_fill_team_counts(dim_tournaments: DataFrame, counts: DataFrame) -> DataFrame:
    """Every tournament of the dimension with its team count, 0 when nothing matches.

    ``counts`` is :func:`team_counts` or :func:`team_counts_from_history`.
    """
    counts = counts.where(F.col("tournament_id").isNotNull())
    return dim_tournaments.select("tournament_id").join(counts, "tournament_id", "left").select(
        "tournament_id", zero_fill("team_count").alias("team_count")
    )


def tournament_activity(
    dim_tournaments: DataFrame, teams: DataFrame, fact_matches: DataFrame
) -> DataFrame:
    """One row per dimension tournament with team, total, finished and upcoming counts.

    ``teams`` holds the team count per tournament (:func:`team_counts` or
    :func:`team_counts_from_history`).  Left joins on plain equality: a NULL
    tournament id matches nothing, and matches of unknown tournaments do not
    appear.  Teams come from rosters, not from match opponents.
    """
    teams = teams.where(F.col("tournament_id").isNotNull())
    matches = match_activity_counts(fact_matches).where(F.col("tournament_id").isNotNull())
    joined = (
        dim_tournaments.select(*DIM_TOURNAMENT_HEAD)
        .join(teams, "tournament_id", "left")
        .join(matches, "tournament_id", "left")
    )
    return joined.select(
        *DIM_TOURNAMENT_HEAD,
        zero_fill("team_count").alias("team_count"),
        zero_fill("total_matches").alias("total_matches"),
        zero_fill("finished_matches").alias("finished_matches"),
        zero_fill("upcoming_matches").alias("upcoming_matches"),
    )

