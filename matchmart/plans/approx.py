"""Approximate tournament activity for dashboards over very large histories.

Exact activity needs the latest full row of every match (a window over all
raw columns) and of every roster pair.  This version reads far less:

* team counts come straight from raw roster rows as HyperLogLog sketches.
  Nothing is ever deleted from rosters, so the distinct teams of a tournament's
  current roster rows are exactly its distinct teams over all raw rows, and the
  roster history needs no deduplication at all;
* the current row of a match is chosen on five pruned columns (key, load order,
  tournament and status) instead of all of them, so only rows tied exactly on
  load order may resolve differently from the full rule; the match ids of the
  current rows are unique, so they are counted directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import zero_fill
from matchmart.operators.latest import latest_per_key
from matchmart.schemas import FINISHED, NOT_STARTED


def approx_tournament_activity(
    dim_tournaments: DataFrame, raw_rosters: DataFrame, raw_matches: DataFrame, rsd: float = 0.02
) -> DataFrame:
    """Estimated team, total, finished and upcoming counts per dimension tournament."""
    teams = (
        raw_rosters.where(F.col("tournament_id").isNotNull())
        .groupBy("tournament_id")
        .agg(F.approx_count_distinct("team_id", rsd).alias("team_count"))
    )
    pruned = raw_matches.select("match_id", "ingested_at", "_ingest_seq", "tournament_id", "match_status")
    current = latest_per_key(pruned, ["match_id"]).where(
        F.col("tournament_id").isNotNull() & F.col("match_id").isNotNull()
    )
    matches = current.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.count_if(F.col("match_status") == FINISHED).alias("finished_matches"),
        F.count_if(F.col("match_status") == NOT_STARTED).alias("upcoming_matches"),
    )
    joined = (
        dim_tournaments.select("tournament_id")
        .join(teams, "tournament_id", "left")
        .join(matches, "tournament_id", "left")
    )
    return joined.select(
        "tournament_id",
        *[zero_fill(c).alias(c) for c in ("team_count", "total_matches", "finished_matches", "upcoming_matches")],
    )
