"""How records changed from one load to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.operators.latest import latest_per_key
from matchmart.schemas import RAW_TABLES

WATCHED = {
    "status": "match_status",
    "scheduled_at": "scheduled_at",
    "opponent_1_id": "opponent_1_id",
    "opponent_2_id": "opponent_2_id",
    "winner_id": "winner_id",
}
TEAM_DETAILS = ("team_name", "team_acronym", "team_slug", "team_location")


def states(raw: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Each key's ``state`` after every load that held it, and the state ``before`` that load.

    Of the rows of one load the latest counts.  A key's history is a row per load,
    so no window grows with the number of keys.
    """
    loaded = latest_per_key(raw, [key, "ingested_at"], ["_ingest_seq"])
    state = loaded.select(key, "ingested_at", F.struct(*values).alias("state"))
    in_order = Window.partitionBy(key).orderBy("ingested_at")
    return state.withColumn("before", F.lag("state").over(in_order))


def match_changes(raw_matches: DataFrame) -> DataFrame:
    """Every load that changed a match's status, schedule, opponents or winner, with both states.

    The load time decides: a stale record that arrives late is a change.  The first
    load of a match isn't one.
    """
    rows = raw_matches.select(*RAW_TABLES["matches"].columns).where(F.col("match_id").isNotNull())
    changed = states(rows, "match_id", list(WATCHED.values())).where("before is not null and before <> state")
    pairs = [
        F.col(f"{side}.{column}").alias(f"{prefix}_{name}")
        for name, column in WATCHED.items()
        for prefix, side in (("old", "before"), ("new", "state"))
    ]
    return changed.select("match_id", F.col("ingested_at").alias("changed_at"), *pairs)


def dim_teams_history(raw_teams: DataFrame) -> DataFrame:
    """Each team's name, acronym, slug and location with the period in which they held.

    ``valid_to`` is NULL for the current period.  Going back to earlier values
    starts a new one.
    """
    rows = raw_teams.select(*RAW_TABLES["teams"].columns)
    begun = states(rows, "team_id", TEAM_DETAILS).where(~F.col("before").eqNullSafe(F.col("state")))
    next_one = F.lead("ingested_at").over(Window.partitionBy("team_id").orderBy("ingested_at"))
    return begun.select(
        "team_id", "state.*", F.col("ingested_at").alias("valid_from"), next_one.alias("valid_to")
    )


# Reference SQL for DuckDB.
_LOADED_MATCHES = """
SELECT * FROM raw_matches WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, ingested_at ORDER BY _ingest_seq DESC, {rest}) = 1
""".format(
    rest=", ".join(
        f"{c} DESC NULLS LAST"
        for c in RAW_TABLES["matches"].columns
        if c not in ("match_id", "ingested_at", "_ingest_seq")
    )
)

MATCH_CHANGES_SQL = f"""
SELECT match_id, ingested_at AS changed_at, {", ".join(f"lag({c}) OVER w AS old_{n}, {c} AS new_{n}" for n, c in WATCHED.items())}
FROM ({_LOADED_MATCHES})
WINDOW w AS (PARTITION BY match_id ORDER BY ingested_at)
QUALIFY row_number() OVER w > 1
    AND ({" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in WATCHED.values())})
"""

TEAM_PERIODS_SQL = f"""
WITH loaded AS (
    SELECT * FROM raw_teams
    QUALIFY row_number() OVER (PARTITION BY team_id, ingested_at ORDER BY _ingest_seq DESC,
        team_name DESC NULLS LAST, team_acronym DESC NULLS LAST, team_slug DESC NULLS LAST,
        team_location DESC NULLS LAST, modified_at DESC NULLS LAST) = 1
), begun AS (
    SELECT * FROM loaded WINDOW w AS (PARTITION BY team_id ORDER BY ingested_at)
    QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TEAM_DETAILS)}
)
SELECT team_id, {", ".join(TEAM_DETAILS)}, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY team_id ORDER BY ingested_at) AS valid_to
FROM begun
"""
