"""Entity specs: wire (JSON) schemas, raw table schemas and keys.

The wire schemas read every leaf as STRING so that ids given as JSON numbers
or as digit strings, and timestamps with any suffix, survive parsing and can be
validated and cast afterwards, instead of silently turning into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


# Wire layouts of one record per endpoint.
LEAGUE_WIRE = _struct("id", "name", "slug", "url", "modified_at")
TEAM_WIRE = _struct("id", "name", "acronym", "slug", "location", "modified_at")
TOURNAMENT_WIRE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("slug", S),
        T.StructField("status", S),
        T.StructField("begin_at", S),
        T.StructField("end_at", S),
        T.StructField("league", _struct("id", "name")),
        T.StructField("videogame", _struct("name")),
        T.StructField("teams", T.ArrayType(_struct("id", "name"))),
        T.StructField("modified_at", S),
    ]
)
MATCH_WIRE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("status", S),
        T.StructField("scheduled_at", S),
        T.StructField("begin_at", S),
        T.StructField("end_at", S),
        T.StructField("tournament", _struct("id", "name")),
        T.StructField("league", _struct("id", "name")),
        T.StructField("videogame", _struct("name")),
        T.StructField("number_of_games", S),
        T.StructField("winner", _struct("id")),
        T.StructField("winner_type", S),
        T.StructField(
            "opponents",
            T.ArrayType(T.StructType([T.StructField("opponent", _struct("id", "name"))])),
        ),
        T.StructField("modified_at", S),
    ]
)

# Landed page table.
API_PAGES = T.StructType(
    [
        T.StructField("page_id", L),
        T.StructField("entity", S),
        T.StructField("page", L),
        T.StructField("per_page", L),
        T.StructField("fetched_at", TS),
        T.StructField("body", S),
    ]
)


def _raw(*fields: tuple[str, T.DataType]) -> T.StructType:
    cols = list(fields) + [("modified_at", TS), ("ingested_at", TS), ("_ingest_seq", L)]
    return T.StructType([T.StructField(n, t) for n, t in cols])


RAW_LEAGUES = _raw(("league_id", L), ("league_name", S), ("league_slug", S), ("league_url", S))
RAW_TOURNAMENTS = _raw(
    ("tournament_id", L),
    ("tournament_name", S),
    ("tournament_slug", S),
    ("tournament_status", S),
    ("begin_at", TS),
    ("end_at", TS),
    ("league_id", L),
    ("league_name", S),
    ("videogame_name", S),
)
RAW_TEAMS = _raw(
    ("team_id", L),
    ("team_name", S),
    ("team_acronym", S),
    ("team_slug", S),
    ("team_location", S),
)
RAW_MATCHES = _raw(
    ("match_id", L),
    ("match_name", S),
    ("match_status", S),
    ("scheduled_at", TS),
    ("begin_at", TS),
    ("end_at", TS),
    ("tournament_id", L),
    ("tournament_name", S),
    ("league_id", L),
    ("league_name", S),
    ("videogame_name", S),
    ("number_of_games", L),
    ("winner_id", L),
    ("winner_type", S),
    ("opponent_1_id", L),
    ("opponent_1_name", S),
    ("opponent_2_id", L),
    ("opponent_2_name", S),
)
RAW_TOURNAMENT_ROSTERS = _raw(
    ("tournament_id", L),
    ("tournament_name", S),
    ("team_id", L),
    ("team_name", S),
    ("player_id", L),
    ("player_name", S),
    ("player_role", S),
)

# Load-order columns every raw table carries.
LOAD_ORDER = ("ingested_at", "_ingest_seq")


@dataclass(frozen=True)
class RawTable:
    """A raw table: its name, schema and the key staging deduplicates on."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    source_entity: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def staging_columns(self) -> list[str]:
        return [c for c in self.columns if c != "_ingest_seq"]

    @property
    def model_columns(self) -> list[str]:
        return [c for c in self.columns if c not in LOAD_ORDER]


RAW_TABLES: dict[str, RawTable] = {
    "leagues": RawTable("leagues", RAW_LEAGUES, ("league_id",), "leagues"),
    "tournaments": RawTable("tournaments", RAW_TOURNAMENTS, ("tournament_id",), "tournaments"),
    "teams": RawTable("teams", RAW_TEAMS, ("team_id",), "teams"),
    "matches": RawTable("matches", RAW_MATCHES, ("match_id",), "matches"),
    "tournament_rosters": RawTable(
        "tournament_rosters", RAW_TOURNAMENT_ROSTERS, ("tournament_id", "team_id"), "tournaments"
    ),
}

# Endpoints that the loads accept, exactly as landed (case matters).
ENTITIES = ("leagues", "tournaments", "teams", "matches")

# Match statuses the activity counts single out.
FINISHED = "finished"
NOT_STARTED = "not_started"
