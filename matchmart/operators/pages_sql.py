"""DuckDB oracle SQL for the page-decoding queries, used as test oracles.

The SQL reads the landed page table registered as ``api_pages`` and spells out
the same rules as the Spark plans (JSON arrays only, ids from numbers or digit
strings, ISO-8601 UTC times with the suffix dropped, whole pages refused on a
bad value) with DuckDB's JSON functions.
"""

from __future__ import annotations

from matchmart.operators.flatten import FLATTENERS, ID, NULL_ID, NULL_TEXT, TS
from matchmart.schemas import ENTITIES

_ENTITY_LIST = ", ".join(f"'{e}'" for e in ENTITIES)
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?"


def _is_array(body: str = "body") -> str:
    return f"coalesce(json_type(TRY_CAST({body} AS JSON)) = 'ARRAY', false)"


def _elements(where: str) -> str:
    """One row per element of the array pages matching ``where``: page columns, position, j."""
    return f"""
SELECT page_id, entity, fetched_at, position::INTEGER AS position,
       json_extract(TRY_CAST(body AS JSON), '$[' || position || ']') AS j
FROM (SELECT page_id, entity, fetched_at, body,
             unnest(range(json_array_length(TRY_CAST(body AS JSON))::BIGINT)) AS position
      FROM api_pages WHERE {where} AND {_is_array()})"""


def _id(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END)"


def _ts(text: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({text}, '{_ISO}') "
        f"THEN try_cast(regexp_replace({text}, '(Z|\\+00:00)$', '') AS TIMESTAMP) END)"
    )


def _json_path(path) -> str:
    return "$" + "".join(f"[{p}]" if isinstance(p, int) else f".{p}" for p in path)


def _text(path, rec: str = "j", team: str = "t") -> str:
    if path and path[0] == "rec":
        return f"json_extract_string({rec}, '{_json_path(path[1:])}')"
    if path and path[0] == "team":
        return f"json_extract_string({team}, '{_json_path(path[1:])}')"
    return f"json_extract_string({rec}, '{_json_path(path)}')"


def _value(kind: str, path) -> str:
    if kind == ID:
        return _id(_text(path))
    if kind == TS:
        return _ts(_text(path))
    if kind == NULL_ID:
        return "NULL::BIGINT"
    if kind == NULL_TEXT:
        return "NULL::VARCHAR"
    return _text(path)


def _bad(kind: str, path) -> str:
    text = _text(path)
    parsed = _id(text) if kind == ID else _ts(text)
    return f"({text} IS NOT NULL AND {parsed} IS NULL)"


def _items(table: str) -> str:
    """Items of the array pages of ``table``'s source entity, before any page is refused."""
    fl = FLATTENERS[table]
    elems = _elements(f"entity = '{fl.entity}'")
    if not fl.fans_out_teams:
        return f"SELECT page_id, fetched_at, position, j FROM ({elems})"
    return f"""
SELECT e.page_id, e.fetched_at, e.position, k::INTEGER AS team_position, e.j,
       json_extract(e.j, '$.teams[' || k || ']') AS t
FROM ({elems}) e,
     LATERAL (SELECT unnest(range(CASE WHEN json_type(json_extract(e.j, '$.teams')) = 'ARRAY'
                                       THEN json_array_length(json_extract(e.j, '$.teams')) ELSE 0 END::BIGINT)) AS k)"""


def _refused(table: str) -> str:
    """Array pages of ``table``'s source entity that hold a value its columns cannot read."""
    fl = FLATTENERS[table]
    elems = _elements(f"entity = '{fl.entity}'")
    checks = [_bad(kind, path) for _, kind, path in fl.fields if kind in (ID, TS)]
    bad = " OR ".join(checks) if checks else "false"
    return (
        f"SELECT page_id FROM ({elems}) WHERE json_type(j) NOT IN ('OBJECT', 'NULL') "
        f"UNION SELECT page_id FROM ({_items(table)}) WHERE {bad}"
    )


def _items_sql(table: str) -> str:
    """Items of the accepted pages of ``table``'s source entity, with the flattener's values."""
    fl = FLATTENERS[table]
    values = ", ".join(f"{_value(kind, path)} AS {name}" for name, kind, path in fl.fields)
    order = "position, team_position" if fl.fans_out_teams else "position"
    return f"""
SELECT i.*, {values},
       (row_number() OVER (PARTITION BY i.page_id ORDER BY {order}) - 1)::BIGINT AS _seq
FROM ({_items(table)}) i
WHERE i.page_id NOT IN ({_refused(table)})"""


def flatten_sql(table: str, ids: bool = True) -> str:
    fl = FLATTENERS[table]
    cols = [name for name, _, _ in fl.fields]
    if ids:
        head = ["page_id", "position"] + (["team_position"] if fl.fans_out_teams else [])
        return f"SELECT {', '.join(head + cols)}, fetched_at AS ingested_at FROM ({_items_sql(table)})"
    return f"SELECT {', '.join(cols)}, fetched_at AS ingested_at, _seq AS _ingest_seq FROM ({_items_sql(table)})"


FLATTEN_LEAGUES_SQL = flatten_sql("leagues")
FLATTEN_TOURNAMENTS_SQL = flatten_sql("tournaments")
FLATTEN_TEAMS_SQL = flatten_sql("teams")
FLATTEN_MATCHES_SQL = flatten_sql("matches")
EXPLODE_ROSTERS_SQL = flatten_sql("tournament_rosters")

LOADED_LEAGUES_SQL = flatten_sql("leagues", ids=False)
LOADED_TOURNAMENTS_SQL = flatten_sql("tournaments", ids=False)
LOADED_TEAMS_SQL = flatten_sql("teams", ids=False)
LOADED_MATCHES_SQL = flatten_sql("matches", ids=False)
LOADED_TOURNAMENT_ROSTERS_SQL = flatten_sql("tournament_rosters", ids=False)

CONFORMED_TEAMS_SQL = (
    "SELECT page_id, position, team_id, team_name, team_acronym, team_slug, team_location, modified_at "
    f"FROM ({FLATTEN_TEAMS_SQL})"
)

_KNOWN = _elements(f"entity IN ({_ENTITY_LIST})")
_MATCH_ELEMENTS = _elements("entity = 'matches'")

RECORDS_RUN_STAMPED_SQL = (
    f"SELECT page_id, position, TIMESTAMP '2026-01-01 00:00:00' AS ingested_at FROM ({_KNOWN})"
)

SCHEDULED_AT_PARSED_SQL = f"""
SELECT page_id, position, json_extract_string(j, '$.scheduled_at') AS scheduled_at_text,
       {_ts("json_extract_string(j, '$.scheduled_at')")} AS scheduled_at
FROM ({_MATCH_ELEMENTS})"""

MATCH_PARENT_FIELDS_SQL = f"""
SELECT page_id, position,
       {_id("json_extract_string(j, '$.tournament.id')")} AS tournament_id,
       {_id("json_extract_string(j, '$.league.id')")} AS league_id,
       json_extract_string(j, '$.videogame.name') AS videogame_name,
       {_id("json_extract_string(j, '$.winner.id')")} AS winner_id
FROM ({_MATCH_ELEMENTS})"""

WINNER_ID_OR_DEFAULT_SQL = f"""
SELECT page_id, position,
       CASE WHEN json_type(json_extract(j, '$.winner')) IS DISTINCT FROM 'OBJECT' THEN -1
            WHEN json_extract(j, '$.winner.id') IS NULL THEN -1
            WHEN json_type(json_extract(j, '$.winner.id')) = 'NULL' THEN NULL
            ELSE {_id("json_extract_string(j, '$.winner.id')")} END::BIGINT AS winner_id
FROM ({_MATCH_ELEMENTS})"""

OPPONENT_SLOTS_SQL = f"""
SELECT page_id, position,
       CASE WHEN json_type(json_extract(j, '$.opponents')) = 'ARRAY'
            THEN json_array_length(json_extract(j, '$.opponents')) END::INTEGER AS n_opponents,
       {_id("json_extract_string(j, '$.opponents[0].opponent.id')")} AS opponent_1_id,
       json_extract_string(j, '$.opponents[0].opponent.name') AS opponent_1_name,
       {_id("json_extract_string(j, '$.opponents[1].opponent.id')")} AS opponent_2_id,
       json_extract_string(j, '$.opponents[1].opponent.name') AS opponent_2_name
FROM ({_MATCH_ELEMENTS})"""

ROSTER_PLAYER_PLACEHOLDERS_SQL = f"""
SELECT page_id, position, k::INTEGER AS team_position,
       NULL::BIGINT AS player_id, NULL::VARCHAR AS player_name, NULL::VARCHAR AS player_role
FROM ({_elements("entity = 'tournaments'")}) e,
     LATERAL (SELECT unnest(range(CASE WHEN json_type(json_extract(e.j, '$.teams')) = 'ARRAY'
                                       THEN json_array_length(json_extract(e.j, '$.teams')) ELSE 0 END::BIGINT)) AS k)"""

PAGE_RECORD_IDS_SQL = f"""
SELECT page_id, entity, position, {_id("json_extract_string(j, '$.id')")} AS record_id
FROM ({_KNOWN})"""

RECORDS_MISSING_KEYS_SQL = f"""
SELECT page_id, entity, position, missing FROM (
  SELECT page_id, entity, position,
         list_filter(['id', 'name'], lambda k: json_type(j) IS DISTINCT FROM 'OBJECT'
                                               OR NOT list_contains(json_keys(j), k)) AS missing
  FROM ({_KNOWN}))
WHERE len(missing) > 0"""

ROUTED_RECORDS_SQL = f"""
SELECT page_id, entity, position, NULL::INTEGER AS team_position,
       {_id("json_extract_string(j, '$.id')")} AS record_id
FROM ({_KNOWN})
UNION ALL
SELECT page_id, 'tournament_rosters', position, k::INTEGER,
       {_id("json_extract_string(json_extract(e.j, '$.teams[' || k || ']'), '$.id')")}
FROM ({_elements("entity = 'tournaments'")}) e,
     LATERAL (SELECT unnest(range(CASE WHEN json_type(json_extract(e.j, '$.teams')) = 'ARRAY'
                                       THEN json_array_length(json_extract(e.j, '$.teams')) ELSE 0 END::BIGINT)) AS k)"""


def _rejected_sql() -> str:
    refused = " UNION ".join(_refused(table) for table in FLATTENERS)
    return f"""
SELECT page_id, entity, fetched_at,
       CASE WHEN entity IS NULL OR entity NOT IN ({_ENTITY_LIST}) THEN 'unknown_entity'
            WHEN NOT coalesce({_is_array()}, false) THEN 'not_array'
            ELSE 'bad_value' END AS reason
FROM api_pages
WHERE entity IS NULL OR entity NOT IN ({_ENTITY_LIST}) OR NOT coalesce({_is_array()}, false)
   OR page_id IN ({refused})"""


REJECTED_PAGES_SQL = _rejected_sql()
