"""Reports over the models: team results, head-to-head, league and load reports.

Every report aggregates before it joins, keeps hot keys (a tournament or team
holding a large share of all matches) on partially aggregated paths, and
numbers rows without a whole-group sort.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.operators.latest import latest_struct
from matchmart.operators.sequence import number_within_groups
from matchmart.operators.sides import team_matches
from matchmart.plans.models import DIMENSIONS, MARTS, Models
from matchmart.schemas import FINISHED, RAW_TABLES


#: Slices of unscheduled matches come after those of all months, even for negative ids.
UNSCHEDULED = 1 << 60
IDS_PER_SLICE = 100_000


def _finished() -> Column:
    return F.col("match_status") == FINISHED


def team_win_rates(fact_matches: DataFrame) -> DataFrame:
    """Per team: matches, finished matches, wins and wins / finished (NULL when none)."""
    tm = team_matches(fact_matches)
    agg = tm.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(_finished()).alias("finished_matches"),
        F.count_if(_finished() & F.col("is_winner")).alias("wins"),
    )
    return agg.select(
        "team_id",
        "matches",
        "finished_matches",
        "wins",
        F.when(F.col("finished_matches") > 0, F.col("wins") / F.col("finished_matches"))
        .cast("double")
        .alias("win_rate"),
    )


def team_match_history(fact_matches: DataFrame) -> DataFrame:
    """Each team's matches numbered by schedule (NULL last), then match id.

    A team's matches are numbered month by month, and unscheduled ones by ranges
    of ids, so a team that plays a large share of all matches is spread over
    many tasks.
    """
    tm = team_matches(fact_matches, ["match_id", "match_status", "scheduled_at", "winner_id"])
    month = F.year("scheduled_at").cast("long") * 12 + F.month("scheduled_at")
    id_range = UNSCHEDULED + F.floor(F.col("match_id") / IDS_PER_SLICE)
    order = [F.col("scheduled_at").asc_nulls_last(), F.col("match_id").asc()]
    numbered = number_within_groups(tm, ["team_id"], order, F.coalesce(month, id_range), "match_seq")
    return numbered.select(
        "team_id", "match_id", "match_seq", "scheduled_at", "match_status", "opponent_id", "is_winner"
    )


def team_results_by_month(fact_matches: DataFrame) -> DataFrame:
    """Finished matches and wins per team and calendar month of the schedule."""
    tm = team_matches(fact_matches).where(_finished() & F.col("scheduled_at").isNotNull())
    return tm.groupBy("team_id", F.trunc(F.col("scheduled_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("finished_matches"),
        F.count_if(F.col("is_winner")).alias("wins"),
    )


def head_to_head(fact_matches: DataFrame) -> DataFrame:
    """Record of every unordered pair of different teams that met in a match."""
    a, b = F.col("opponent_1_id"), F.col("opponent_2_id")
    pairs = fact_matches.where(
        F.col("match_id").isNotNull() & a.isNotNull() & b.isNotNull() & (a != b)
    ).select(
        F.least(a, b).alias("team_a"),
        F.greatest(a, b).alias("team_b"),
        "match_status",
        "winner_id",
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(_finished()).alias("finished_matches"),
        F.count_if(_finished() & (F.col("winner_id") == F.col("team_a"))).alias("team_a_wins"),
        F.count_if(_finished() & (F.col("winner_id") == F.col("team_b"))).alias("team_b_wins"),
    )


def tournament_standings(fact_matches: DataFrame) -> DataFrame:
    """League table per tournament: each team's matches, wins, losses and no-results.

    Over the distinct (team, match) sides of current matches with a tournament:
    ``matches`` counts any status; ``wins`` finished matches the team won;
    ``losses`` finished matches another team won; ``no_result`` finished
    matches without a winner.  One partially aggregated grouping on
    (tournament, team), so a large tournament is combined on the map side.
    """
    tm = team_matches(fact_matches, ["match_id", "match_status", "scheduled_at", "winner_id", "tournament_id"])
    tm = tm.where(F.col("tournament_id").isNotNull())
    finished = _finished()
    return tm.groupBy("tournament_id", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(finished).alias("finished_matches"),
        F.count_if(finished & F.col("is_winner")).alias("wins"),
        F.count_if(finished & F.col("winner_id").isNotNull() & ~F.col("is_winner")).alias("losses"),
        F.count_if(finished & F.col("winner_id").isNull()).alias("no_result"),
    )


def team_recent_form(fact_matches: DataFrame, k: int = 5) -> DataFrame:
    """Each team's last ``k`` finished, scheduled matches, newest first, with the result.

    ``result`` is 'W' (the team won), 'L' (another team won) or 'N' (no winner).
    Planned as a per-team top-k: each map task forwards at most ``k`` rows per
    team before the shuffle, however many matches a team has played.
    """
    tm = team_matches(fact_matches).where(_finished() & F.col("scheduled_at").isNotNull())
    order = Window.partitionBy("team_id").orderBy(F.col("scheduled_at").desc(), F.col("match_id").desc())
    ranked = tm.withColumn("recency", F.row_number().over(order)).where(F.col("recency") <= k)
    return ranked.select(
        "team_id",
        "recency",
        "match_id",
        "scheduled_at",
        "opponent_id",
        F.when(F.col("is_winner"), "W").when(F.col("winner_id").isNotNull(), "L").otherwise("N").alias("result"),
    )


def roster_changes(raw_rosters: DataFrame) -> DataFrame:
    """Teams joining or leaving each tournament's roster from one load to the next.

    For every tournament and every load time of its roster rows, compared with
    the tournament's previous load: teams listed now but not before are
    'joined' (all teams of the first load), teams listed before but not now are
    'left'.  Loads are ordered per tournament over their distinct load times
    only (a window of at most one row per load, however many teams), and the
    comparisons are anti-joins on (tournament, load, team), which spread a
    large tournament over many tasks.
    """
    present = (
        raw_rosters.where(F.col("tournament_id").isNotNull() & F.col("team_id").isNotNull())
        .select("tournament_id", F.col("ingested_at").alias("load_at"), "team_id")
        .distinct()
    )
    order = Window.partitionBy("tournament_id").orderBy("load_at")
    loads = present.select("tournament_id", "load_at").distinct().select(
        "tournament_id",
        "load_at",
        F.lag("load_at").over(order).alias("prev_at"),
        F.lead("load_at").over(order).alias("next_at"),
    )
    with_loads = present.join(loads, ["tournament_id", "load_at"])
    earlier = present.select("tournament_id", F.col("load_at").alias("prev_at"), "team_id")
    joined = with_loads.join(earlier, ["tournament_id", "prev_at", "team_id"], "left_anti").select(
        "tournament_id", "load_at", "team_id", F.lit("joined").alias("change")
    )
    later = present.select("tournament_id", F.col("load_at").alias("next_at"), "team_id")
    left = (
        with_loads.where(F.col("next_at").isNotNull())
        .join(later, ["tournament_id", "next_at", "team_id"], "left_anti")
        .select("tournament_id", F.col("next_at").alias("load_at"), "team_id", F.lit("left").alias("change"))
    )
    return joined.unionByName(left)


def most_active_tournaments(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tournaments with most matches, then most teams, then lowest id.

    Planned as a top-k (each task keeps its best ``k``), never a full sort.
    """
    order = [F.col("total_matches").desc(), F.col("team_count").desc(), F.col("tournament_id").asc()]
    top = activity.where(F.col("tournament_id").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "tournament_id",
        "tournament_name",
        "total_matches",
        "team_count",
    )


def league_activity_summary(
    activity: DataFrame, participation: DataFrame, dim_leagues: DataFrame
) -> DataFrame:
    """Per league: tournaments, match counts by status and distinct teams."""
    sums = activity.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("tournaments"),
        F.sum("total_matches").alias("total_matches"),
        F.sum("finished_matches").alias("finished_matches"),
        F.sum("upcoming_matches").alias("upcoming_matches"),
    )
    league_of = activity.where(F.col("tournament_id").isNotNull()).select("tournament_id", "league_id")
    teams = (
        participation.where(F.col("team_id").isNotNull())
        .select("tournament_id", "team_id")
        .join(league_of, "tournament_id")
        .groupBy("league_id")
        .agg(F.count_distinct("team_id").alias("distinct_teams"))
    )
    names = dim_leagues.where(F.col("league_id").isNotNull()).select("league_id", "league_name")
    out = sums.join(teams, sums["league_id"].eqNullSafe(teams["league_id"]), "left").select(
        sums["*"], F.coalesce(teams["distinct_teams"], F.lit(0)).alias("distinct_teams")
    )
    return out.join(names, "league_id", "left").select(
        "league_id",
        "league_name",
        "tournaments",
        "total_matches",
        "finished_matches",
        "upcoming_matches",
        "distinct_teams",
    )


def tournament_size_distribution(activity: DataFrame) -> DataFrame:
    """Per team count: tournaments, mean and maximum of their match totals."""
    return activity.groupBy("team_count").agg(
        F.count(F.lit(1)).alias("tournaments"),
        F.avg("total_matches").cast("double").alias("avg_total_matches"),
        F.max("total_matches").alias("max_total_matches"),
    )


def _keys_null(keys: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


def duplicate_load_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, key groups, NULL-key rows and superseded rows.

    Exact copies are collapsed first (a grouping on all columns that partial
    aggregation shrinks before the shuffle); the key groups are counted on the
    collapsed rows.
    """
    parts = []
    for name, spec in RAW_TABLES.items():
        df = raw[name].select(*spec.columns)
        copies = df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = copies.groupBy(*spec.keys).agg(
            F.sum("_copies").alias("_rows"),
            F.count(F.lit(1)).alias("_distinct"),
            F.max(_keys_null(spec.keys).cast("int")).alias("_null_key"),
        )
        summary = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("current_rows"),
            F.coalesce(F.sum(F.when(F.col("_null_key") == 1, F.col("_rows"))), F.lit(0))
            .cast("bigint")
            .alias("null_key_rows"),
        )
        parts.append(
            summary.select(
                F.lit(f"raw_{name}").alias("table_name"),
                "row_count",
                "distinct_rows",
                "current_rows",
                "null_key_rows",
                (F.col("distinct_rows") - F.col("current_rows")).alias("superseded_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_match_versions(raw_matches: DataFrame) -> DataFrame:
    """Matches whose latest row by load time is older, by ``modified_at``, than another version.

    One aggregate per match computes the row count, the greatest
    ``modified_at`` and the latest row together, partially aggregated before
    the shuffle.
    """
    spec = RAW_TABLES["matches"]
    df = raw_matches.select(*spec.columns).where(F.col("match_id").isNotNull())
    per_match = df.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("modified_at").alias("max_modified_at"),
        latest_struct(df, ["match_id"]),
    )
    latest = F.col("_latest_row")
    return per_match.select(
        "match_id",
        "row_count",
        latest.getField("modified_at").alias("current_modified_at"),
        latest.getField("match_status").alias("current_status"),
        "max_modified_at",
    ).where(
        F.col("current_modified_at").isNotNull()
        & (F.col("max_modified_at") > F.col("current_modified_at"))
    )


def distinct_keys(raw: DataFrame, name: str) -> DataFrame:
    """The key set of raw table ``name``: one row per distinct key, NULL included.

    A staging model, dimension or fact holds exactly one row per distinct key
    of its raw history, so this is also its key set, read from the key columns
    alone instead of building the latest rows.
    """
    return raw.select(*RAW_TABLES[name].keys).distinct()


def _orphans(reference: str, source: DataFrame, column: str, known: DataFrame) -> DataFrame:
    counts = (
        source.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.join(known, "id", "left_anti").select(F.lit(reference).alias("reference"), "id", "rows")


def orphan_references(models: Models) -> DataFrame:
    """Ids that current facts refer to but no current dimension row holds, with row counts.

    Source ids are counted per id before the anti-join, so a popular id is one
    row in the join however many rows refer to it.  The dimensions' key sets
    and the participation pairs are read from the key columns of the raw
    history (the models hold exactly those keys), so only the match and
    tournament facts need their latest rows.
    """
    raw = models.raw

    def keys(name: str, column: str) -> DataFrame:
        return raw[name].where(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()

    pairs = distinct_keys(raw["tournament_rosters"], "tournament_rosters")
    parts = [
        _orphans("match_tournament", models["fact_matches"], "tournament_id", keys("tournaments", "tournament_id")),
        _orphans("side_team", models["int_match_opponents"], "team_id", keys("teams", "team_id")),
        _orphans("roster_team", pairs, "team_id", keys("teams", "team_id")),
        _orphans("tournament_league", models["dim_tournaments"], "league_id", keys("leagues", "league_id")),
        _orphans("match_winner", models["fact_matches"], "winner_id", keys("teams", "team_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_tables(raw: Mapping[str, DataFrame], built: Mapping[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    """(layer, table_name, rows) of every raw table and every built table, for counting."""
    tables = [("raw", name, rows) for name, rows in raw.items()]
    return tables + [("analytics", name, built[name]) for name in (*DIMENSIONS, *MARTS)]


def raw_load_summary(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and load date: rows, distinct non-NULL keys and NULL-key rows."""
    parts = []
    for name, spec in RAW_TABLES.items():
        df = raw[name]
        has_null = _keys_null(spec.keys)
        key = spec.keys[0] if len(spec.keys) == 1 else F.struct(*spec.keys)
        key_col = F.col(key) if isinstance(key, str) else key
        parts.append(
            df.groupBy(F.to_date("ingested_at").alias("load_date")).agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.when(~has_null, key_col)).alias("distinct_keys"),
                F.count_if(has_null).alias("null_key_rows"),
            ).select(F.lit(f"raw_{name}").alias("table_name"), "load_date", "row_count", "distinct_keys", "null_key_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB oracle SQL over the raw tables, registered under their file names.
def _declared_checks_sql() -> str:
    from matchmart.operators.quality import DECLARED_CHECKS
    from matchmart.plans import models as M

    sources = {
        "stg_leagues": M.STG_LEAGUES_SQL,
        "stg_tournaments": M.STG_TOURNAMENTS_SQL,
        "stg_teams": M.STG_TEAMS_SQL,
        "stg_matches": M.STG_MATCHES_SQL,
        "stg_tournament_rosters": M.STG_TOURNAMENT_ROSTERS_SQL,
        "dim_leagues": M.DIM_LEAGUES_SQL,
        "dim_tournaments": M.DIM_TOURNAMENTS_SQL,
        "dim_teams": M.DIM_TEAMS_SQL,
        "fact_matches": M.FACT_MATCHES_SQL,
        "fact_tournament_team_participation": M.FACT_TOURNAMENT_TEAM_PARTICIPATION_SQL,
    }
    parts = []
    for spec in DECLARED_CHECKS:
        src = f"({sources[spec.model]})"
        for u in spec.unique:
            parts.append(
                f"SELECT '{spec.model}' AS model, '{u}' AS column_name, 'unique' AS check_name, "
                f"(SELECT count(*) FROM (SELECT {u} FROM {src} WHERE {u} IS NOT NULL "
                f"GROUP BY {u} HAVING count(*) > 1))::BIGINT AS failures"
            )
        for c in spec.not_null:
            parts.append(
                f"SELECT '{spec.model}', '{c}', 'not_null', "
                f"(SELECT count(*) FROM {src} WHERE {c} IS NULL)::BIGINT"
            )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM ({body})"


def _layer_sources() -> list[tuple[str, str, str]]:
    from matchmart.plans import models as M

    raw = [("raw", name, f"raw_{name}") for name in RAW_TABLES]
    built = [
        ("analytics", "dim_leagues", f"({M.DIM_LEAGUES_SQL})"),
        ("analytics", "dim_tournaments", f"({M.DIM_TOURNAMENTS_SQL})"),
        ("analytics", "dim_teams", f"({M.DIM_TEAMS_SQL})"),
        ("analytics", "fact_matches", f"({M.FACT_MATCHES_SQL})"),
        ("analytics", "fact_tournament_team_participation", f"({M.FACT_TOURNAMENT_TEAM_PARTICIPATION_SQL})"),
        ("analytics", "mart_team_match_results", f"({M.MART_TEAM_MATCH_RESULTS_SQL})"),
        ("analytics", "mart_tournament_activity", f"({M.MART_TOURNAMENT_ACTIVITY_SQL})"),
    ]
    return raw + built


DECLARED_CHECKS_SQL = _declared_checks_sql()

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, (SELECT count(*) FROM {src})::BIGINT AS row_count"
    for layer, name, src in _layer_sources()
)

TABLES_NOT_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, (SELECT count(*) FROM {src}) > 0 AS has_rows"
    for layer, name, src in _layer_sources()
)


def _duplicate_load_sql() -> str:
    parts = []
    for name, spec in RAW_TABLES.items():
        t = f"raw_{name}"
        keys = ", ".join(spec.keys)
        null_key = " OR ".join(f"{k} IS NULL" for k in spec.keys)
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {t}))::BIGINT AS current_rows, "
            f"(SELECT count(*) FROM {t} WHERE {null_key})::BIGINT AS null_key_rows"
        )
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT table_name, row_count, distinct_rows, current_rows, null_key_rows, "
        f"distinct_rows - current_rows AS superseded_rows FROM ({body})"
    )


DUPLICATE_LOAD_REPORT_SQL = _duplicate_load_sql()


def _stale_versions_sql() -> str:
    from matchmart.plans.models import LATEST_MATCH_ROWS_SQL

    return f"""
WITH latest AS ({LATEST_MATCH_ROWS_SQL}),
     stats AS (SELECT match_id, count(*)::BIGINT AS row_count, max(modified_at) AS max_modified_at
               FROM raw_matches WHERE match_id IS NOT NULL GROUP BY match_id)
SELECT s.match_id, s.row_count, l.modified_at AS current_modified_at, l.match_status AS current_status,
       s.max_modified_at
FROM stats s JOIN latest l ON s.match_id = l.match_id
WHERE l.modified_at IS NOT NULL AND s.max_modified_at > l.modified_at
"""


STALE_MATCH_VERSIONS_SQL = _stale_versions_sql()


def _orphans_sql() -> str:
    from matchmart.plans import models as M

    refs = [
        ("match_tournament", M.FACT_MATCHES_SQL, "tournament_id", M.DIM_TOURNAMENTS_SQL, "tournament_id"),
        ("side_team", M.INT_MATCH_OPPONENTS_SQL, "team_id", M.DIM_TEAMS_SQL, "team_id"),
        ("roster_team", M.FACT_TOURNAMENT_TEAM_PARTICIPATION_SQL, "team_id", M.DIM_TEAMS_SQL, "team_id"),
        ("tournament_league", M.DIM_TOURNAMENTS_SQL, "league_id", M.DIM_LEAGUES_SQL, "league_id"),
        ("match_winner", M.FACT_MATCHES_SQL, "winner_id", M.DIM_TEAMS_SQL, "team_id"),
    ]
    parts = [
        f"SELECT '{ref}' AS reference, s.{col} AS id, count(*)::BIGINT AS rows FROM ({src}) s "
        f"WHERE s.{col} IS NOT NULL AND s.{col} NOT IN "
        f"(SELECT {key} FROM ({tgt}) WHERE {key} IS NOT NULL) GROUP BY s.{col}"
        for ref, src, col, tgt, key in refs
    ]
    return "\nUNION ALL\n".join(parts)


ORPHAN_REFERENCES_SQL = _orphans_sql()


def _load_summary_sql() -> str:
    parts = []
    for name, spec in RAW_TABLES.items():
        null_key = " OR ".join(f"{k} IS NULL" for k in spec.keys)
        key = spec.keys[0] if len(spec.keys) == 1 else "[" + ", ".join(spec.keys) + "]"
        parts.append(
            f"SELECT 'raw_{name}' AS table_name, CAST(ingested_at AS DATE) AS load_date, "
            f"count(*)::BIGINT AS row_count, "
            f"count(DISTINCT CASE WHEN NOT ({null_key}) THEN {key} END)::BIGINT AS distinct_keys, "
            f"count(*) FILTER (WHERE {null_key})::BIGINT AS null_key_rows "
            f"FROM raw_{name} GROUP BY 2"
        )
    return "\nUNION ALL\n".join(parts)


RAW_LOAD_SUMMARY_SQL = _load_summary_sql()


def _fact_sql() -> str:
    from matchmart.plans.models import FACT_MATCHES_SQL

    return FACT_MATCHES_SQL


def _team_sql() -> dict[str, str]:
    from matchmart.plans import models as M

    team_matches_sql = f"""
WITH fm AS ({M.FACT_MATCHES_SQL}),
tm AS (
  SELECT DISTINCT team_id, match_id, opponent_id, match_status, scheduled_at,
         coalesce(winner_id = team_id, false) AS is_winner
  FROM (SELECT match_id, match_status, scheduled_at, winner_id, opponent_1_id AS team_id, opponent_2_id AS opponent_id
        FROM fm WHERE opponent_1_id IS NOT NULL AND match_id IS NOT NULL
        UNION ALL
        SELECT match_id, match_status, scheduled_at, winner_id, opponent_2_id, opponent_1_id
        FROM fm WHERE opponent_2_id IS NOT NULL AND match_id IS NOT NULL)
)"""
    return {
        "sides": team_matches_sql,
        "win_rates": team_matches_sql
        + """
SELECT team_id, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE match_status = 'finished')::BIGINT AS finished_matches,
       count(*) FILTER (WHERE match_status = 'finished' AND is_winner)::BIGINT AS wins,
       CASE WHEN count(*) FILTER (WHERE match_status = 'finished') > 0
            THEN (count(*) FILTER (WHERE match_status = 'finished' AND is_winner))::DOUBLE
                 / count(*) FILTER (WHERE match_status = 'finished') END AS win_rate
FROM tm GROUP BY team_id
""",
        "history": team_matches_sql
        + """
SELECT team_id, match_id,
       (row_number() OVER (PARTITION BY team_id ORDER BY scheduled_at ASC NULLS LAST, match_id ASC))::INTEGER AS match_seq,
       scheduled_at, match_status, opponent_id, is_winner
FROM tm
""",
        "monthly": team_matches_sql
        + """
SELECT team_id, CAST(date_trunc('month', scheduled_at) AS DATE) AS month,
       count(*)::BIGINT AS finished_matches, count(*) FILTER (WHERE is_winner)::BIGINT AS wins
FROM tm WHERE match_status = 'finished' AND scheduled_at IS NOT NULL GROUP BY 1, 2
""",
        "h2h": f"""
WITH fm AS ({M.FACT_MATCHES_SQL})
SELECT least(opponent_1_id, opponent_2_id) AS team_a, greatest(opponent_1_id, opponent_2_id) AS team_b,
       count(DISTINCT match_id)::BIGINT AS matches,
       count(DISTINCT CASE WHEN match_status = 'finished' THEN match_id END)::BIGINT AS finished_matches,
       count(DISTINCT CASE WHEN match_status = 'finished' AND winner_id = least(opponent_1_id, opponent_2_id)
                           THEN match_id END)::BIGINT AS team_a_wins,
       count(DISTINCT CASE WHEN match_status = 'finished' AND winner_id = greatest(opponent_1_id, opponent_2_id)
                           THEN match_id END)::BIGINT AS team_b_wins
FROM fm
WHERE match_id IS NOT NULL AND opponent_1_id IS NOT NULL AND opponent_2_id IS NOT NULL
  AND opponent_1_id <> opponent_2_id
GROUP BY 1, 2
""",
        "top": f"""
WITH a AS ({M.MART_TOURNAMENT_ACTIVITY_SQL})
SELECT (row_number() OVER (ORDER BY total_matches DESC, team_count DESC, tournament_id ASC))::INTEGER AS rank,
       tournament_id, tournament_name, total_matches, team_count
FROM a WHERE tournament_id IS NOT NULL
ORDER BY total_matches DESC, team_count DESC, tournament_id ASC LIMIT 10
""",
        "league": f"""
WITH a AS ({M.MART_TOURNAMENT_ACTIVITY_SQL}),
     fp AS ({M.FACT_TOURNAMENT_TEAM_PARTICIPATION_SQL}),
     dl AS ({M.DIM_LEAGUES_SQL}),
     s AS (SELECT league_id, count(*)::BIGINT AS tournaments, sum(total_matches)::BIGINT AS total_matches,
                  sum(finished_matches)::BIGINT AS finished_matches, sum(upcoming_matches)::BIGINT AS upcoming_matches
           FROM a GROUP BY league_id),
     t AS (SELECT a.league_id, count(DISTINCT fp.team_id)::BIGINT AS distinct_teams
           FROM a JOIN fp ON a.tournament_id = fp.tournament_id
           WHERE fp.team_id IS NOT NULL GROUP BY a.league_id)
SELECT s.league_id, dl.league_name, s.tournaments, s.total_matches, s.finished_matches, s.upcoming_matches,
       coalesce(t.distinct_teams, 0)::BIGINT AS distinct_teams
FROM s LEFT JOIN t ON s.league_id IS NOT DISTINCT FROM t.league_id
       LEFT JOIN dl ON s.league_id = dl.league_id
""",
        "sizes": f"""
WITH a AS ({M.MART_TOURNAMENT_ACTIVITY_SQL})
SELECT team_count, count(*)::BIGINT AS tournaments, avg(total_matches)::DOUBLE AS avg_total_matches,
       max(total_matches)::BIGINT AS max_total_matches
FROM a GROUP BY team_count
""",
    }


_TEAM_SQL = _team_sql()
_TEAM_MATCHES_SQL = _TEAM_SQL["sides"]
TEAM_WIN_RATES_SQL = _TEAM_SQL["win_rates"]
TEAM_MATCH_HISTORY_SQL = _TEAM_SQL["history"]
TEAM_RESULTS_BY_MONTH_SQL = _TEAM_SQL["monthly"]
HEAD_TO_HEAD_SQL = _TEAM_SQL["h2h"]
MOST_ACTIVE_TOURNAMENTS_SQL = _TEAM_SQL["top"]
LEAGUE_ACTIVITY_SUMMARY_SQL = _TEAM_SQL["league"]
TOURNAMENT_SIZE_DISTRIBUTION_SQL = _TEAM_SQL["sizes"]

TOURNAMENT_STANDINGS_SQL = f"""
WITH fm AS ({_fact_sql()}),
tm AS (
  SELECT DISTINCT tournament_id, team_id, match_id, match_status, winner_id,
         coalesce(winner_id = team_id, false) AS is_winner
  FROM (SELECT tournament_id, match_id, match_status, winner_id, opponent_1_id AS team_id FROM fm
        WHERE opponent_1_id IS NOT NULL AND match_id IS NOT NULL
        UNION ALL
        SELECT tournament_id, match_id, match_status, winner_id, opponent_2_id FROM fm
        WHERE opponent_2_id IS NOT NULL AND match_id IS NOT NULL)
  WHERE tournament_id IS NOT NULL
)
SELECT tournament_id, team_id, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE match_status = 'finished')::BIGINT AS finished_matches,
       count(*) FILTER (WHERE match_status = 'finished' AND is_winner)::BIGINT AS wins,
       count(*) FILTER (WHERE match_status = 'finished' AND winner_id IS NOT NULL AND NOT is_winner)::BIGINT AS losses,
       count(*) FILTER (WHERE match_status = 'finished' AND winner_id IS NULL)::BIGINT AS no_result
FROM tm GROUP BY tournament_id, team_id
"""

TEAM_RECENT_FORM_SQL = _TEAM_MATCHES_SQL + """
SELECT team_id, recency, match_id, scheduled_at, opponent_id, result FROM (
  SELECT team_id, match_id, scheduled_at, opponent_id,
         CASE WHEN is_winner THEN 'W' WHEN winner_id IS NOT NULL THEN 'L' ELSE 'N' END AS result,
         (row_number() OVER (PARTITION BY team_id ORDER BY scheduled_at DESC, match_id DESC))::INTEGER AS recency
  FROM tm JOIN (SELECT match_id AS m, winner_id FROM fm) w ON w.m = tm.match_id
  WHERE match_status = 'finished' AND scheduled_at IS NOT NULL)
WHERE recency <= 5
"""

ROSTER_CHANGES_SQL = """
WITH present AS (
  SELECT DISTINCT tournament_id, ingested_at AS load_at, team_id FROM raw_tournament_rosters
  WHERE tournament_id IS NOT NULL AND team_id IS NOT NULL),
loads AS (
  SELECT tournament_id, load_at,
         lag(load_at) OVER (PARTITION BY tournament_id ORDER BY load_at) AS prev_at,
         lead(load_at) OVER (PARTITION BY tournament_id ORDER BY load_at) AS next_at
  FROM (SELECT DISTINCT tournament_id, load_at FROM present))
SELECT p.tournament_id, p.load_at, p.team_id, 'joined' AS change
FROM present p JOIN loads l USING (tournament_id, load_at)
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.tournament_id = p.tournament_id
                  AND q.load_at = l.prev_at AND q.team_id = p.team_id)
UNION ALL
SELECT p.tournament_id, l.next_at, p.team_id, 'left'
FROM present p JOIN loads l USING (tournament_id, load_at)
WHERE l.next_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present q WHERE q.tournament_id = p.tournament_id
                  AND q.load_at = l.next_at AND q.team_id = p.team_id)
"""
