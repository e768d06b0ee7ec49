"""Match sides: unpivot the two opponent slots of a match into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import winner_flag

# Match columns copied onto each side, in output order.
SIDE_MATCH_COLUMNS = [
    "match_id",
    "match_status",
    "scheduled_at",
    "begin_at",
    "end_at",
    "tournament_id",
    "tournament_name",
    "league_id",
    "league_name",
    "videogame_name",
]


def opponent_slots(matches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Both candidate sides of every match row, with their 1-based slot.

    One ``inline`` of a two-element array: a single scan of the matches, where a
    ``UNION ALL`` of two selects would read them twice.
    """
    keep = SIDE_MATCH_COLUMNS if keep is None else keep
    slots = F.array(
        F.struct(
            F.lit(1).alias("slot"),
            F.col("opponent_1_id").alias("team_id"),
            F.col("opponent_1_name").alias("team_name"),
        ),
        F.struct(
            F.lit(2).alias("slot"),
            F.col("opponent_2_id").alias("team_id"),
            F.col("opponent_2_name").alias("team_name"),
        ),
    )
    return matches.select(*keep, F.inline(slots))


def filter_present_opponents(sides: DataFrame) -> DataFrame:
    """Drop sides whose team id is NULL, even when a name such as 'TBD' is set."""
    return sides.where(F.col("team_id").isNotNull())


def int_match_opponents(fact_matches: DataFrame) -> DataFrame:
    """One row per present side of each match, with whether that side won.

    A team in both slots gives two equal rows.  ``is_winner`` is false for
    unplayed and winnerless matches too, so false does not mean lost.
    """
    keep = SIDE_MATCH_COLUMNS + ["winner_id"]
    sides = filter_present_opponents(opponent_slots(fact_matches, keep))
    return sides.select(
        *SIDE_MATCH_COLUMNS,
        "team_id",
        "team_name",
        winner_flag("winner_id", "team_id").alias("is_winner"),
    )


def int_match_opponents_sql(source: str) -> str:
    """The same rows as Spark SQL over a relation, for a view in the catalog."""
    slots = ", ".join(f"named_struct('team_id', opponent_{k}_id, 'team_name', opponent_{k}_name)" for k in (1, 2))
    return (
        f"SELECT {', '.join(SIDE_MATCH_COLUMNS)}, team_id, team_name, coalesce(winner_id = team_id, false) AS is_winner "
        f"FROM {source} LATERAL VIEW inline(array({slots})) AS team_id, team_name WHERE team_id IS NOT NULL"
    )


def winner_flags(fact_matches: DataFrame) -> DataFrame:
    """Per match, whether slot 1 and slot 2 hold the winner (never NULL)."""
    return fact_matches.select(
        "match_id",
        winner_flag("winner_id", "opponent_1_id").alias("opponent_1_is_winner"),
        winner_flag("winner_id", "opponent_2_id").alias("opponent_2_is_winner"),
    )


def team_matches(fact_matches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct (team, match) rows of the present sides, with the opponent in the other slot.

    A team filling both slots gives one row whose opponent is itself.  Because
    each match row yields its own distinct teams, this needs no shuffle; with
    one row per match id the result is distinct per (team_id, match_id).
    """
    keep = ["match_id", "match_status", "scheduled_at", "winner_id"] if keep is None else keep
    a, b = F.col("opponent_1_id"), F.col("opponent_2_id")
    first = F.when(a.isNotNull(), F.struct(a.alias("team_id"), b.alias("opponent_id")))
    second = F.when(
        b.isNotNull() & ~a.eqNullSafe(b), F.struct(b.alias("team_id"), a.alias("opponent_id"))
    )
    pairs = F.filter(F.array(first, second), lambda s: s.isNotNull())
    out = fact_matches.where(F.col("match_id").isNotNull()).select(*keep, F.inline(pairs))
    return out.withColumn("is_winner", winner_flag("winner_id", "team_id"))
