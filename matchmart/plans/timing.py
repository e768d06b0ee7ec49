"""Reports on when matches are played: clashes in a team's schedule, lengths and delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.plans.models import FACT_MATCHES_SQL
from matchmart.schemas import FINISHED

PLAYED = "match_id is not null and begin_at is not null and end_at > begin_at"


def _begun_and_ended(events: DataFrame) -> DataFrame:
    """For each question among a team's events, how many matches had begun or ended by then.

    Running totals over a month of a team, plus the totals of its earlier months, so
    a team with a large share of all matches is spread over many tasks.
    """
    keys = ["team_id", "month"]
    months = events.groupBy(*keys).agg(F.sum("step").alias("total"))
    earlier_months = Window.partitionBy("team_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = months.select(*keys, F.coalesce(F.sum("total").over(earlier_months), F.lit(0)).alias("earlier"))
    so_far = Window.partitionBy(*keys).orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumn("running", F.sum("step").over(so_far))
        .join(earlier, keys)
        .where("asks")
        .select("team_id", "match_id", (F.col("running") + F.col("earlier")).alias("n"))
    )


def schedule_conflicts(fact_matches: DataFrame) -> DataFrame:
    """Matches that overlap others of the same team, with their number.

    A match overlaps those that begin before it ends, but for those that end by the
    time it begins.  Both are counts along the schedule, so no pairs are formed.
    """
    sides = F.array_distinct(F.array_compact(F.array("opponent_1_id", "opponent_2_id")))
    played = fact_matches.where(PLAYED).select("match_id", "begin_at", "end_at", F.explode(sides).alias("team_id"))

    def events(counted: str, asked: str, count_first: bool) -> DataFrame:
        """A step at every ``counted`` time and a question at every ``asked`` time of a match."""
        turns = (0, 1) if count_first else (1, 0)
        both = F.array(
            F.struct(F.col(counted).alias("at"), F.lit(turns[0]).alias("turn"), F.lit(1).alias("step"), F.lit(False).alias("asks")),
            F.struct(F.col(asked).alias("at"), F.lit(turns[1]).alias("turn"), F.lit(0).alias("step"), F.lit(True).alias("asks")),
        )
        return played.select("team_id", "match_id", F.inline(both)).withColumn("month", F.trunc("at", "month"))

    begun = _begun_and_ended(events("begin_at", "end_at", count_first=False))
    ended = _begun_and_ended(events("end_at", "begin_at", count_first=True)).withColumn("n", -F.col("n"))
    others = begun.union(ended).groupBy("team_id", "match_id").agg((F.sum("n") - 1).alias("overlapping_matches"))
    return played.join(others.where("overlapping_matches > 0"), ["team_id", "match_id"]).select(
        "team_id", "match_id", "begin_at", "end_at", "overlapping_matches"
    )


def _minutes(since: str, until: str) -> Column:
    """Minutes between two zone-less times, whatever the session's time zone."""
    length = F.col(until) - F.col(since)
    hours = F.extract(F.lit("DAY"), length) * 24 + F.extract(F.lit("HOUR"), length)
    seconds = (hours * 60 + F.extract(F.lit("MINUTE"), length)) * 60 + F.extract(F.lit("SECOND"), length)
    return (seconds * 1_000_000).cast("long") / 60_000_000


def _percentiles(values: DataFrame, shares: dict[str, int]) -> DataFrame:
    """For each ``game``, the least ``value`` that so many percent of the values don't exceed.

    Equal values are counted first.  Totals by hour show in which hour of lengths a
    percentile lies, and running totals within that hour find it, so a game with a large
    share of all matches needs no task of its own.
    """
    counts = values.where("value is not null").groupBy("game", F.floor(F.col("value") / 60).alias("hour"), "value").count()
    by_hour = Window.partitionBy("game").orderBy("hour")
    hours = counts.groupBy("game", "hour").agg(F.sum("count").alias("n")).select(
        "game",
        "hour",
        (F.sum("n").over(by_hour) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("game")).alias("total"),
    )
    within = Window.partitionBy("game", "hour").orderBy("value")
    ranked = counts.join(hours, ["game", "hour"]).withColumn("last", F.col("before") + F.sum("count").over(within))
    found = [
        F.min(F.when(F.col("last") * 100 >= F.col("total") * share, F.col("value"))).alias(name)
        for name, share in shares.items()
    ]
    return ranked.groupBy("game").agg(*found)


def match_timing(fact_matches: DataFrame) -> DataFrame:
    """Usual and long durations and delays of finished matches per videogame and number of games.

    Percentiles are values that occur.
    """
    timed = fact_matches.where(PLAYED).where(F.col("match_status") == FINISHED).select(
        F.struct("videogame_name", "number_of_games").alias("game"),
        _minutes("begin_at", "end_at").alias("minutes"),
        _minutes("scheduled_at", "begin_at").alias("delay_minutes"),
    )
    result = timed.groupBy("game").agg(F.count("*").alias("matches"))
    names = []
    for value in ("minutes", "delay_minutes"):
        shares = {f"median_{value}": 50, f"p90_{value}": 90}
        result = result.join(_percentiles(timed.select("game", F.col(value).alias("value")), shares), "game", "left")
        names += shares
    return result.select("game.*", "matches", *names)


# Reference SQL for DuckDB.
_SIDES = f"""
SELECT DISTINCT match_id, begin_at, end_at, unnest([opponent_1_id, opponent_2_id]) AS team_id
FROM ({FACT_MATCHES_SQL}) WHERE {PLAYED}
"""

SCHEDULE_CONFLICTS_SQL = f"""
WITH sides AS (SELECT * FROM ({_SIDES}) WHERE team_id IS NOT NULL)
SELECT a.team_id, a.match_id, a.begin_at, a.end_at, count(*) AS overlapping_matches
FROM sides a JOIN sides b
    ON a.team_id = b.team_id AND a.match_id <> b.match_id AND a.begin_at < b.end_at AND b.begin_at < a.end_at
GROUP BY ALL
"""

MATCH_TIMING_SQL = f"""
SELECT videogame_name, number_of_games, count(*) AS matches,
       quantile_disc(epoch_us(end_at) - epoch_us(begin_at), 0.5) / 60000000 AS median_minutes,
       quantile_disc(epoch_us(end_at) - epoch_us(begin_at), 0.9) / 60000000 AS p90_minutes,
       quantile_disc(epoch_us(begin_at) - epoch_us(scheduled_at), 0.5) / 60000000 AS median_delay_minutes,
       quantile_disc(epoch_us(begin_at) - epoch_us(scheduled_at), 0.9) / 60000000 AS p90_delay_minutes
FROM ({FACT_MATCHES_SQL}) WHERE match_status = 'finished' AND {PLAYED}
GROUP BY ALL
"""
