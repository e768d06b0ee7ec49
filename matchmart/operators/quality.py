"""Data-quality checks as DataFrames of violations or counts.

Each check is an aggregate, so it runs where the data is and only the small
report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row count.

    NULLs are left to :func:`check_not_null`.  Partial aggregation collapses
    repeats of a hot value before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _unpivot(row: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias(key), F.col(f"_c{i}").alias(value)) for i, n in enumerate(names)])
    return row.select(F.inline(pairs))


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where each column is NULL, one output row per column (0 when none).

    One pass over the table computes every column's count together.
    """
    columns = list(df.columns if columns is None else columns)
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_c{i}") for i, c in enumerate(columns)]
    )
    return _unpivot(counts, columns, "column_name", "null_rows")


@dataclass(frozen=True)
class ModelChecks:
    """The declared checks of one model."""

    model: str
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = field(default_factory=tuple)


# The declared suite: 8 uniqueness and 15 not-null checks on ten models.
DECLARED_CHECKS: tuple[ModelChecks, ...] = (
    ModelChecks("stg_leagues", ("league_id",), ("league_id", "league_name")),
    ModelChecks("stg_tournaments", ("tournament_id",), ("tournament_id", "tournament_name")),
    ModelChecks("stg_teams", ("team_id",), ("team_id", "team_name")),
    ModelChecks("stg_matches", ("match_id",), ("match_id",)),
    ModelChecks("stg_tournament_rosters", (), ("tournament_id", "team_id")),
    ModelChecks("dim_leagues", ("league_id",), ("league_id",)),
    ModelChecks("dim_tournaments", ("tournament_id",), ("tournament_id",)),
    ModelChecks("dim_teams", ("team_id",), ("team_id",)),
    ModelChecks("fact_matches", ("match_id",), ("match_id",)),
    ModelChecks("fact_tournament_team_participation", (), ("tournament_id", "team_id")),
)


def _report_rows(model: str, results: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(
                F.lit(model).alias("model"),
                F.lit(col).alias("column_name"),
                F.lit(name).alias("check_name"),
                F.col(f"_c{i}").cast("bigint").alias("failures"),
            )
            for i, (col, name) in enumerate(checks)
        ]
    )
    return results.select(F.inline(pairs)).withColumn("passed", F.col("failures") == 0)


def evaluate_model_checks(df: DataFrame, spec: ModelChecks) -> DataFrame:
    """Report rows (model, column_name, check_name, failures, passed) for one model.

    With a uniqueness check the model is grouped once by that column and the
    not-null counts ride along in the same aggregate, so one shuffle serves all
    of the model's checks.
    """
    checks: list[tuple[str, str]] = []
    if len(spec.unique) > 1:
        parts = [
            evaluate_model_checks(df, ModelChecks(spec.model, (u,), ()))
            for u in spec.unique[1:]
        ]
        first = evaluate_model_checks(df, ModelChecks(spec.model, spec.unique[:1], spec.not_null))
        for p in parts:
            first = first.unionByName(p)
        return first
    if spec.unique:
        u = spec.unique[0]
        others = [c for c in spec.not_null if c != u]
        grouped = df.groupBy(u).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in others],
        )
        aggs: list[Column] = [F.count_if(F.col(u).isNotNull() & (F.col("_rows") > 1))]
        checks.append((u, "unique"))
        for c in spec.not_null:
            if c == u:
                aggs.append(F.coalesce(F.sum(F.when(F.col(u).isNull(), F.col("_rows"))), F.lit(0)))
            else:
                aggs.append(F.coalesce(F.sum(f"_n_{c}"), F.lit(0)))
            checks.append((c, "not_null"))
        results = grouped.agg(*[a.alias(f"_c{i}") for i, a in enumerate(aggs)])
    else:
        results = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(spec.not_null)]
        )
        checks = [(c, "not_null") for c in spec.not_null]
    return _report_rows(spec.model, results, checks)


def check_suite(
    models: Mapping[str, DataFrame], checks: Iterable[ModelChecks] = DECLARED_CHECKS
) -> DataFrame:
    """Evaluate every declared check on the given models, as one report."""
    return reduce(DataFrame.unionByName, [evaluate_model_checks(models[c.model], c) for c in checks])


class ChecksFailed(RuntimeError):
    """Raised after publishing when a run is asked to fail on failing checks."""


def raise_on_failures(report_rows: Sequence) -> None:
    """Raise :class:`ChecksFailed` listing the failing checks of a collected report."""
    failing = [r for r in report_rows if not r["passed"]]
    if failing:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']} ({r['failures']})" for r in failing)
        raise ChecksFailed(f"{len(failing)} data checks failed: {names}")


def table_row_counts(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """(layer, table_name, row_count) for each table, unioned into one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_empty(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """(layer, table_name, has_rows): whether each table holds at least one row.

    Each table is cut to one row before counting, so a scan can stop early.
    """
    parts = [
        df.limit(1)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            (F.col("_n") > 0).alias("has_rows"),
        )
        for layer, name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _raw_matches_columns() -> list[str]:
    from matchmart.schemas import RAW_MATCHES

    return [f.name for f in RAW_MATCHES.fields]


# DuckDB oracle SQL for the checks on the raw matches table.
DUPLICATE_MATCH_IDS_SQL = """
SELECT match_id, count(*)::BIGINT AS occurrences
FROM raw_matches WHERE match_id IS NOT NULL
GROUP BY match_id HAVING count(*) > 1
"""

RAW_MATCHES_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM raw_matches"
    for c in _raw_matches_columns()
)
