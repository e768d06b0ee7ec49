"""Keep the newest whole row per key of an append-only history.

"Newest" is decided by the load order (``ingested_at``, then ``_ingest_seq``),
never by ``modified_at``: a stale record loaded later wins.  Rows still tied
go to the one greatest in the remaining columns, compared in table order with
NULL lowest, so the result is a function of the multiset of rows alone and does
not depend on partitioning or arrival order.  NULL keys form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.schemas import LOAD_ORDER

_RANK = "_latest_rank"
_LATEST = "_latest_row"


def _tiebreak(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> list[str]:
    return list(order) + [c for c in df.columns if c not in keys and c not in order]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """One row per key: the row greatest in ``order`` and then in the other columns.

    Planned as ``row_number() = 1`` over a window, which Spark turns into a
    WindowGroupLimit on both sides of the shuffle: each map task forwards at
    most one row per key, so a key repeated across millions of loads costs one
    row per task in the exchange, not all of its history.
    """
    keys = list(keys)
    spec = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc_nulls_last() for c in _tiebreak(df, keys, order)]
    )
    return df.withColumn(_RANK, F.row_number().over(spec)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOAD_ORDER):
    """The aggregate picking the latest row of a group, as one struct column.

    ``max`` over a struct compares fields in order with NULL lowest, which is
    exactly the latest-row order; it can be combined with other aggregates in
    one ``groupBy`` and is partially aggregated before the shuffle.
    """
    fields = _tiebreak(df, keys, order)
    return F.max(F.struct(*[F.col(c) for c in fields])).alias(_LATEST)


def latest_per_key_by_aggregate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Same rows as :func:`latest_per_key`, computed as a grouped ``max`` of a struct."""
    keys = list(keys)
    agg = df.groupBy(*keys).agg(latest_struct(df, keys, order))
    return agg.select(*keys, f"{_LATEST}.*").select(*df.columns)
