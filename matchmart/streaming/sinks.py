"""Exactly-once micro-batch output for ``foreachBatch``.

Each micro-batch writes into its own ``batch_id=<n>`` folder.  The content of
a batch id is fixed by the stream's offset log, so a batch replayed after a
failure is skipped when its folder was already committed, and otherwise
rewrites only that folder.  Readers see the union of committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchmart.session import path_exists


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one micro-batch's rows under ``root``; return False when already committed."""
    path = f"{root.rstrip('/')}/batch_id={batch_id}"
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(path)
    return True
