"""Reading text columns inside Python tasks in groups of bounded size."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

from matchmart.session import ship_package


def grouped(texts: Iterable[str], max_chars: int = 400_000) -> Iterator[list[str]]:
    """Consecutive texts, together ``max_chars`` long at most; a longer text stands alone."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > max_chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def prepare(spark: SparkSession) -> None:
    """Ready a session for the text operators.

    Python workers get this package, and take texts in small batches, as a few long ones
    fill the memory.  The settings hold for the session.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; the folder defaults to the one in ``TOKENIZER_DIR``.

    Only the session's own process reads the file: the content (under 2 MB) travels
    to the executors with the functions that use it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
