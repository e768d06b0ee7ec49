"""Lines that stand in several documents, kept in the first of them only.

The hashes of all lines are dealt to tasks by range and sorted by document and position,
so that a task streams over them and meets the first document of every line first.  No
text travels: a document gets back the runs of its lines that go, which is a compressed
bitmap, and drops them where it lies.

A line that makes up a large share of all lines would fill one range.  There are few
such lines, so every task can know their first documents, and they aren't dealt.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.components import saved
from matchmart.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Shorter lines, such as brackets and numbers, repeat by chance and stay.
LEAST_CHARS = 10
#: A line is frequent if it is more than this part of all lines: fewer than 10,000 can be.
FREQUENT = 1 / 10_000


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """Lines count as equal whatever white space surrounds them and whatever the case of A to Z."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), CAPITALS, CAPITALS.lower())


def version(text: Column) -> Column:
    """Tells texts of the same id apart."""
    return F.hash(F.coalesce(text, F.lit("")))


def line_hashes(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``line``, a hash, for every line that is long enough, with ``id``, ``version`` and ``position``."""
    lines = docs.select(
        F.col(id_column).alias("id"),
        version(F.col(text_column)).alias("version"),
        F.posexplode(lines_of(F.col(text_column))).alias("position", "line"),
    )
    keyed = lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= LEAST_CHARS)
    return keyed.withColumn("line", F.xxhash64("line"))


def later_lines(lines: DataFrame) -> DataFrame:
    """Lines that an earlier document has too; NULL ids come last and are one document."""
    total = lines.count()
    # NULL isn't the least id, unless there is no other.
    sizes = lines.groupBy("line").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    frequent = F.broadcast(sizes.where(F.col("n") > total * FREQUENT).select("line", "first"))
    later = ~F.col("id").eqNullSafe(F.col("first"))
    places = ["id", "version", "position"]
    of_frequent = lines.join(frequent, "line").where(later).select(*places)

    in_order = Window.partitionBy("line").orderBy(F.asc_nulls_last("id"), "version", "position")
    dealt = lines.join(frequent, "line", "left_anti").repartitionByRange("line")
    streamed = dealt.withColumn("first", F.first("id").over(in_order))
    return of_frequent.union(streamed.where(later).select(*places))


def runs(positions: Column) -> Column:
    """Sorted positions as runs of neighbours, each with ``start`` and the position after its end, ``stop``."""
    starts = F.filter(positions, lambda x, i: (i == 0) | (F.get(positions, i - 1) < x - 1))
    ends = F.filter(positions, lambda x, i: (i == F.size(positions) - 1) | (F.get(positions, i + 1) > x + 1))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("stop")))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document that loses lines: ``id``, ``version``, ``n_dropped`` and the ``dropped`` runs.

    Lines are parts between line feeds.  Of a line that several ids have, all occurrences
    go but those in the least id; a line repeated within one document only stays.  NULL
    and empty texts are one empty line, which stays.  Rows without an id count as one
    document, after all others.  Rows of the same id and text get one row here.
    """
    folder = new_run_dir(docs.sparkSession, "line-dedup")
    lines = saved(line_hashes(docs, id_column, text_column), folder)
    positions = F.sort_array(F.collect_set("position"))
    found = later_lines(lines).groupBy("id", "version").agg(positions.alias("positions"))
    return found.select(
        "id", "version", F.size("positions").cast("long").alias("n_dropped"), runs(F.col("positions")).alias("dropped")
    )


def kept_lines(lines: Column, dropped: Column) -> Column:
    """The lines outside the runs; all of them if ``dropped`` is NULL."""

    def between(k: Column) -> Column:
        """Lines from the end of one run to the start of the next."""
        start = F.coalesce(F.get(dropped, k - 1)["stop"], F.lit(0))
        stop = F.coalesce(F.get(dropped, k)["start"], F.size(lines))
        return F.slice(lines, start + 1, stop - start)

    parts = F.transform(F.sequence(F.lit(0), F.size(dropped)), between)
    return F.when(dropped.isNull(), lines).otherwise(F.flatten(parts))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's ``id``, its ``n_lines`` before, ``n_dropped``, and the ``text`` of the lines it keeps."""
    dropped = repeated_lines(docs, id_column, text_column)
    texts = docs.select(
        F.col(id_column).alias("id"), version(F.col(text_column)).alias("version"), F.col(text_column).alias("text")
    )
    same = texts["id"].eqNullSafe(dropped["id"]) & (texts["version"] == dropped["version"])
    lines = lines_of(F.col("text"))
    return texts.join(dropped, same, "left").select(
        texts["id"],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept_lines(lines, F.col("dropped")), "\n").alias("text"),
    )
