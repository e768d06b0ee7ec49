"""Groups of texts that are copies of each other, exact or with small edits.

Two texts are linked if an alignment matches 80 % of their runs of five words: matched
runs over all runs of both, each match counted once.  Equal texts are one node.

Order MinHash finds most copies at little cost: a seed picks the few runs of a text with
the least hashes, counting repeated runs apart, and keeps them in text order.  Texts that
share such a sketch meet in a bucket, where each is aligned with one leader.

A search without gaps then links the rest.  It counts the runs of all texts and puts
those of every text in one order for all, the common ones last.  Two texts that are similar enough must share a run
early in that order, as too few are left otherwise; so all pairs that do, and aren't
linked yet, are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.components import components, saved
from matchmart.llm.shingles import by_occurrence, shingles, word_hashes
from matchmart.session import new_run_dir

SIMILARITY = 0.8
#: Share of the runs of two texts, all counted, that must match.
MATCHED = SIMILARITY / (1 + SIMILARITY)
#: Keeps bounds on numbers of runs from being a run too low.
ROUNDING = 1e-6
SKETCHES = 8
PICKED = 3
#: Runs are counted in this many cells, a byte each for every task to hold; parts of them are added up apart.
CELL_BITS = 22
PARTS = 64
SHIFT = np.uint64(64 - CELL_BITS)
#: Frequencies are told apart in so many steps from one to twice as much.
STEPS = 8
#: A text is aligned with so many of those before it in a bucket, and after it, at most.
NEIGHBOURS = 32
SEEDS = np.random.default_rng(20).integers(1, 1 << 63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)


def order_sketches(words: np.ndarray) -> np.ndarray:
    """A value for each seed; no values for a text without words."""
    runs = by_occurrence(shingles(words))
    if not len(runs):
        return np.zeros(0, np.int64)
    found = np.empty(SKETCHES, np.uint64)
    for k, seed in enumerate(SEEDS):
        picked = np.arange(len(runs))
        if len(runs) > PICKED:
            picked = np.sort(np.argpartition(runs * seed, PICKED - 1)[:PICKED])
        value = seed
        for run in runs[picked].tolist():
            value = np.uint64((int(value) * 0x100000001B3 + run) & 0xFFFFFFFFFFFFFFFF)
        found[k] = value
    return found.view(np.int64)


@lru_cache(maxsize=256)
def runs_of(words: bytes) -> np.ndarray:
    """Runs of a text given as 16 bits a word; a leader's are used again and again."""
    return by_occurrence(shingles(np.frombuffer(words, "<u2").astype(np.uint64)))


def aligned_similarity(left: bytes, right: bytes) -> float:
    """Similarity of two texts, given as 16 bits a word; 0 if it is below the limit.

    Matches further off the diagonal than the limit allows are left out.  As no run
    occurs twice, the longest alignment is the longest rising sequence of positions.
    """
    a, b = runs_of(left), runs_of(right)
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - SIMILARITY) / (1 + SIMILARITY) * total
    near = np.abs(at_a - at_b) <= band
    positions = at_b[near][np.argsort(at_a[near])]
    matched = len(positions)
    if matched / (total - matched) < SIMILARITY:
        return 0.0
    if (np.diff(positions) < 0).any():
        rising: list[int] = []
        for position in positions.tolist():
            at = bisect_left(rising, position)
            rising[at : at + 1] = [position]
        matched = len(rising)
    similarity = matched / (total - matched)
    return similarity if similarity >= SIMILARITY else 0.0


def sketched(docs: DataFrame) -> DataFrame:
    """One row per distinct text with its words and sketches, and the least id that has it."""

    @F.pandas_udf("words binary, sketches array<long>")
    def parsed(texts: pd.Series) -> pd.DataFrame:
        words = [word_hashes(text) for text in texts]
        return pd.DataFrame(
            {
                "words": [(x >> np.uint64(48)).astype("<u2").tobytes() for x in words],
                "sketches": [order_sketches(x) for x in words],
            }
        )

    rows = docs.select("id", "node", parsed("text").alias("parsed"))
    return rows.groupBy("node").agg(F.min("id").alias("id"), F.first("parsed").alias("parsed")).select(
        "node", "id", "parsed.*"
    )


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a`` and ``b`` whose texts are similar enough."""

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(map(aligned_similarity, left, right), dtype=float)

    left = texts.select(F.col("node").alias("a"), F.col("words").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("words").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(similarity("left", "right") >= SIMILARITY).select("a", "b")


def sketch_buckets(texts: DataFrame) -> DataFrame:
    """``bucket``, ``node``, ``size`` and ``component`` of each text, once for each of its sketches."""
    rows = texts.select(
        F.posexplode("sketches").alias("seed", "sketch"),
        "node",
        F.octet_length("words").alias("size"),
        F.col("node").alias("component"),
    )
    return rows.select(F.xxhash64("seed", "sketch").alias("bucket"), "node", "size", "component")


def leader_pairs(placed: DataFrame, folder: str) -> DataFrame:
    """Each text of the buckets with one leader of another component.

    A bucket's leader is the text that meets most others in all its buckets, as originals
    meet their copies.  Of its leaders, a text gets the one that it shares most buckets with.
    """
    placed = placed.withColumn("texts", F.count("*").over(Window.partitionBy("bucket"))).where("texts > 1")
    placed = saved(placed, folder)
    weights = placed.groupBy("node").agg(F.sum("texts").alias("weight"))
    leader = F.max(F.struct("weight", "node", "size", "component")).alias("leader")
    leaders = placed.join(weights, "node").groupBy("bucket").agg(leader)
    alike = F.least("size", "leader.size") >= SIMILARITY * F.greatest("size", "leader.size")
    met = placed.join(leaders, "bucket").where(alike & (F.col("component") != F.col("leader.component")))
    shared = met.groupBy(F.col("node").alias("a"), F.col("leader.node").alias("b")).count()
    return shared.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")


def run_frequencies(texts: DataFrame) -> np.ndarray:
    """About how often the runs of each cell occur in all texts, on a scale of one byte.

    A run's first bits name its cell.  Every task counts its own runs; the counts of all
    tasks are then added up, a part of the cells in each task.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for words in batch["words"]:
                np.add.at(counts, runs_of(words) >> SHIFT, 1)
        for part, cells in enumerate(counts.reshape(PARTS, -1)):
            yield pd.DataFrame({"part": [part], "counts": [pa.compress(cells, "zstd", asbytes=True)]})

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = (1 << CELL_BITS) // PARTS
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                cells = np.frombuffer(pa.decompress(counts, 4 * size, "zstd"), np.uint32)
                totals[part] = totals.get(part, 0) + cells.astype(np.uint64)
        for part, cells in totals.items():
            scale = np.minimum(np.rint(STEPS * np.log2(1.0 + cells)), 255).astype(np.uint8)
            yield pd.DataFrame({"part": [part], "counts": [scale.tobytes()]})

    layout = "part int, counts binary"
    parts = texts.select("words").mapInPandas(counted, layout).repartition("part").mapInPandas(summed, layout)
    found = dict(map(tuple, parts.collect()))
    empty = bytes((1 << CELL_BITS) // PARTS)
    return np.frombuffer(b"".join(found.get(part, empty) for part in range(PARTS)), np.uint8)


def early_runs(texts: DataFrame) -> DataFrame:
    """The runs by which each text can meet similar ones, as ``bucket``, with all columns but its words.

    ``size`` counts all runs of the text.  If a run is the first that it shares with another
    text, only one of up to ``reach`` runs can be similar enough.
    """
    frequencies = run_frequencies(texts)

    def early(words: bytes) -> tuple[int, np.ndarray]:
        runs = runs_of(words)
        most = int((1 - SIMILARITY) * len(runs) + ROUNDING) + 1
        return len(runs), runs[np.lexsort((runs, frequencies[runs >> SHIFT]))[:most]].view(np.int64)

    @F.pandas_udf("size int, runs array<long>")
    def parsed(words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([early(x) for x in words], columns=["size", "runs"])

    rows = texts.select("node", "component", "members", parsed("words").alias("early")).select(
        "node",
        "component",
        "members",
        "early.size",
        F.posexplode("early.runs").alias("at", "bucket"),
        "early.runs",
    )
    reach = F.floor((F.col("size") - F.col("at")) / MATCHED - F.col("size") + ROUNDING)
    following = F.get("runs", F.col("at") + 1)
    return rows.withColumns({"reach": reach.cast("int"), "next": following}).drop("at", "runs")


def with_components(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The rows with the ``component`` of their node and about how many ``members`` it has."""
    known = found.join(found.groupBy("component").agg(F.count("*").alias("members")), "component")
    return rows.join(known, "node", "left").withColumns(
        {"component": F.coalesce("component", "node"), "members": F.coalesce("members", F.lit(0))}
    )


def still_apart(placed: DataFrame) -> DataFrame:
    """Rows of the buckets with several components; those outside a bucket's largest one are ``minor``."""
    bucket = Window.partitionBy("bucket")
    largest = F.max(F.struct("members", "component")).over(bucket)["component"]
    rows = placed.withColumn("minor", F.col("component") != largest)
    return rows.withColumn("mixed", F.max("minor").over(bucket)).where("mixed").drop("members", "mixed")


def neighbour_pairs(placed: DataFrame) -> DataFrame:
    """Texts of different components that stand close together in a bucket, ordered by their next early run.

    Texts that share that run too are more similar than others of the bucket.  A text thus
    meets a few of the likeliest members of a large component, however large it is.
    """
    before = Window.partitionBy("bucket").orderBy("next", "node").rowsBetween(-NEIGHBOURS, -1)
    near = F.collect_list(F.struct("node", "component", "size", "reach")).over(before)
    apart = F.filter(
        "near",
        lambda other: (other["component"] != F.col("component"))
        & (other["size"] <= F.col("reach"))
        & (F.col("size") <= other["reach"]),
    )
    met = placed.withColumn("near", near).select("node", F.explode(apart).alias("other"))
    return met.select(F.greatest("node", "other.node").alias("a"), F.least("node", "other.node").alias("b")).distinct()


def pairs_apart(placed: DataFrame) -> DataFrame:
    """All pairs of texts in different components that can be similar enough."""
    a, b = placed.where("minor").alias("a"), placed.alias("b")
    once = "(not b.minor or a.node > b.node) and a.component <> b.component"
    met = a.join(b, F.expr(f"a.bucket = b.bucket and {once} and a.size <= b.reach and b.size <= a.reach"))
    return met.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct()


def similar_texts(texts: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` of the distinct texts that have near copies.

    Leaders link most copies, first by sketches and then by early runs, where neighbours
    link those that are too far from a leader, so that few pairs are left for the search of all.
    """
    found = components(saved(linked(leader_pairs(sketch_buckets(texts), folder), texts), folder), folder)

    def extended(pairs: DataFrame) -> DataFrame:
        """The components found so far, joined where one of the pairs links them."""
        joined = found.toDF("a", "b").union(linked(pairs, texts))
        return components(saved(joined, folder), folder)

    placed = saved(still_apart(early_runs(with_components(texts.select("node", "words"), found))), folder)
    found = extended(leader_pairs(placed, folder).union(neighbour_pairs(placed)).distinct())
    placed = saved(still_apart(with_components(placed.drop("component", "minor"), found)), folder)
    return extended(pairs_apart(placed))


def classes(rows: DataFrame) -> DataFrame:
    """For each distinct text of ``id``, ``text`` and ``node``: its class and the least ids of both."""
    folder = new_run_dir(rows.sparkSession, "near-duplicates")
    texts = saved(sketched(rows), folder)
    placed = (
        texts.select("node", "id")
        .join(similar_texts(texts, folder), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    # NULL ids come last.
    least = F.min(F.struct(F.col("id").isNull(), F.col("id").alias("id"), "node")).alias("least")
    return placed.join(placed.groupBy("component").agg(least), "component").select(
        "node", F.col("least.id").alias("class_id"), F.col("least.node").alias("class_node")
    )


def as_nodes(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("node"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's ``id`` with ``class_id``, the least id among its near copies.

    NULL counts as an empty text.  Texts of fewer than five words are near copies of those
    with the same words only, and texts without a word of equal ones.  Repeated ids and
    rows keep their own rows; a class whose rows all lack an id has a NULL class.  Texts
    count as equal if their 64-bit hashes are.
    """
    rows = as_nodes(docs, id_column, text_column)
    return rows.select("id", "node").join(classes(rows), "node").select("id", "class_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each class, the one with the least id, with all its columns.

    Of rows that share that id and text, any one stays.
    """
    found = classes(as_nodes(docs, id_column, text_column))
    chosen = found.where("node = class_node").select(
        F.col("node").alias("_chosen_node"), F.col("class_id").alias("_chosen_id")
    )
    same = (F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))) == F.col("_chosen_node")) & F.col(
        id_column
    ).eqNullSafe(F.col("_chosen_id"))
    return docs.join(chosen, same).dropDuplicates(["_chosen_node", "_chosen_id"]).select(*docs.columns)
