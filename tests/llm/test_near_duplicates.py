"""Near duplicates and components against brute force, on made-up documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from matchmart.llm.components import are_stars, components
from matchmart.llm.near_duplicates import (
    NEIGHBOURS,
    aligned_similarity,
    near_duplicate_classes,
    neighbour_pairs,
    without_near_duplicates,
)
from matchmart.llm.shingles import by_occurrence, shingles, word_hashes
from tests.llm.documents import ODD_TEXTS, frame, prose


def edited(text, seed, changes):
    words = text.split()
    pick = random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(99)}"
    return " ".join(words)


def jaccard(a, b):
    runs = [{tuple(x[k : k + 5]) for k in range(max(1, len(x) - 4))} for x in (a.split(), b.split())]
    return len(runs[0] & runs[1]) / len(runs[0] | runs[1])


def union(pairs, n):
    """The least member linked with each of ``n`` items."""
    least = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


def classes(docs):
    return {r.id: r.class_id for r in near_duplicate_classes(docs).collect()}


def test_words_are_equal_whatever_surrounds_them():
    a, b = word_hashes("One, two -- (ÉTÉ) one"), word_hashes("one two été one")
    assert (a == b).all() and a[0] == a[3] and len(set(a.tolist())) == 3
    assert len(shingles(a)) == 1 and not len(word_hashes("?! --"))
    assert len(set(by_occurrence(np.array([5, 5, 7, 5], np.uint64)).tolist())) == 4


def test_similarity_counts_runs_in_the_same_order():
    def words(text):
        return (word_hashes(text) >> np.uint64(48)).astype("<u2").tobytes()

    text = prose(1, 300)
    near = edited(text, 2, 3)
    assert np.isclose(aligned_similarity(words(text), words(near)), jaccard(text, near))
    halves = text.split()
    assert aligned_similarity(words(text), words(text)) == 1
    assert aligned_similarity(words(text), words(" ".join(halves[150:] + halves[:150]))) == 0
    assert aligned_similarity(b"", b"") == 0


def test_classes_equal_brute_force(spark):
    passage = prose(900, 55)
    texts = [prose(k, 150) for k in range(20)]
    texts += [edited(texts[k % 5], k, 1 + k % 8) for k in range(60)]
    texts += texts[:6]
    texts += [f"{prose(300 + k, 60)} {passage} {prose(400 + k, 60)}" for k in range(15)]  # only a passage in common
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if jaccard(texts[a], texts[b]) >= 0.8]
    expected = union(pairs, len(texts))
    assert len(set(expected)) > 20
    docs = frame(spark, texts).withColumn("node", F.lit("clash")).withColumn("id", F.lit("clash"))
    found = near_duplicate_classes(docs).collect()
    assert [r.class_id for r in sorted(found)] == expected


def test_copies_of_copies_are_found_in_a_large_group(spark):
    original = prose(7, 150).split()

    def rewritten(words, at, name):
        return [*words[:at], *(f"{name}x{k}" for k in range(11)), *words[at + 11 :]]

    copies = [rewritten(original, k % 60, f"copy{k}") for k in range(200)]
    further = [rewritten(words, 75 + k % 60, f"further{k}") for k, words in enumerate(copies)]
    texts = [" ".join(words) for words in [original, *copies, *further]]
    assert jaccard(texts[0], texts[1]) >= 0.8 and jaccard(texts[1], texts[201]) >= 0.8
    assert max(jaccard(texts[201], text) for k, text in enumerate(texts) if k not in (1, 201)) < 0.8
    assert set(classes(frame(spark, texts)).values()) == {0}


def test_odd_rows_have_classes_too(spark):
    texts = [*ODD_TEXTS, "Word " * 5000, None, "A!"]
    found = classes(frame(spark, texts))
    assert set(found) == set(range(len(texts)))
    assert found[1] == 0 and found[11] == 0, "NULL and '' are the same text"
    assert found[10] == 8 and found[12] == 4, "case and marks don't count"
    assert len(set(found.values())) == len(texts) - 4
    assert near_duplicate_classes(frame(spark, [])).count() == 0


def test_one_row_of_each_class_stays(spark):
    text = prose(5, 100)
    rows = [(3, text), (2, text), (2, text), (None, text), (7, edited(text, 1, 1)), (None, "other"), (None, "other"), (4, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("class_id", F.lit("kept"))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text, r.class_id) for r in kept.collect()) == sorted(
        [("2", text, "kept"), ("None", "other", "kept"), ("4", "other words", "kept")]
    )


def test_components_equal_brute_force(spark, scratch_dir):
    pick = random.Random(4)
    pairs = [(pick.randrange(200), pick.randrange(200)) for _ in range(120)] + [(k, k + 1) for k in range(200, 260)]
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long"), scratch_dir).collect()}
    assert found == {k: least for k, least in enumerate(union(pairs, 261)) if least != k}


def test_a_text_meets_few_members_of_a_large_component(spark):
    layout = "bucket long, next long, node long, component long, size int, reach int"
    members = [(1, k // 10, k, 0, 100, 125) for k in range(1000)]
    apart = [(1, 50, 5000, 5000, 100, 125), (1, 50, 6000, 6000, 200, 250)]  # the second is too long for all others
    pairs = neighbour_pairs(spark.createDataFrame(members + apart, layout)).collect()
    assert {p.a for p in pairs} == {5000}
    assert {p.b for p in pairs} == set(range(510 - NEIGHBOURS, 510)) | set(range(510, 510 + NEIGHBOURS - 1))


def test_only_stars_are_finished_components(spark):
    for edges, finished in (
        ([(2, 1), (3, 1), (5, 4)], True),
        ([], True),
        ([(2, 1), (3, 2)], False),
        ([(3, 1), (3, 2)], False),
    ):
        assert are_stars(spark.createDataFrame(edges, "a long, b long")) == finished
