"""Language, toxicity and line quality on made-up labelled texts, scored on texts not learned from."""

from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from matchmart.llm import language, line_quality, toxicity
from matchmart.llm.linear import fold
from tests.llm.documents import ODD_TEXTS, frame, prose

TONGUES = {"xa": "ka lo mi ter un sha".split(), "xb": "pré çon eau ille oir ent".split(), "xc": "sch ung keit ver ü ei".split()}
INSULTS = ["zorgface", "blatnose", "grumwit"]  # made up for the tests


def labelled_texts(n):
    names = sorted(TONGUES)
    langs = [names[k % 3] for k in range(n)]
    return [prose(k, 30, TONGUES[lang]) for k, lang in enumerate(langs)], langs


def test_languages_of_unseen_texts(spark):
    texts, langs = labelled_texts(150)
    docs = frame(spark, texts, langs).withColumn("language", F.lit("a clashing name"))
    model = language.train(docs.where("doc_id < 100"))
    rows = docs.select("doc_id", "lang", language.predict(F.col("text"), model).alias("p")).where("doc_id >= 100").collect()
    assert all(r.p.language == r.lang and 0.5 < r.p.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    texts, langs = labelled_texts(30)
    model = language.train(frame(spark, texts + [None, "12"], langs + ["xa", "xb"]))
    found = frame(spark, ODD_TEXTS).select("text", language.predict(F.col("text"), model).alias("p")).collect()
    for text, p in found:
        assert (p.language == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= p.score <= 1
    none = language.train(frame(spark, ["no label"]))
    assert none.predict("some text") == ("und", 0.0)


def test_folds_follow_the_checksum_of_the_id(spark):
    ids = [1, 25, 1234567, None]
    rows = spark.createDataFrame([(x,) for x in ids], "doc_id long").select(fold(F.col("doc_id"), 5)).collect()
    assert [r[0] for r in rows] == [crc32(str(x).encode()) % 5 if x else 0 for x in ids]


def toxic_documents(n):
    texts, labels = [], []
    for k in range(n):
        words = prose(k, 60).split()
        if k % 4 == 0:
            words[10] = INSULTS[k // 4 % 3]
            words[40] = INSULTS[(k // 4 + 1) % 3]
        texts.append(" ".join(words))
        labels.append(int(k % 4 == 0))
    return texts, labels


def test_toxicity_of_unseen_texts(spark):
    texts, labels = toxic_documents(300)
    truth = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    docs = frame(spark, texts)
    model = toxicity.train(docs, truth.where("doc_id < 200"))
    rows = docs.join(truth, "doc_id").where("doc_id >= 200").select("toxic", toxicity.score(F.col("text"), model)).collect()
    assert Counter((toxic, score >= 0.3) for toxic, score in rows) == {(0, False): 75, (1, True): 25}
    odd = frame(spark, ODD_TEXTS).select(toxicity.score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s < 0.3 for r in odd)


def test_how_often_an_insult_stands_in_a_text_counts(spark):
    """Clean documents hold one made-up insult once, toxic ones the same one five times."""
    texts = []
    for k in range(1200):
        words = prose(k, 60).split()
        for at in range(10, 60 if k % 4 == 0 else 20, 10):
            words[at] = INSULTS[k // 4 % 3]
        texts.append(" ".join(words))
    docs = frame(spark, texts)
    truth = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, truth.where("doc_id < 1000"))
    scores = {toxic: [model.score(texts[k]) for k in range(1000, 1200) if (k % 4 == 0) == toxic] for toxic in (True, False)}
    assert min(scores[True]) > max(scores[False])


def test_toxicity_without_both_classes(spark):
    docs = frame(spark, ["a", None])
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert toxicity.train(docs, labels).score("a") < 1e-9
    assert toxicity.train(docs, labels.where("false")).score("a") < 1e-9
    assert toxicity.train(docs, labels.withColumn("toxic", F.lit(1))).score("a") > 0.999


def repeated_by_hand(words):
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    return len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)})


def test_measures_against_counts_by_hand():
    texts = ["a a a a", "a b c a b c x", "x\ny z\n\nx\n x", "é# <b>|%\x0b\x1cq", prose(1, 40) + "\n" + prose(1, 40), *ODD_TEXTS]
    for text in texts:
        found = line_quality.measure(text)
        plain = text or ""
        for space in "\t\n\x0b\x0c\r":
            plain = plain.replace(space, " ")
        words = [w for w in plain.split(" ") if w]
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert found.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert found.n_dup_lines == len(lines) - len(set(lines))
        assert found.n_repeat_words == repeated_by_hand(words)


def test_viterbi_finds_the_best_labels():
    random = np.random.default_rng(1)
    for _ in range(30):
        n = int(random.integers(1, 8))
        labeller = line_quality.LineLabeller(random.normal(size=(3, 2)), random.normal(size=(2, 2)))
        features = random.normal(size=(n, 3))

        def score(labels, labeller=labeller, features=features):
            lines = (features @ labeller.weights)[np.arange(len(labels)), labels].sum()
            return lines + sum(labeller.steps[a, b] for a, b in zip(labels, labels[1:], strict=False))

        every = [[(k >> j) & 1 for j in range(n)] for k in range(2**n)]
        assert np.isclose(score(labeller.labels(features).tolist()), max(map(score, every)))


def junk(seed):
    return "\n".join(" | ".join(prose(seed * 50 + k, 8).split()) for k in range(12))


def test_boilerplate_goes_and_content_stays(spark):
    texts = [junk(k) if k % 3 == 0 else "\n".join(prose(k * 20 + j, 30) for j in range(4)) for k in range(120)]
    docs = frame(spark, texts)
    ratings = docs.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    labeller = line_quality.train(docs, ratings)
    rows = docs.select("doc_id", line_quality.assessed(F.col("text"), labeller).alias("a")).where("doc_id >= 80").collect()
    assert all(r.a.kept == (r.doc_id % 3 != 0) and not r.a.base_failed for r in rows)
    mixed = labeller.content_share(line_quality.measure("\n".join([texts[1], junk(500)])))
    assert 0.2 < mixed < 0.8
    odd = frame(spark, ODD_TEXTS).select(line_quality.assessed(F.col("text"), labeller).alias("a")).collect()
    assert all(r.a.base_failed and not r.a.kept for r in odd)


def test_without_ratings_all_lines_are_content(spark):
    docs = frame(spark, ["a b"])
    labeller = line_quality.train(docs, docs.selectExpr("doc_id", "CAST(NULL AS INT) AS quality"))
    assert labeller.content_share(line_quality.measure(junk(1))) == 1
