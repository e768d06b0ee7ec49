"""Made-up documents for the tests of the corpus operators."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Texts that operators must take as they come.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "?! ½²", "日本語 のテキスト 😀", "é" * 5000, "word " * 5000, "\x00\x1c "]


def frame(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    rows = [(k, t, lang, "s", len(t or "")) for k, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, words, syllables="ka lo mi ter un sha ble dor en ing pre sto vi qua rel".split()):
    """Sentences of invented words."""
    pick = random.Random(seed)
    made = ["".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(words)]
    return " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(made))


def stored(folder, **tables):
    """A folder with these tables, as the queries read them."""
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder
