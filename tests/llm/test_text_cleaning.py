"""Benchmark items, personal data and page texts. All texts, numbers and addresses are made up."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from matchmart.llm import contamination, html_text, pseudonyms
from matchmart.llm.pseudonyms import Pseudonyms
from tests.llm.documents import ODD_TEXTS, frame, prose

HIDDEN = Pseudonyms(b"key of the tests")


def leaks(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.benchmark_matches(F.col("text"), benchmark)
    return [[(m.item_id, round(m.similarity, 2), m.first_word) for m in r.found] for r in frame(spark, texts).select(found.alias("found")).collect()]


def test_items_are_found_wherever_they_stand(spark):
    items = [(str(k), prose(100 + k, 20 + k)) for k in range(30)]
    texts = [prose(1, 90), f"{prose(2, 33)} {items[4][1].upper()}, {prose(3, 50)} {items[9][1]}", items[7][1], *ODD_TEXTS]
    shorter = " ".join(items[20][1].split()[:-2])  # two of 40 words are missing
    half = " ".join(items[21][1].split()[:20])
    found = leaks(spark, [*texts, f"{prose(4, 10)} {shorter}", half], [*items, ("x", "four words are few"), (None, "a"), ("y", None)])
    assert found[:3] == [[], [("4", 1.0, 33), ("9", 1.0, 33 + 24 + 50)], [("7", 1.0, 0)]]
    assert found[3:-2] == [[]] * len(ODD_TEXTS)
    assert [x[0] for x in found[-2]] == ["20"] and found[-2][0][1] >= 0.8 and found[-1] == []


def test_every_window_within_the_limit_is_found():
    """The fingerprints against a comparison of all windows."""
    item = prose(1, 40)
    index = contamination.Benchmark({"i": item})
    words = item.split()
    for k in range(0, 40, 3):
        changed = " ".join([*words[:k], "changed", *words[k + 1 :]])
        text = f"{prose(2, 30)} {changed} {prose(3, 30)}"
        runs = contamination.shingles(contamination.word_hashes(text))
        own = contamination.shingles(contamination.word_hashes(item))
        best = max(contamination.similarity(runs[j : j + 36], own) for j in range(len(runs) - 35))
        assert [round(s, 9) for _, s, _ in index.matches(text)] == ([round(best, 9)] if best >= 0.8 else [])


def test_a_benchmark_in_parts_and_none(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PART_BYTES", 500)
    items = [(str(k), prose(100 + k, 20)) for k in range(12)]
    assert [[x[0] for x in found] for found in leaks(spark, [text for _, text in items], items)] == [[k] for k, _ in items]
    assert leaks(spark, ["some text"], []) == [[]]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_pseudonyms_are_a_permutation(size):
    assert sorted(HIDDEN.permuted(n, size, "kind") for n in range(size)) == list(range(size))


def test_formats_and_checks_are_kept():
    def new(text):
        found, replaced = HIDDEN.replace(f"on {text} or")
        assert replaced == (found != f"on {text} or")
        return found[3:-3]

    card = new("4539 5787 6362 1486")
    assert re.fullmatch(r"4\d{3} \d{4} \d{4} \d{4}", card) and pseudonyms.passes_luhn(card.replace(" ", ""))
    assert new("4539578763621486") == card.replace(" ", ""), "equal numbers stay equal"
    assert new("4539578763621487") == "4539578763621487", "a wrong check digit: no card"
    assert new("2023-02-30") == "2023-02-30"
    day = dt.date.fromisoformat(new("2023-02-28"))
    assert new("28.02.2023") == day.strftime("%d.%m.%Y") and new("02/28/2023") == day.strftime("%m/%d/%Y")
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new("+1 (217) 555-0143")) and new("+1 (217) 555-0143")[3:] == new("(217) 555-0143")
    account = new("GB82 WEST 1234 5698 7654 32")
    assert account[:2] == "GB" and HIDDEN.account_remainder(account.replace(" ", "")) == 1
    assert max(map(int, new("10.20.30.40").split("."))) < 256 and new("10.20.30.400") == "10.20.30.400"
    assert re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", new("ann.42@mail7.example.com"))
    assert re.fullmatch(r"token = .[a-z0-9]{20}.", new('token = "a1b2c3d4e5f6a7b8c9d0"'))
    for plain in ("version 4.0.1", "in 2023", "1234567", "a @ b", "10-20", "3.14159265"):
        assert new(plain) == plain


def test_secrets_without_digits_are_replaced():
    text, replaced = HIDDEN.replace("password = abcdefghijklmnop")  # made up for this test
    assert replaced == 1 and text.startswith("password = ") and "abcdefghijklmnop" not in text


def test_other_columns_and_odd_texts_stay(spark):
    docs = frame(spark, [*ODD_TEXTS, "to 217-555-0143"]).withColumn("n_replaced", F.lit("clash"))
    found = pseudonyms.with_pseudonyms(docs, b"k").orderBy("doc_id").collect()
    assert found[:-1] == docs.orderBy("doc_id").collect()[:-1] and found[-1].text != "to 217-555-0143"


PAGES = {
    "<p>a <b>b</b>\n c<p>d": "a b c\n\nd",
    "<ul><li>x<li>y<ol start=3><li>z<li value=9>w</ol></ul>end": "- x\n- y\n  3. z\n  9. w\n\nend",
    "<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td rowspan=2>r<td>2<tr><td>3</table>": "Name       N\nlong name  1\nr          2\n           3",
    "<table><tr><td>a<br>b<td colspan=2>c<td>d<tr><td>1<td>22<td>3<td>4</table>": "a  c      d\nb\n1  22  3  4",
    "x<div style='display: none'>no<p>no</p></div><span hidden>no</span>y<script>if (a<b) '</p>'</script>": "xy",
    "<title>no</title><body>1 < 2 &amp; &lt;b&gt;<!-- no > --><br>q<br><br>r": "1 < 2 & <b>\nq\n\nr",
    "<pre>a\n  b</pre>c<hr>d": "a\n  b\n\nc\n\nd",
    "</p></div>a</table>b": "ab",
    "<a title='x>y' href=z>l</a><": "l<",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_pages_read_as_shown(html):
    assert html_text.Page().read(html) == PAGES[html]


@pytest.mark.parametrize("body", ["<p>Shown", "Shown", "<b>Shown</b>"])
def test_a_head_ends_without_its_end_tag(body):
    head = "<html><head>\n<title>Hidden</title><meta charset=utf-8>\n<style>p {}</style>\n"
    assert html_text.Page().read(head + body) == "Shown"


def test_deep_and_long_pages(spark):
    pages = ["<div>" * 20000 + "x", "<table><tr><td>" * 300 + "y", "<b>" * 5000 + "z" + "<p>" * 5000, None]
    found = frame(spark, pages).select(html_text.visible_text(F.col("text")).alias("t")).collect()
    assert [r.t for r in found] == ["x", "y", "z", None]


def test_long_values_and_open_tags_take_no_time():
    # A made-up secret and a made-up name, both of a million letters.
    long = "aB3" * 330_000
    found, replaced = pseudonyms.Pseudonyms(b"key").replace(f"token = {long} and {long}@example.org")
    assert replaced == 2 and long not in found and len(found) == len(f"token = {long} and {long}@example.org")
    assert html_text.Page().read("<p>shown</p>" + "<a " * 300_000) == "shown"
    assert html_text.Page().read("<p>shown</p>" + '<a "' * 300_001) == "shown"


def test_every_benchmark_item_is_looked_for(spark, monkeypatch):
    texts = [prose(k, 30) for k in range(40, 44)]
    rows = [("a", texts[0]), ("a", texts[1]), (None, texts[2]), ("b", texts[2]), ("b", texts[2]), ("c", None), (None, None)]
    benchmark = spark.createDataFrame(rows, "item_id string, text string")
    docs = frame(spark, texts)
    for size in (contamination.PART_BYTES, 200):
        monkeypatch.setattr(contamination, "PART_BYTES", size)
        found = docs.select(contamination.benchmark_matches(F.col("text"), benchmark).alias("found")).collect()
        assert [sorted(str(x.item_id) for x in r.found) for r in found] == [["a"], ["a"], ["None", "b"], []]
