"""The quality rules against plain Python, on small made-up texts that include odd ones."""

import collections
import random
import re

import pytest

from shoplens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(lines))


def texts():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdéñ中") for _ in range(rng.randint(3, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    odd = [None, "", " \n\t\n", "one", "one\n", "\none\none \none", "a b c a b c", "a a a a", "A a a A a a", "x\r\nx\r\n", "#*$%&|<> ##",
           "é" * 300_000 + " b", text(60_000) + "\n" + "w " * 40, "\n".join(["same line here"] * 30)]
    return odd + [text(rng.randint(60, 120)) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 310, t, "xx" if i % 3 else None, f"s{i % 2}", 0) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int").repartition(3)


def test_counts_match_plain_version(docs):
    got = collections.Counter(tuple(r[c] for c in ("doc_id", *quality.COUNTS)) for r in quality.measure_texts(docs).collect())
    assert got == collections.Counter((i % 310, *counts(t)) for i, t in enumerate(texts()))


def test_thresholds_follow_language_and_source(spark):
    """Long words are normal in one source and stand out in the other."""
    rng = random.Random(4)
    text = lambda size: " ".join("".join(rng.choice("abcdefgh") for _ in range(size)) for _ in range(60))
    rows = [(i, text(9 if i % 2 else 4), "xx", "long" if i % 2 else "short") for i in range(600)]
    rows += [(1000, text(9), "xx", "short"), (1001, text(9), "xx", "long"), (1002, text(40), "yy", None), (1003, text(4)[:100], "xx", "short")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.rate_texts(quality.measure_texts(frame)).collect()}
    assert all(got[i] == (False, True) for i in range(600))
    assert [got[i] for i in range(1000, 1004)] == [(False, False), (False, True), (False, False), (True, False)]


def test_empty_table(docs):
    assert quality.rate_texts(quality.measure_texts(docs.where("doc_id < 0"))).count() == 0
