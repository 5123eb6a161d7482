"""Counts of texts against plain Python, and learned decision lists."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roadlog.llm import rules

DOCS = "doc_id long, text string, n_words string, kept int"


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= set(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def odd_texts():
    r = random.Random(6)
    texts = [None, "", " \n \t", "#$|", "a " * 30_000, "é漢😀 " * 7 + "\n" + "é漢😀 " * 7, "x\n\nx\n x\nx\r\n"]
    return texts + ["".join(r.choice(["a ", "b ", "c\n", "<d> ", "é\t"]) for _ in range(r.randint(1, 90))) for _ in range(300)]


def test_counts_equal_plain_python():
    for text in odd_texts():
        assert rules.counts(text.encode() if text is not None else None) == plain_counts(text), text


def test_learned_list_finds_the_thresholds():
    """Rows are bad if one feature is high, or if two others are low together."""
    r = np.random.default_rng(1)
    x = r.random((3000, len(rules.FEATURES)))
    bad = (x[:, 0] > 0.9) | (x[:, 3] < 0.3) & (x[:, 5] < 0.4)
    found = rules.learn(x[:2000], ~bad[:2000])
    keep = np.full(1000, found.otherwise)
    for rule in reversed(found.rules):
        keep[rule.covers(x[2000:])] = rule.verdict
    assert (keep == ~bad[2000:]).mean() > 0.98
    assert found.otherwise and len(found.rules) <= 6


def test_lists_of_few_rows():
    x = np.zeros((40, len(rules.FEATURES)))
    assert rules.learn(x[:0], np.zeros(0, bool)) == rules.DecisionList([], True)
    assert rules.learn(x, np.zeros(40, bool)) == rules.DecisionList([], False)
    assert rules.learn(x, np.arange(40) % 2 == 0) == rules.DecisionList([], True)


def test_documents_are_judged_whole(spark):
    texts = odd_texts()
    good = [" ".join(f"w{(i * k) % 97}x" for k in range(1, 60)) for i in range(1, 90)]
    noisy = [" ".join(f"<{i}|{k}>#" for k in range(50)) for i in range(60)]
    rows = [(i, t, "old", 7) for i, t in enumerate(texts + good + noisy)] + [(None, good[0], None, None), (3, "#$|", "", 0)]
    labels = [(i + len(texts), int(i < len(good))) for i in range(len(good) + len(noisy))] + [(9999, 1), (None, 0), (0, None)]
    labels = spark.createDataFrame([(i, q, "x") for i, q in labels], "doc_id long, quality int, text string")
    got = rules.judge_documents(spark.createDataFrame(rows, DOCS), labels, F.col("id") % 2 == 0).collect()
    assert len(got) == len(rows)
    of = {g.id: g for g in got}
    for i, text, *_ in rows[:-2]:
        g, n = of[i], plain_counts(text)
        assert tuple(g[c] for c in rules.COUNTS) == n
        assert g.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert not (g.base_failed and (g.kept or g.rule))
    judged = range(len(texts), len(texts) + len(good) + len(noisy))
    assert [of[i].kept for i in judged] == [True] * len(good) + [False] * len(noisy)
    assert of[None].kept and all(of[i].rule for i in judged if not of[i].kept)


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rules.judge_documents(spark.createDataFrame([], DOCS), labels, F.lit(True)).collect() == []
    row = rules.judge_documents(spark.createDataFrame([(1, " ".join(map(str, range(30))), "", 0)], DOCS), labels, F.lit(True)).first()
    assert row.kept and row.rule is None
