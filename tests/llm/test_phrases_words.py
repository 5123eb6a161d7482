"""Periodic runs and spelling variants against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roadlog.llm import runs, variants

DOCS = "doc_id long, text string, runs string, n long, word string"


def longest_lyndon_words(letters):
    def is_lyndon(u):
        return all(u < u[k:] for k in range(1, len(u)))

    n = len(letters)
    return [max(j - i for j in range(i + 1, n + 1) if is_lyndon(letters[i:j])) for i in range(n)]


def all_runs(words, min_words):
    n, found = len(words), []
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            if j > i and len(stretch) >= max(min_words, 2 * q):
                if not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                    found.append((i, len(stretch), q))
            i = j + 1
    return sorted(found)


def random_words(r):
    """Words of a small alphabet, often with a repeated phrase at the end."""
    words = [b"w%d" % r.randrange(r.choice([1, 2, 3, 8])) for _ in range(r.randrange(60))]
    if words and r.random() < 0.5:
        start = r.randrange(len(words))
        period = r.randint(1, 1 + (len(words) - start) // 3)
        words[start:] = [words[start + i % period] for i in range(len(words) - start)]
    return words


def test_lyndon_array_equals_brute_force():
    r = random.Random(1)
    for _ in range(300):
        letters = [r.randrange(r.choice([1, 2, 4])) for _ in range(r.randrange(25))]
        assert runs.lyndon_array(letters) == longest_lyndon_words(letters), letters


def test_runs_equal_brute_force():
    r = random.Random(2)
    for _ in range(1500):
        words = random_words(r)
        for least in (2, 5, 12):
            assert runs.word_runs(words, least) == all_runs(words, least), (words, least)


def test_runs_of_whole_documents(spark):
    r = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b " * 60_000, "é 漢 " * 6, "x y z\x0b" * 9] + [b" ".join(random_words(r)).decode() for _ in range(80)]
    rows = [(i, t, "old", -1, None) for i, t in enumerate(texts)] + [(None, "a " * 12, None, 0, ""), (1, "", "", 0, "")]
    got = runs.find_runs(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert sorted(((g.id is None, g.id) for g in got), key=str) == sorted(((r[0] is None, r[0]) for r in rows), key=str)
    of = {(g.id, g.n_words): g for g in got}
    for i, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        g = of[i, len(words)]
        expected = all_runs(words, 12) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(x) for x in g.runs] == expected
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert g.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_runs_of_no_documents(spark):
    assert runs.find_runs(spark.createDataFrame([], DOCS)).collect() == []


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, min_count, times):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= min_count}
    near, form = defaultdict(list), {}
    for a in counts:
        near[a] = [b for b in counts if abs(len(a) - len(b)) < 2 and one_edit_apart(a, b)]
        best = min(near[a], key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= times * counts[a] else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (n, len(near[word]), form[word], counts.get(form[word]), root)
    return out


def as_dict(found):
    rows = found.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


def test_variants_equal_brute_force(spark):
    """Words that are all alike, and ones of a single letter, with many ties."""
    r = random.Random(4)
    word = lambda: "".join(r.choice("aaaaBé") for _ in range(r.randint(4, 9))) if r.random() < 0.97 else "z" * r.randint(5, 12)
    texts = [" ".join(word() for _ in range(200)) for _ in range(20)] + [None, "", "Straße×÷ÀÖ 漢字 " * 3, "q" * 50_000]
    docs = spark.createDataFrame([(1, t, "", 0, "x") for t in texts], DOCS)
    for min_count, times in ((1, 2), (3, 3)):
        expected = plain_variants(texts, min_count, times)
        assert any(expected[v[2]][2] for v in expected.values() if v[2]), "no chain of forms"
        assert as_dict(variants.spelling_variants(docs, min_count=min_count, times=times)) == expected


def test_index_finds_all_near_words_at_every_dictionary_size(spark, monkeypatch):
    """Long and short grams must lead to the same pairs."""
    r = random.Random(5)
    words = sorted({"".join(r.choice("abc") for _ in range(r.randint(5, 14))) for _ in range(700)})
    expected = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit_apart(a, b)}
    table = spark.createDataFrame([(w,) for w in words], "word string")
    for shared_by in (0, 3, 10**6):
        monkeypatch.setattr(variants, "SHARED_BY", shared_by)
        got = [tuple(p) for p in variants.near_words(table).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_variants_of_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], DOCS)).collect() == []
    assert variants.spelling_variants(spark.createDataFrame([(1, None, "", 0, "")], DOCS)).collect() == []
