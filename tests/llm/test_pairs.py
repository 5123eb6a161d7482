"""Near duplicates, benchmark overlaps and repeated passages against plain
Python versions over small built rows."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadlog.llm import decontaminate, simhash, substrings

DOCS = "doc_id bigint, text string, lang string, component_id string"


def made_up_texts(n, seed=5, words=400):
    """Invented texts, some of them copies of others with a few changed words."""
    r, out = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(words)]
    for i in range(n):
        if out and r.random() < 0.5:
            text = r.choice(out).split()
            for _ in range(r.randint(0, 2)):
                text[r.randrange(len(text))] = r.choice(vocabulary)
        else:
            text = r.choices(vocabulary, k=r.randint(1, 150))
        out.append(" ".join(text))
    return out


def odd_rows():
    """Nulls, blanks, repeated rows, a null id and a very long text."""
    return [(900, None), (901, ""), (902, " \t\n"), (903, "One"), (903, "One"), (None, "one"), (904, "x y " * 30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(made_up_texts(250)), *odd_rows()]
    return spark.createDataFrame([(i, t, None, "clash") for i, t in rows], DOCS)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    prints = [(i, plain_simhash(t)) for i, t in rows]
    root = {i: i for i, _ in prints if i is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, x), (b, y) in combinations([p for p in prints if p[0] is not None], 2):
        if (x ^ y).bit_count() <= 3:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    first = {}
    for i, p in prints:
        if i is not None:
            first[p] = find(i)
    want = sorted(((i, p, first.get(p)) for i, p in prints), key=str)
    got = sorted(((r.id, r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == want


def test_crowded_cells_link_every_member():
    """Chains of fingerprints, each one bit from the next, in one cell."""
    prints = np.array([(1 << i) - 1 for i in range(60)], np.uint64)
    found = simhash._spanning_links(np.arange(60), prints, 3)
    assert sum(len(a) for a, _ in found) == 59


def test_first_of_each_group_stays(docs, spark):
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    groups = simhash.near_duplicates(docs).where("id is not null").select("component_id").distinct().count()
    assert kept.where("doc_id is not null").count() == groups
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_masks_survive_any_three_substitutions():
    size = decontaminate.WINDOW
    for changed in combinations(range(size), size - decontaminate.MIN_EQUAL):
        assert any(
            not any(mask[c - at] == "1" for c in changed if 0 <= c - at < len(mask))
            for mask in decontaminate.MASKS for at in range(size - len(mask) + 1)
        )


def test_overlaps_tolerate_substitutions(spark):
    r = random.Random(1)
    word = lambda: f"v{r.randrange(5000)}"
    item = [word() for _ in range(40)]
    edited = [w if i % 6 else "CHANGED" for i, w in enumerate(item)]
    scattered = [w if i % 3 else word() for i, w in enumerate(item)]
    before = [word() for _ in range(50)]
    rows = [
        (1, " ".join(before + item)), (2, ", ".join(before + edited).upper()), (3, " ".join(before + scattered)), (4, " ".join(before)),
        (5, " ".join(before + item[:12])), (6, " ".join(item[10:30])), (7, None), (8, ""), (9, "a b c d e f"), (None, " ".join(item)), (1, " ".join(before + item)),
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, item_id string")
    tests = spark.createDataFrame([(100, " ".join(item)), (101, "B c D e f"), (102, "a b"), (103, None), (None, "a b c d e f")], "item_id bigint, text string")
    got = {(x.doc_id, x.item_id): (x.first_word, x.last_word) for x in decontaminate.overlaps(docs, tests).collect()}
    assert got == {(1, 100): (50, 89), (2, 100): (51, 89), (6, 100): (0, 19), (9, 101): (1, 5)}
    assert sorted(str(x.doc_id) for x in decontaminate.clean_documents(docs, tests).collect()) == ["3", "4", "5", "7", "8", "None"]
    assert decontaminate.overlaps(docs, tests.limit(0)).count() == 0
    assert decontaminate.overlaps(docs.limit(0), tests).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    for n in range(decontaminate.MIN_ITEM_WORDS, decontaminate.WINDOW - 1):
        for changed in combinations(range(n), n * 3 // 16):
            assert any(all(mask[c] == "0" for c in changed) for mask in decontaminate._phrase_masks(n))
    texts = ["x y one two three four five six seven eight z", "x one two three CHANGED five six seven eight", "one two A four B six seven eight", "他说：水在一百度时会沸腾。对吗", "ต้นไม้สีเขียว"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = [(10, "one two three four five six seven eight"), (11, "水在一百度时会沸腾"), (12, "ไม้สีเขียว")]
    found = decontaminate.overlaps(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 10), (1, 10), (3, 11), (4, 12)}


def plain_removal(texts, window):
    counts, words = {}, [(t or "").encode().split() for t in texts]
    for w in words:
        for i in range(len(w) - window + 1):
            counts[tuple(w[i : i + window])] = counts.get(tuple(w[i : i + window]), 0) + 1
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("window", [8, 12, 35])
def test_repeated_passages_match_all_windows(docs, window):
    rows = [(r.doc_id, r.text) for r in docs.repartition(5).collect()]
    want = sorted(((i, *w) for (i, _), w in zip(rows, plain_removal([t for _, t in rows], window))), key=str)
    got = substrings.remove_repeats(docs.repartition(5), window=window)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(r.text.split())) for r in got.collect()), key=str) == want


def test_kept_text_keeps_its_line_breaks(spark):
    shared = " ".join(f"s{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"a\n b {shared}\n\nc  d"), (2, f"{shared} e")], "doc_id bigint, text string")
    assert {r.text for r in substrings.remove_repeats(docs).collect()} == {"a\n b\n\nc  d", "e"}
    assert substrings.remove_repeats(docs.limit(0)).count() == 0
