"""Exact copies, spelling variants and fill-in-the-middle texts against plain versions, odd rows included."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from songtrail.llm import exact_copies, infilling, spelling

DOCS = "doc_id bigint, text string, key string, bucket int, n double, word string"


def documents(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", 7, 0.5, "mine") for i, t in rows], DOCS)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


# --- exact copies


def test_copies_equal_a_plain_grouping(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", " ", "É", "é", "A b", "a B", "a b ", "x" * 100_000, "X" * 100_000, "naïve", "K", "k"]
    rows = [(k, texts[rng.integers(0, len(texts))]) for k in range(400)] + [(1000 + k, f"text {k}") for k in range(50)]
    groups = {}
    for k, t in rows:
        groups.setdefault(ascii_lower(t), []).append(k)
    got = {r.doc_id: r for r in exact_copies.exact_copies(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for k, t in rows:
        text = ascii_lower(t)
        assert tuple(got[k]) == (k, max(groups[text]), len(groups[text]), k == max(groups[text]), hashlib.sha256(text.encode()).hexdigest())


def test_copies_with_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "A"), (None, "b"), (3, "b"), (5, "c"), (5, "c"), (None, "alone")]
    got = sorted(map(str, ((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(documents(spark, rows)).collect())))
    want = [(None, None, 2, True)] * 2 + [(None, 3, 2, False), (3, 3, 2, True)] + [(5, 5, 2, True)] * 2 + [(None, None, 1, True)]
    assert got == sorted(map(str, want))


def test_texts_with_one_key_are_told_apart_by_their_bytes(spark, monkeypatch):
    """Every text gets the same key, as in a collision of the hash."""
    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda *_: F.lit(1).cast("bigint"))
    rows = [(k, f"text {k % 3}") for k in range(30)]
    got = {r.doc_id: r for r in exact_copies.exact_copies(documents(spark, rows)).collect()}
    assert all((got[k].keep_id, got[k].group_size) == (27 + k % 3, 10) for k in range(30))


def test_directory_splits_overfull_buckets():
    keys = np.array([0, 0, 90, 20, 5, 5, 5, 5])
    assert exact_copies.directory(keys, 1000).tolist() == [0] * 8
    assert exact_copies.directory(keys, 100).tolist() == [0, 0, 2, 3, 4, 4, 4, 4] or exact_copies.directory(keys, 110).tolist() == [0] * 4 + [4] * 4
    first = exact_copies.directory(keys, 30)
    assert first.tolist() == [0, 0, 2, 3, 4, 4, 4, 4]


# --- spelling variants


def plain_words(rows):
    found = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = ascii_lower(run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            found[word] += 1
    return {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_variants_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    letters = list("aabcdeéß")
    right = ["".join(rng.choice(letters, rng.integers(6, 14))) for _ in range(25)] + ["aaaaaaaa", "abababab"]
    pool = []
    for word in right:
        pool += [word] * 60
        for _ in range(6):  # misspellings made up for the test, some of them two edits away
            wrong = word
            for _ in range(rng.integers(1, 3)):
                at = rng.integers(0, len(wrong))
                wrong = wrong[:at] + rng.choice([*letters, ""]) + wrong[at + rng.integers(0, 2) :]
            pool += [wrong] * rng.integers(1, 7)
    pool = [pool[k] for k in rng.permutation(len(pool))]
    rows = [(k, " ".join(pool[k::40]).upper() if k % 2 else ", ".join(pool[k::40])) for k in range(40)]
    rows += [(None, "nameless nameless"), (99, None), (100, ""), (101, "123 _ ÷"), (102, "short")]
    words = plain_words(rows)
    want = {}
    for w, n in words.items():
        near = [(-words[x], x) for x in words if one_edit(w, x)]
        form = min(near)[1] if near and -min(near)[0] >= 10 * n else None
        want[w] = (n, len(near), form, words.get(form))
    got = {r.word: r for r in spelling.spelling_variants(documents(spark, rows)).collect()}
    assert {w: (r.n, r.n_near, r.form, r.form_n) for w, r in got.items()} == want
    for w, r in got.items():
        while want[w][2]:
            w = want[w][2]
        assert r.root == w
    assert sum(r.form is not None for r in got.values()) > 10


def test_roots_follow_long_chains(spark):
    chain = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(11)], "word string, form string")
    assert {r.root for r in spelling._roots(chain).collect()} == {"w11"}


def test_variants_of_nothing(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0


# --- fill in the middle


@pytest.mark.parametrize("density", [0.0001, 0.02, 0.4, 0.97, 1.0])
def test_boundary_set_selects_like_a_list(density):
    rng = np.random.default_rng(3)
    offsets = np.flatnonzero(rng.random(200_000) < density)
    found = infilling.BoundarySet(offsets)
    assert len(found) == len(offsets)
    for rank in {0, len(offsets) - 1, *rng.integers(0, len(offsets), 300).tolist()}:
        assert found.select(rank) == offsets[rank]


def test_every_kind_of_container_is_used():
    kinds = [type(infilling.container(np.arange(0, 60_000, step))) for step in (1, 2, 100)]
    assert kinds == [infilling.RunContainer, infilling.BitmapContainer, infilling.ArrayContainer]


def plain_cut(doc_id, text):
    text = text or ""
    tokens = re.findall("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cut_texts_equal_a_plain_version_and_come_back(spark):
    texts = [None, "", " ", "one", " \t one\n\ntwo  ", "a<P>b c", "ends with <", "<S <M", "😀 é x \x1f y", "word " * 40_000, "x" * 70_000, "\r\n", "a b"]
    rows = [(k, texts[k % len(texts)]) for k in range(20 * len(texts))]
    cut = documents(spark, rows).select("doc_id", infilling.infilled(F.col("doc_id"), F.col("text")).alias("c")).select("doc_id", "c.*")
    got = {r.doc_id: r for r in cut.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()}
    for k, t in rows:
        r = got[k]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_cut(k, t)
        assert r.back == (t or "")
    assert {r.form for r in got.values()} == {"plain", "spm", "psm"}
    assert documents(spark, [(None, "a b c")]).select(infilling.infilled(F.col("doc_id"), F.col("text"))).count() == 1
