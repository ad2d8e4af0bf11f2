"""Collocations, hard negatives and exact duplicates against plain versions of themselves."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldpay.llm import collocations as C
from fieldpay.llm import exact_duplicates as E
from fieldpay.llm import hard_negatives as H

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, threshold, most, contained=80):
    f, n = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    f[lang, tuple(words[i:i + size])] += 1
    frequent = {k: a for k, a in f.items() if a >= threshold and len(k[1]) > 1}
    dropped = {(lang, words[i:j]) for (lang, words), a in frequent.items()
               for i in range(len(words)) for j in range(i + 2, len(words) + 1)
               if j - i < len(words) and 100 * a >= contained * f[lang, words[i:j]]}
    found = collections.defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in dropped:
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, n[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1))


def made_up_phrases():
    """Texts made up for the test, with fixed phrases among random words, and odd ones."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bdfgKlñ" for b in ("a", "Éi", "on", "u")]
    fixed = ["New York", "as soon as possible", "out of\torder", "a a a a"]
    texts = [" ".join(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) + rng.choice(["", "", "", ",", ".\n"])
                      for _ in range(rng.choice([0, 1, 3, 40, 90]))) for _ in range(120)]
    langs = [rng.choice(["en", "en", "de", None, "und"]) for _ in texts]
    return [*zip(texts, langs), (None, "en"), ("", None), (" . ,\n", "xx"), ("only", "xx"), ("so so " * 400, "en"),
            *[("the same text each time", "en")] * 40]


@pytest.mark.parametrize("most", [2000, 5])
def test_collocations(spark, most):
    rows = made_up_phrases()
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, phrase string")
    got = C.collocations(docs.repartition(5), threshold=12, most=most)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 12, most)


def test_phrases_that_become_frequent_late_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(C, "PLACE_BITS", (4, 4))  # nearly all phrases share a place in the table of steps
    monkeypatch.setattr(C, "COUNTED_BYTES", 100)
    # In the order in which they are dealt, the phrase is absent from the first shard.
    rows = [("rare pair of words" if i % 4 in (1, 2) else f"filler{i} text", "en") for i in range(64)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    found = {r.phrase: r.n for r in C.frequent_phrases(docs, threshold=32, shards=4).collect()}
    assert found["rare pair of words"] == found["pair of"] == found["rare"] == 32
    assert found["text"] == 32 and found[""] == 32 * 4 + 32 * 2 and "filler0 text" not in found


def test_collocations_of_an_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def plain_negatives(rows, every, positives, negatives, low, high):
    usable = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(
                x is not None and np.isfinite(x) for x in vector):
            usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, (label, v) in usable.items()}
    out = []
    for a, (label, vector) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in whole.items() if len(v) == len(vector))
        for s, p in [(s, i) for s, i in scores if whole[i][0] == label and i != a][:positives]:
            near = [(t, i) for t, i in scores if whole[i][0] != label and low * -s <= 100 * -t <= high * -s]
            out += [(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(near[:negatives], 1)]
    return sorted(out)


VECTORS = "vec_id long, label int, embedding array<float>, score string, dims int"


@pytest.mark.parametrize("percent", [(80, 100), (50, 90)])
def test_hard_negatives(spark, monkeypatch, percent):
    monkeypatch.setattr(H, "TILE", (7, 7))
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(90, 4)) * 2) / 4  # coarse, so that many scores are equal
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(90, None, [1.0] * 4), (None, 1, [1.0] * 4), (91, 1, None), (92, 2, [1.0, None, 0.0, 0.0]),
             (93, 2, [float("nan")] * 4), (94, 0, [float("inf")] * 4), (95, 2, [1.0, 1.0]), (100, 2, [1.0, 0.5]),
             (96, 0, []), (97, 7, [1.0] * 4)]
    table = spark.createDataFrame([(i, l, v, "x", 0) for i, l, v in rows], VECTORS)
    got = H.hard_negatives(table, F.col("vec_id") % 5 == 0, positives=3, negatives=4, percent=percent)
    want = plain_negatives(rows, 5, 3, 4, *percent)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50


def test_hard_negatives_with_repeated_ids_and_huge_components(spark):
    rows = [(0, 1, [1e30]), (1, 1, [1e30]), (2, 2, [1e30]), (2, 2, [1e30]), (3, 2, [0.0])]
    table = spark.createDataFrame([(i, l, v, "x", 0) for i, l, v in rows], VECTORS)
    most = 2**63 - 1
    assert [tuple(r) for r in H.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, most, most)]


def test_hard_negatives_of_an_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 5 == 0).collect() == []


def test_exact_duplicates(spark):
    long = "x" * 5_000_000
    texts = ["a", "b", "a", "", None, "Same start, " * 50 + "1", "Same start, " * 50 + "2", "Same start, " * 50 + "1",
             long, long, "é", "é", "ab", "ba", *["often"] * 300]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept int, size string")
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = sorted((i, hashlib.sha256((t or "").encode()).hexdigest(), max(groups[t or ""]), len(groups[t or ""]),
                   i == max(groups[t or ""])) for i, t in enumerate(texts))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    for sent in (E.SENT_PREFIXES, 0):  # with the step on beginnings, and without it
        got = E.exact_duplicates(docs, also=[digest], sent_prefixes=sent)
        assert got.columns == ["doc_id", "digest", "keep_id", "group_size", "kept"]
        assert sorted(map(tuple, got.collect())) == want


def test_exact_duplicates_with_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in E.exact_duplicates(docs).collect()}
    assert got == {(None, 1, 3, False), (1, 1, 3, True), (None, None, 1, True)}
    assert E.exact_duplicates(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="same name"):
        E.exact_duplicates(docs, also=[F.lit(1).alias("kept")])
