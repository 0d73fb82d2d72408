"""Collocations against counts in plain Python."""

import random
import re
from collections import Counter

import pytest

from trackmart.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n string, phrase int"  # two names that clash with inner ones


def plain(rows, least, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            w = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, tuple(w[i:i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    frequent = {key: a for key, a in f.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, w[i:j]) for (lang, w), a in frequent.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
              if j - i < len(w) and f[lang, w[i:j]] == a}
    out = {}
    for (lang, w), a in frequent.items():
        if (lang, w) not in inside:
            score, k = min((1000 * a * n[lang] // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w)))
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return [(lang, i, p.decode(), -a, l, r, n[lang], -s) for lang, found in out.items()
            for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]


def made_up_texts():
    r = random.Random(2)
    phrases = ["new york city", "As Soon as possible", "ice cream", "the", "the", "of", "a", "é è", "São Paulo", "b\x1cc", "ha ha ha"]
    return [("".join(r.choice(phrases) + r.choice([" ", " ", "\t", ". ", ",", "\n"]) for _ in range(60)), r.choice(["en", "fr", None]))
            for _ in range(150)] + [(None, "en"), ("", None), (" ,.", "xx")]


@pytest.mark.parametrize("least, top", [(100, 2000), (5, 30)])
def test_equals_plain_counts(spark, monkeypatch, least, top):
    monkeypatch.setattr(collocations, "LEAST_COUNT", least)
    monkeypatch.setattr(collocations, "TOP", top)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 10_000)  # several buckets
    rows = made_up_texts()
    rows += rows[:3]
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == sorted(plain(rows, least, top))


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, firsts, rests = 10**11 + 7, 10**15 + 3, [10**12 + 1, 10**11 + 9], [10**11 + 13, 10**13 + 1]
    row = spark.createDataFrame([("en", "x y z", a, n, firsts, rests)], "lang string, phrase string, a long, n long, firsts array<long>, rests array<long>")
    cut = collocations.scored(row).first().cut
    assert (cut.score, cut.i) == min((1000 * a * n // (l * r), i) for i, (l, r) in enumerate(zip(firsts, rests)))


def test_a_very_long_text(spark):
    n = 1_000_000
    r = collocations.collocations(spark.createDataFrame([(1, "X y. " * n, "en", None, None)], SCHEMA)).first()
    assert (r.phrase, r.a, r.l, r.r, r.n, r.score) == ("x y", n, n, n, 2 * n, 2000)


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None, "en", None, None)], SCHEMA)
    assert collocations.collocations(docs).count() == collocations.collocations(docs.limit(0)).count() == 0
