"""The document operators against plain Python versions, on small rows with odd cases."""

import base64
import hashlib
import os
import random
import re

import pandas as pd
import pytest

from trackmart.llm import (bpe, fingerprints, language, mixing, near_duplicates, passages, personal_data, pretokens,
                           quality, queries, sharding, token_counts, words)

SCHEMA = "doc_id long, text string, lang string, source string, size string, row int"  # two names that clash with inner ones


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: prose from a small vocabulary with copies and near copies, and odd rows."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("aeioustrn") for _ in range(r.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(60):
        w = [r.choice(vocabulary) for _ in range(r.choice([3, 40, 120]))]
        if i % 3 == 1 and rows[-1][1]:
            w = rows[-1][1].split()
            w[r.randrange(len(w))] = "changed"
        rows.append((i, " ".join(w) + r.choice([".", "\n", ""]), r.choice(["en", "fr"]), f"s{i % 3}", "x", 1))
    odd = [None, "", " \t\n", "é漢字 🎉 don't  stop\x1c", "a" * 5000, "The end<|endoftext|> of it", rows[3][1], rows[3][1].upper()]
    rows += [(100 + i, text, None, None, None, None) for i, text in enumerate(odd)] + [rows[5], rows[5], (None, rows[4][1], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def results(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def texts(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = vocabulary_file("byte_bpe_50k.json")
    library, found = Tokenizer.from_file(path), results(token_counts.count_tokens(docs, path, 50))
    for i, text in texts(docs):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 50)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    import tiktoken

    path = vocabulary_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    very_long = docs.limit(1).selectExpr("cast(-1 as long) doc_id", "repeat('Ça va? 12ab ', 200000) text", "lang", "source", "size", "row")
    once = bpe.round_trip(docs.unionByName(very_long), path)
    for r in once.select("text", "coded.*").union(bpe.decode(bpe.encode(docs, path), path).select("text", "ids", "decoded")).collect():
        assert [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)] == library.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()
    assert bpe.round_trip(docs.limit(0), path).count() == bpe.encode(docs.limit(0), path).count() == 0


def test_language_is_learned_and_unknown_without_letters(spark):
    r = random.Random(1)
    parts = {"xx": ["tha", "ing", "wor", "she"], "yy": ["eau", "que", "ion", "lle"]}
    rows = [(i, " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(12)), lang) for i in range(200) for lang in [r.choice("xy") * 2]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(labelled.where("doc_id < 150"))
    found = results(language.predict(labelled.where("doc_id >= 150"), model))
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[150:]) >= 48
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict(odd, model).collect()} == {"und"}
    assert language.fit(labelled.limit(0)) is None and language.predict(odd, None).count() == 3


def test_quality_counts_and_outliers(spark, docs):
    found = results(quality.judge(docs))
    for i, text in texts(docs):
        w = re.findall(words.WORD, text or "")
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert found[i].base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    r = random.Random(2)
    plain = [(i, " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(80)), "en", "s") for i in range(300)]
    noisy = [(1000 + i, t.replace(" ", "%%% "), a, b) for i, t, a, b in plain[:20]]
    kept = results(quality.judge(spark.createDataFrame(plain + noisy, "doc_id long, text string, lang string, source string")))
    assert not any(kept[i].kept for i, *_ in noisy) and sum(kept[i].kept for i, *_ in plain) >= 298
    few = [(2000, plain[0][1], "en", "t"), (2001, noisy[0][1], "en", "t")]  # a source too small to tell by itself what is odd
    kept = results(quality.judge(spark.createDataFrame(plain + few, "doc_id long, text string, lang string, source string")))
    assert kept[2000].kept and not kept[2001].kept
    assert quality.passing(docs).columns == docs.columns and quality.judge(docs.limit(0)).count() == 0


def test_personal_data_is_found_and_redacted(spark):
    # All addresses and numbers are made up for this test or public samples.
    text = "🎉 a@b.cc 1.2.3.4 or 1.2.3.999, card 4111 1111 1111 1111 not 4111 1111 1111 1112; +1 (389) 555-5010 DE89 3704 0044 0532 0130 00"
    rows = [(1, text, "k"), (2, None, "k"), (3, "", None), (4, "token " + "ab12" * 8 + " but " + "x" * 60 + "cd34" * 8, "k")]
    d = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found, clean = results(personal_data.report(d)), results(personal_data.redact(d))
    spans = [s.split(":") for s in found[1].spans.split(",")]
    assert [(kind, text[int(a):int(b)]) for kind, a, b in spans] == [
        ("email", "a@b.cc"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (389) 555-5010"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert clean[1].text == "🎉 <email> <ip> or 1.2.3.999, card <card> not 4111 1111 1111 1112; <phone> <iban>"
    assert found[2].base_sha256 == found[3].base_sha256 == hashlib.sha256(b"").hexdigest() and clean[2].text is None
    assert found[4].spans == "secret:6:38" and clean[4].spans == "k"


def test_repeated_passages_equal_brute_force(docs):
    rows = [(i, (t or "").encode().split()) for i, t in texts(docs)]
    first = {}
    for i, w in sorted((i, w) for i, w in rows if i is not None):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = results(passages.remove_repeats(docs))
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 12) if i is not None and first[tuple(w[k:k + 13])] < i for j in range(13)}
        assert found[i].kept.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone) and found[i].n_removed == len(gone)


def test_a_common_phrase_in_new_surroundings_is_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", 50)
    r, phrase = random.Random(4), " ".join(f"common{k}" for k in range(9))
    ends = [[" ".join(f"w{r.randrange(10**6)}" for _ in range(12)) for _ in range(2)] for _ in range(400)]
    rows = [(i, f"{a} {phrase} {b}") for i, (a, b) in enumerate(ends)] + [(400 + i, f"new {a} {phrase} other") for i, (a, _) in enumerate(ends[:20])]
    d = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)

    def largest(frequent):
        batch = pd.DataFrame(rows, columns=["doc_id", "text"]).assign(text_hash=0)
        sent = pd.concat(passages._send(10**6, frequent)(iter([batch]))).query("not known")
        return sent.words.map(lambda x: len(passages._unpack(x).split(b"\n"))).groupby(sent.bucket).sum().max()

    frequent = passages._frequent(d.select("text"))
    assert largest(frequent[:0]) > 100 and largest(frequent) <= 50
    found = results(passages.remove_repeats(d))
    assert [found[i].n_removed for i in range(420)] == [0] * 400 + [21] * 20
    assert {found[i].kept for i in range(400, 420)} == {"new other"}


def test_near_duplicates_equal_brute_force(docs):
    rows = [(i, (t or "").encode().lower().split()) for i, t in texts(docs) if i is not None]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = results(near_duplicates.near_duplicates(docs.where("doc_id is not null")))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert near_duplicates.first_of_each(docs).count() == len(set(group.values()))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_and_the_search_within_a_radius(spark, docs):
    found = fingerprints.compare_neighbours(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).cache()
    rows = sorted(((i, t or "") for i, t in set(texts(docs)) if i is not None), reverse=True)
    by_id = results(found)
    for k, (i, text) in enumerate(rows):
        half, following = len(text) // 2, rows[(k + 1) % len(rows)][1]
        assert by_id[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    assert by_id[3].fingerprint == by_id[106].fingerprint
    r, values = random.Random(3), []
    for _ in range(40):
        values.append(r.getrandbits(128))
        values.append(values[-1] ^ (1 << r.randrange(128)) ^ (1 << r.randrange(128)) ^ (1 << r.randrange(128)) ^ (r.random() < 0.5))
    index = spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")
    near = {(int(a, 16), int(b, 16)) for a, b in fingerprints.within_radius(index, index).collect()}
    assert near == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3}


def test_query_lists_the_fingerprints_within_the_radius(spark, data_root):
    rows = queries.text_fingerprints(spark, os.path.join(data_root, "sf0.001")).collect()
    values = {r.fingerprint for r in rows}
    for r in rows:
        near = sorted(v for v in values if v != r.fingerprint and (int(v, 16) ^ int(r.fingerprint, 16)).bit_count() <= 3)
        assert r.matches == (near if r.doc_id is not None and r.doc_id % 20 == 0 else None)


def test_mix_reaches_targets_and_repeats_whole_documents(docs):
    rows = pd.DataFrame([(r.row.source, r.size, r.source_size, r.target, r.copies) for r in mixing.mix(docs, words.COUNT).collect()],
                        columns=["source", "size", "source_size", "target", "copies"])
    total = rows["size"].sum()
    targets = rows.groupby("source", dropna=False).target.first()
    assert abs(targets.sum() - total) < 1e-6 * total and (targets <= 3 * rows.groupby("source", dropna=False).source_size.first() + 1e-6).all()
    taken = (rows["size"] * rows.copies).groupby(rows.source, dropna=False).sum()
    assert (abs(taken - targets) <= 120).all() and rows.copies.between(0, 3).all()
    assert mixing.repeat(docs, words.COUNT).columns == docs.columns


def test_shards_are_even_and_few_rows_move(spark, docs):
    d = spark.range(5000).selectExpr("id as doc_id", "string(id) as text")
    found = {n: pd.DataFrame(sharding.assign(d, n).collect(), columns=sharding.assign(d, n).columns) for n in (40, 41)}
    for n, rows in found.items():
        assert rows.groupby("shard").size().between(5000 // n, 5000 // n + 1).all()
        assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard").slot)
    both = found[40].merge(found[41], on="doc_id")
    assert (both.shard_x != both.shard_y).mean() < 0.3
    assert sharding.assign(docs).count() == docs.count() and sharding.assign(docs.limit(0)).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_root).columns == docs.columns
    assert queries.assign_shards(spark, os.path.join(data_root, "sf0.001")).count() == docs.count()
