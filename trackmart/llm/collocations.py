"""Phrases whose words occur together more often than apart, mined level by level.

Texts are cut into pieces at punctuation, and pieces into words.  An occurrence
relation lists where phrases of one length occur, position and key, sorted by
position; each stored row has those of a slice of texts.  Joining it with itself at
the next position gives the phrases one word longer.  These are counted in groups
over all texts, and the occurrences of frequent ones are stored as the relation for
the next length.  A piece is never parted, so the join merges sorted arrays
where they are, and only counts are shuffled.

Keys are 64-bit hashes.  A phrase is counted only if both its parts are frequent,
so even among a billion others a frequent phrase shares its key, and some of its
count, with a chance of one in ten billion or so.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from trackmart.llm import pretokens, shingles
from trackmart.sources.storage import new_run_dir

MAX_WORDS, LEAST_COUNT, TOP = 5, 100, 2000
#: Characters of text that a task holds as words, and occurrences that it counts at a time.
SLICE_CHARS, HELD = 2_000_000, 3_000_000
#: Bytes of text for each bucket of counts, which gets a million keys at most from them for each length.
BUCKET_BYTES = 6_000_000
#: Bits of the largest filter sent to tasks (16 MB).  If more phrases are frequent than it can tell apart, more
#: occurrences pass than need to; the next counts drop them.
FILTER_BITS = 27
_GAP = b"\xff"  # in no UTF-8 text
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _GAP * 10)
_COUNTS = "bucket long, keys binary, counts binary"
_WORDS = "at binary, key binary, different binary, found array<long>, words array<string>, langs array<string>, all_langs array<string>, totals array<long>"
_PHRASES = "at binary, key binary, different binary, bucket long, keys binary, firsts binary, rests binary"


def _pack(x: np.ndarray) -> bytes:
    """Compressed values, byte by byte: first the last byte of each, then the next."""
    raw = x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=1).compress(raw, asbytes=True)


def _unpack(x: bytes, kind) -> np.ndarray:
    raw = pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _steps(x: np.ndarray) -> np.ndarray:
    """Sorted values as differences, which pack well; ``cumsum`` undoes it."""
    return np.diff(x, prepend=x.dtype.type(0))


class _Fresh:
    """Tells which keys, all different, a task has not met before; with many it starts anew."""

    def __init__(self):
        self.met = np.empty(0, np.uint64)

    def __call__(self, key: np.ndarray) -> np.ndarray:
        new = ~np.isin(key, self.met)
        self.met = np.concatenate((self.met, key[new])) if len(self.met) < HELD else key
        return new


def _words(texts: list[str], langs: list[str]) -> tuple[np.ndarray, ...]:
    """The number of each token, and for each number the word, its language and key; tokens between pieces have the key 0."""
    tokens, size = [], []
    for t in texts:
        words = t.encode().lower().translate(_PIECES).replace(_GAP, b" \xff ").split()
        tokens += words
        tokens.append(_GAP)
        size.append(len(words) + 1)
    word, words = pd.factorize(np.fromiter(tokens, object, len(tokens)))
    lang, names = pd.factorize(np.array(langs, object))
    number, pair = pd.factorize(word * len(names) + np.repeat(lang, size))
    words, names = words[pair // len(names)], names[pair % len(names)]
    key = shingles.mixed(pd.util.hash_array(words, categorize=False) + shingles.mixed(pd.util.hash_array(names, categorize=False)))
    return number, words, names, np.where(words == _GAP, np.uint64(0), key | np.uint64(1))


def _word_slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        texts, langs = batch.text.tolist(), batch.lang.tolist()
        for a, b in pretokens.slices(texts, SLICE_CHARS):
            yield _words(texts[a:b], langs[a:b])


def _extended(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """Each slice's relation joined with itself at the next position: position, longer phrase, its first and last part."""
    for batch in batches:
        for at, key, keys in zip(batch["at"], batch["key"], batch["different"]):
            at, key = np.cumsum(_unpack(at, np.uint32)), _unpack(keys, np.uint64)[_unpack(key, np.uint32)]
            i = np.flatnonzero(np.diff(at) == 1)
            yield at[i], shingles.mixed(shingles.mixed(key[i]) + key[i + 1]), key[i], key[i + 1]


def _relation(at: np.ndarray, key: np.ndarray) -> dict:
    """A stored row: positions, and for each the number of its key among the different ones."""
    number, keys = pd.factorize(key)
    return {"at": [_pack(_steps(at.astype(np.uint32)))], "key": [_pack(number.astype(np.uint32))], "different": [_pack(keys)]}


def _buckets(key: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sorted keys fall in by their leading bits, and where each begins."""
    bucket = (key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    return bucket[starts].astype(np.int64), starts


def _counted(keys: Iterator[np.ndarray], buckets: int) -> Iterator[pd.DataFrame]:
    """Counts of equal keys, sorted and cut into buckets by their leading bits."""
    def counted() -> pd.DataFrame:
        every = np.concatenate(held)
        held.clear()
        every.sort()  # in place: a task holds the keys once
        first = np.flatnonzero(np.diff(every, prepend=~every[:1]))
        key, n = every[first], np.diff(first, append=len(every))
        bucket, starts = _buckets(key, buckets)
        return pd.DataFrame({"bucket": bucket, "keys": [_pack(_steps(x)) for x in np.split(key, starts[1:])],
                             "counts": [_pack(x.astype(np.uint32)) for x in np.split(n, starts[1:])]})

    held, size = [], 0
    for key in keys:
        held.append(key)
        size += len(key)
        if size > HELD:
            yield counted()
            size = 0
    if size:
        yield counted()


def _frequent(partial: DataFrame, folder: str) -> DataFrame:
    """Keys counted at least ``LEAST_COUNT`` times over all texts, stored: key and n."""
    def total(group: pd.DataFrame) -> pd.DataFrame:
        key = np.concatenate([np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in group["keys"]])
        n = np.concatenate([_unpack(x, np.uint32) for x in group["counts"]])
        order = np.argsort(key)
        key = key[order]
        starts = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        n = np.add.reduceat(n[order], starts, dtype=np.int64)
        kept = n >= LEAST_COUNT
        return pd.DataFrame({"key": key[starts][kept].view(np.int64), "n": n[kept]})

    return _stored(partial.groupBy("bucket").applyInPandas(total, "key long, n long"), folder)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _filter(frequent: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Tells which keys may be frequent, by one bit for each of their prefixes; its size is bounded by ``FILTER_BITS``."""
    bits = min(FILTER_BITS, max(12, frequent.count().bit_length() + 5))
    prefixes = frequent.select(F.shiftrightunsigned("key", 64 - bits).alias("prefix"))
    rows = prefixes.groupBy(F.shiftright("prefix", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(prefix & 63))")).alias("bits")).toPandas()
    words = np.zeros(1 << (bits - 6), np.uint64)
    words[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    shared = frequent.sparkSession.sparkContext.broadcast(words)

    def passes(key: np.ndarray) -> np.ndarray:
        prefix = key >> np.uint64(64 - bits)
        return (shared.value[(prefix >> np.uint64(6)).astype(np.int64)] >> (prefix & np.uint64(63)) & np.uint64(1)).astype(bool)

    return passes


def _lists(arrays: dict[str, np.ndarray]) -> dict:
    return {name: [x.view(np.int64) if x.dtype == np.uint64 else x] for name, x in arrays.items()}


def _word_occurrences(texts: DataFrame, frequent: DataFrame, folder: str) -> DataFrame:
    """The relation of frequent words, with each slice's words by key and number of words by language."""
    passes = _filter(frequent)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fresh = _Fresh()
        for number, words, langs, key in _word_slices(batches):
            kept = (key != 0) & passes(key)
            at = np.flatnonzero(kept[number])
            lang, names = pd.factorize(langs)
            totals = np.bincount(lang, np.bincount(number, minlength=len(key)) * (key != 0)).astype(np.int64)
            relation = _relation(at, key[number[at]])
            kept[kept] = fresh(key[kept])
            yield pd.DataFrame({**relation, **_lists({
                "found": key[kept], "words": np.array([w.decode() for w in words[kept]], object), "langs": langs[kept],
                "all_langs": names, "totals": totals})})

    return _stored(texts.mapInPandas(find, _WORDS), folder)


def _phrase_occurrences(shorter: DataFrame, frequent: DataFrame, buckets: int, folder: str) -> DataFrame:
    """The relation of frequent phrases one word longer; further rows have each task's phrases with the keys of both parts."""
    passes = _filter(frequent)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fresh = _Fresh()
        for at, key, first, rest in _extended(batches):
            kept = passes(key)
            at, key = at[kept], key[kept]
            yield pd.DataFrame({**_relation(at, key), "bucket": None, "keys": None, "firsts": None, "rests": None})
            found, i = np.unique(key, return_index=True)
            new = fresh(found)
            found, i = found[new], i[new]
            bucket, starts = _buckets(found, buckets)
            split = lambda x: [_pack(part) for part in np.split(x, starts[1:])] if len(x) else []
            yield pd.DataFrame({"at": None, "key": None, "different": None, "bucket": bucket, "keys": split(found),
                                "firsts": split(first[kept][i]), "rests": split(rest[kept][i])})

    return _stored(shorter.mapInPandas(find, _PHRASES), folder)


def _parts(relation: DataFrame) -> DataFrame:
    """Each phrase of a relation once, with the keys of its first and last part: key, first and rest."""
    def different(group: pd.DataFrame) -> pd.DataFrame:
        key, first, rest = (np.concatenate([_unpack(x, np.int64) for x in group[c]]) for c in ("keys", "firsts", "rests"))
        key, i = np.unique(key, return_index=True)
        return pd.DataFrame({"key": key, "first": first[i], "rest": rest[i]})

    return (relation.where("bucket is not null").select("bucket", "keys", "firsts", "rests")
            .groupBy("bucket").applyInPandas(different, "key long, first long, rest long"))


def frequent_phrases(docs: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of the phrases of 1 to 5 words that occur at least 100 times in their language, and n of all words by lang.

    A table has key, lang, phrase, last (its last word), n, and the counts of
    its parts when it is cut after 1, 2, ... words: ``firsts`` and ``rests``.  In all
    but the first, first and rest are the keys of the phrase without its last
    and without its first word.
    """
    folder = new_run_dir(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _counted((key[number[key[number] != 0]] for number, _, _, key in _word_slices(batches)), buckets)

    def count_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _counted((key for _, key, _, _ in _extended(batches)), buckets)

    frequent = _frequent(texts.mapInPandas(count_words, _COUNTS), f"{folder}/counts1")
    relation = _word_occurrences(texts, frequent, f"{folder}/occurrences1")
    totals = relation.select(F.explode(F.arrays_zip("all_langs", "totals")).alias("x")).groupBy(
        F.col("x.all_langs").alias("lang")).agg(F.sum("x.totals").alias("total"))
    names = relation.select(F.explode(F.arrays_zip("found", "words", "langs")).alias("x")).select(
        F.col("x.found").alias("key"), F.col("x.langs").alias("lang"), F.col("x.words").alias("phrase")).dropDuplicates(["key"])
    none = F.expr("cast(array() as array<long>)")
    tables = [_stored(frequent.join(names, "key").select(
        "key", "lang", "phrase", F.col("phrase").alias("last"), "n", none.alias("firsts"), none.alias("rests")), f"{folder}/phrases1")]
    for k in range(2, MAX_WORDS + 1):
        occurrences = relation.where("at is not null").select("at", "key", "different")
        frequent = _frequent(occurrences.mapInPandas(count_phrases, _COUNTS), f"{folder}/counts{k}")
        relation = _phrase_occurrences(occurrences, frequent, buckets, f"{folder}/occurrences{k}")
        shorter = tables[-1].select("key", "lang", "phrase", "last", "n", "firsts", "rests")
        a, b = shorter.alias("a"), shorter.alias("b")
        found = frequent.join(_parts(relation), "key").alias("p").join(a, F.col("first") == F.col("a.key")).join(b, F.col("rest") == F.col("b.key"))
        tables.append(_stored(found.select(
            "p.key", "first", "rest", "a.lang", F.concat_ws(" ", "a.phrase", "b.last").alias("phrase"), "b.last", "p.n",
            F.array_append("a.firsts", F.col("a.n")).alias("firsts"), F.array_prepend("b.rests", F.col("b.n")).alias("rests")),
            f"{folder}/phrases{k}"))
    return tables, totals


def scored(phrases: DataFrame) -> DataFrame:
    """Add ``cut``, with score, l and r of the cut where each phrase is weakest, to lang, phrase, a, n, firsts and rests.

    Decimals hold the products, which may pass 64 bits.
    """
    return phrases.withColumn("cut", F.array_min(F.expr("""transform(arrays_zip(firsts, rests), (x, i) -> struct(
        cast(1000 * cast(a as decimal(38, 0)) * n div (cast(x.firsts as decimal(38, 0)) * x.rests) as long) as score,
        i, x.firsts as l, x.rests as r))""")))


def collocations(docs: DataFrame) -> DataFrame:
    """The best phrases of 2 to 5 words in each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang; other columns are left out.  ASCII capitals
    count as small letters.  a is the phrase's count, n that of all words of the language.
    The score compares a with the counts l and r of the two parts where the
    phrase is weakest: 1000 * a * n / (l * r), rounded down; of equal cuts the first
    counts.  A phrase that never occurs outside a longer one is left out.
    Of each language the 2000 best are returned, equal ones by count and then
    phrase.  A null text has no words, a null lang counts as ``und``, and repeated
    rows count as often as they occur.
    """
    tables, totals = frequent_phrases(docs)
    kept = []
    for phrases, longer in zip(tables[1:], tables[2:] + [None]):
        if longer is not None:
            inside = longer.select(F.explode(F.array("first", "rest")).alias("key"), "n")
            phrases = phrases.join(inside, ["key", "n"], "left_anti")
        kept.append(phrases.select("lang", "phrase", F.col("n").alias("a"), "firsts", "rests"))
    found = kept[0]
    for more in kept[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored(found.join(totals, "lang").withColumnRenamed("total", "n"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= TOP).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
