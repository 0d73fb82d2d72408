"""Removal of word passages that an earlier document already has.

A window is 13 consecutive words.  Neighbouring windows that share a minimiser,
the smallest hash of three neighbouring words in them, travel as one string to
the minimiser's bucket, so that equal windows always meet.  The windows of a
frequent minimiser, as that of a common phrase in ever new surroundings, go on
by a hash of all their words instead: equal ones still meet, but no bucket has to
take all texts with the phrase.  In its bucket each window gets an exact number,
and the smallest doc_id with that number keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trackmart.llm import pretokens, shingles

WINDOW, MINIMISER = 13, 3
#: Bytes of text for each bucket; a bucket's strings take some three times as much.
BUCKET_BYTES = 3_000_000
#: Strings that a task remembers to have sent.
SENT_SIZE = 200_000
#: Minimisers with more different strings are frequent; an ordinary bucket has some 50,000.
FREQUENT = 10_000
#: Strings that a task counts at a time, and the least of them for which it reports a minimiser.
COUNTED, REPORTED = 2_000_000, 8
_SPANS = "doc_id long, text_hash long, first int, end int"
_FIELDS = ["doc_id", "text_hash", "first", "end"]


def _pack(x: np.ndarray | bytes) -> bytes:
    raw = x if isinstance(x, bytes) else x.tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True)


def _unpack(x: bytes) -> bytes:
    return pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True)


def _runs(words: list[list[bytes]], frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one key: text number, first word, windows, key, hash of the first window.

    The key is the minimiser, or for ``frequent`` ones the hash of the whole window.
    """
    lengths = np.array([len(w) for w in words])
    h = shingles.hashes(words)
    if len(h) < WINDOW:
        return (np.empty(0, int),) * 3 + (np.empty(0, np.uint64),) * 2
    least, width, span = shingles.joined(h, MINIMISER), 1, WINDOW - MINIMISER + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    whole = h
    for step in (1, 2, 4, WINDOW - 8):  # runs of 2, 4, 8 and 13 words
        whole = shingles.mixed(shingles.mixed(whole[:-step]) + whole[step:])
    if len(frequent):
        least = np.where(frequent[np.searchsorted(frequent[:-1], least)] == least, whole, least)
    text = np.repeat(np.arange(len(words)), lengths)
    at = np.flatnonzero(text[:len(least)] == text[WINDOW - 1:])
    new = np.append(True, (np.diff(at) > 1) | (least[at[1:]] != least[at[:-1]]) | (text[at[1:]] != text[at[:-1]]))[:len(at)]
    start = np.flatnonzero(new)
    first = at[start]
    return text[first], first - (np.cumsum(lengths) - lengths)[text[first]], np.diff(np.append(start, len(at))), least[first], whole[first]


def _merged(spans: np.ndarray) -> np.ndarray:
    """Rows (doc_id, text_hash, first, end) with overlapping spans of a text joined."""
    spans = spans[np.lexsort(spans.T[::-1])]
    if not len(spans):
        return spans
    other = np.append(True, (spans[1:, :2] != spans[:-1, :2]).any(1))
    # Spans of one text may lie inside earlier ones: compare with the furthest end so far.
    text = np.cumsum(other)
    reach = np.maximum.accumulate(spans[:, 3] + text * (1 << 32)) - text * (1 << 32)
    start = np.flatnonzero(other | np.append(True, spans[1:, 2] > reach[:-1]))
    out = spans[start]
    out[:, 3] = reach[np.append(start[1:], len(spans)) - 1]
    return out


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (minimiser, strings) with the number of different strings, for each portion of a task's texts."""
    found, size = [], 0

    def counted() -> pd.DataFrame:
        strings, least = (np.concatenate(x) for x in zip(*found))
        values, n = np.unique(least[np.unique(strings, return_index=True)[1]], return_counts=True)
        return pd.DataFrame({"minimiser": values[n >= REPORTED].view(np.int64), "strings": n[n >= REPORTED]})

    for batch in batches:
        texts = batch.text.tolist()
        for a, b in pretokens.slices(texts):
            _, _, windows, least, whole = _runs([t.encode().split() for t in texts[a:b]], np.empty(0, np.uint64))
            found.append((shingles.mixed(whole + windows.astype(np.uint64)), least))
            size += len(least)
            if size > COUNTED:
                yield counted()
                found, size = [], 0
    if found:
        yield counted()


def _frequent(texts: DataFrame) -> np.ndarray:
    """The minimisers of more than ``FREQUENT`` different strings, sorted."""
    counts = texts.mapInPandas(_count, "minimiser long, strings long").groupBy("minimiser").agg(F.sum("strings").alias("strings"))
    rows = counts.where(F.col("strings") > FREQUENT).select("minimiser").collect()
    return np.sort(np.array([r.minimiser for r in rows], np.int64).view(np.uint64))


def _send(buckets: int, frequent: np.ndarray):
    """Rows (bucket, known, spans, words) for the batches of a task.

    A string that the task has already sent for a smaller doc_id is not sent
    again: its words are known to be repeats.  However many copies of a passage
    there are, each task sends it about once.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent: dict[bytes, int] = {}
        for batch in batches:
            batch = batch.sort_values("doc_id")  # the smallest doc_id first, or every copy would be sent
            texts, ids, hashes = batch.text.tolist(), batch.doc_id.to_numpy(), batch.text_hash.to_numpy()
            for a, b in pretokens.slices(texts):
                words = [t.encode().split() for t in texts[a:b]]
                text, first, windows, key, _ = _runs(words, frequent)
                if not len(text):
                    continue
                end = first + windows + WINDOW - 1
                spans = np.stack((ids[a:b][text], hashes[a:b][text], first, end), 1)
                strings, new = [], np.ones(len(text), bool)
                if len(sent) > SENT_SIZE:
                    sent.clear()
                for i, (t, f, e, d) in enumerate(zip(text.tolist(), first.tolist(), end.tolist(), spans[:, 0].tolist())):
                    s = b" ".join(words[t][f:e])
                    if sent.get(s, d) < d:
                        new[i] = False
                    else:
                        sent[s] = d
                    strings.append(s)
                known = _merged(spans[~new])
                rows = [(int(known[0, 0]) % buckets, True, _pack(known), None)] if len(known) else []
                bucket = (key % np.uint64(buckets)).astype(int)
                at = np.flatnonzero(new)
                at = at[np.argsort(bucket[at], kind="stable")]
                for part in np.split(at, np.flatnonzero(np.diff(bucket[at])) + 1):
                    rows.append((int(bucket[part[0]]), False, _pack(spans[part]), _pack(b"\n".join([strings[i] for i in part]))))
                yield pd.DataFrame(rows, columns=["bucket", "known", "spans", "words"])
    return send


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs of numbers, and only for those."""
    return pd.factorize(left * (int(right.max(initial=0)) + 1) + right)[0]


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """The spans of a bucket whose windows a smaller doc_id has too."""
    found = [np.frombuffer(_unpack(x), np.int64).reshape(-1, 4) for x in rows.spans[rows.known]]
    rows = rows[~rows.known]
    if len(rows):
        spans = np.concatenate([np.frombuffer(_unpack(x), np.int64).reshape(-1, 4) for x in rows.spans])
        words = b"\n".join(map(_unpack, rows.words)).split()
        name = pd.factorize(np.fromiter(words, object, len(words)))[0]
        lengths = spans[:, 3] - spans[:, 2]
        for step in (1, 2, 4, WINDOW - 8):  # runs of 2, 4, 8 and 13 words
            name = _named(name[:-step], name[step:])
        string = np.repeat(np.arange(len(spans)), lengths)[:len(name)]
        place = np.arange(len(name)) - (np.cumsum(lengths) - lengths)[string]
        whole = place <= lengths[string] - WINDOW
        name, string, place = name[whole], string[whole], place[whole]
        doc = spans[string, 0]
        smallest = np.full(name.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, name, doc)
        again = doc > smallest[name]
        s = spans[string[again]]
        s[:, 2] += place[again]
        s[:, 3] = s[:, 2] + WINDOW
        found.append(s)
    return pd.DataFrame(_merged(np.concatenate(found)), columns=_FIELDS)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word spans (doc_id, text_hash, first, end) of windows that also start in a document with a smaller doc_id."""
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    d = docs.where("doc_id is not null and text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sent = d.mapInPandas(_send(buckets, _frequent(d.select("text"))), "bucket long, known boolean, spans binary, words binary")
    return sent.groupBy("bucket").applyInPandas(_repeats, _SPANS)


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, removed in zip(texts, spans):
        words = text.encode().split()
        kept = np.ones(len(words), bool)
        for s in removed if removed is not None else ():
            kept[s["first"]:s["end"]] = False
        rows.append((len(words), int((~kept).sum()), b" ".join([w for w, k in zip(words, kept.tolist()) if k]).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and ``kept``, its remaining words joined by spaces.

    A word goes if a window that covers it also starts in a document with a
    smaller doc_id.  Case and punctuation count.  A null text has no words.
    Rows without a doc_id have no place in the order: they keep all words and
    take none from others.  Rows with equal doc_ids take no words from each other.
    """
    spans = repeated_spans(docs).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    cut = F.pandas_udf(_cut, "n_words long, n_removed long, kept string")
    d = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    return d.join(spans, ["doc_id", "text_hash"], "left").select("doc_id", cut("text", "spans").alias("x")).select("doc_id", "x.*")
