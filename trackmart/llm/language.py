"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its subwords, the runs of 2, 3 and 4
characters within its words, hashed into a fixed number of buckets.  A linear
softmax on that average gives the language.  Both are trained by stochastic
gradient descent on a bounded number of labelled texts; a part that is held back
sets the temperature of the scores and the score below which a text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from trackmart.llm import pretokens

BUCKETS, DIMENSIONS, EPOCHS = 1 << 15, 16, 5
#: Labelled texts of each language that training takes, on average; whole texts, chosen by hash.
TEXTS_PER_LANGUAGE = 400
#: Share of right predictions that the accepted texts shall reach.
ACCURACY = 0.99
UNKNOWN = "und"
_PAD = "   "
_others = re.compile(r"[\W\d_]+").sub


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords, a row for each length, and where each text starts and ends in them."""
    clean = [" " + _others(" ", t.lower()) + " " + _PAD for t in texts]
    c = np.frombuffer("".join(clean).encode("utf-32-le"), "<u4").astype(np.uint32)
    ends = np.cumsum([len(t) for t in clean])
    h, rows = c * np.uint32(0x9E3779B1), []
    for n in (1, 2, 3):
        h = (h[:-1] ^ (h[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + c[n:]
        rows.append(((h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE3D) >> np.uint32(17))[:len(c) - 3])
    return np.stack(rows), np.stack((np.append(0, ends[:-1]), ends - len(_PAD)), 1)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's distinct buckets and their shares."""
    for batch in batches:
        rows = []
        for lang, text in zip(batch.lang, batch.text):
            buckets, ((a, b),) = subwords([text])
            found, n = np.unique(buckets[:, a:b], return_counts=True)
            rows.append((lang, found.astype("<u2").tobytes(), (n / n.sum()).astype("<f4").tobytes()))
        yield pd.DataFrame(rows, columns=["lang", "buckets", "shares"])


@dataclass
class Model:
    """``weights`` has each bucket's contribution to the score of each language."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each language, a row for each text."""
        out = []
        for a, b in pretokens.slices(texts, 300_000):
            buckets, spans = subwords(texts[a:b])
            each = self.weights[buckets[0]] + self.weights[buckets[1]] + self.weights[buckets[2]]
            each = np.concatenate((each, np.zeros((4, each.shape[1]), np.float32)))
            out.append(np.add.reduceat(each, spans.ravel())[::2] / (3 * (spans[:, 1] - spans[:, 0]))[:, None])
        return softmax(np.concatenate(out) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(samples: pd.DataFrame, seed: int = 0) -> Model:
    """Fit the model on rows (lang, buckets, shares); every fifth row calibrates it."""
    languages = sorted(samples.lang.unique())
    random = np.random.default_rng(seed)
    x = [(np.frombuffer(b, "<u2"), np.frombuffer(s, "<f4")) for b, s in zip(samples.buckets, samples.shares)]
    y = np.searchsorted(languages, samples.lang)
    order = random.permutation(len(x))
    held, rest = (order[::5], np.delete(order, np.s_[::5])) if len(x) >= 5 else (order, order)
    embedding = random.uniform(-0.5, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(languages)), np.float32)
    for epoch in range(EPOCHS):
        rate = 1 - epoch / EPOCHS
        for i in random.permutation(rest):
            buckets, shares = x[i]
            mean = shares @ embedding[buckets]
            error = softmax(mean @ output)
            error[y[i]] -= 1
            step = output @ error
            output -= rate * np.outer(mean, error)
            # The step of a text's average, scaled up since each subword has but a small share in it.
            embedding[buckets] -= np.outer(rate * 50 * shares, step)
    model = Model(languages, embedding @ output)
    raw = np.stack([x[i][1] @ model.weights[x[i][0]] for i in held])
    loss = {t: -np.log(softmax(raw / t)[np.arange(len(held)), y[held]] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    model.temperature = float(min(loss, key=loss.get))
    p = softmax(raw / model.temperature)
    best = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum((p.argmax(1) == y[held])[best]) / np.arange(1, len(held) + 1)
    enough = np.flatnonzero(right >= ACCURACY)
    model.least_score = float(p.max(1)[best[enough[-1]]]) if len(enough) else 1.0
    return model


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Model | None:
    """Train on about ``per_language`` texts of each lang, chosen by the hash of doc_id; None without labels."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    shares = {r.lang: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.element_at(F.create_map(*(F.lit(v) for pair in shares.items() for v in pair)), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    samples = chosen.select("lang", "text").mapInPandas(_counts, "lang string, buckets binary, shares binary").toPandas()
    if samples.empty:
        return None
    return train(samples.sort_values(["lang", "buckets"], ignore_index=True))


def predict(docs: DataFrame, model: Model | None, *others: Column) -> DataFrame:
    """Per document: doc_id, ``others``, lang_pred, score and accepted.

    Only the text is read.  A null text, or one without a letter, is ``und``
    with a score of 0, as is every text if there is no model.  ``accepted`` is
    false if the score is below the calibrated least score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        p = m.scores(texts.tolist()) if len(texts) else np.empty((0, len(m.languages)))
        return pd.DataFrame({"lang_pred": [m.languages[i] for i in p.argmax(1)], "score": p.max(1).astype(float)})

    kind = "lang_pred string, score double"
    guess = F.pandas_udf(scored, kind)(F.coalesce("text", F.lit(""))) if model else F.lit(None).cast("struct<lang_pred:string,score:double>")
    d = docs.select("doc_id", *others, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), guess.alias("guess"))
    known = F.col("letters") & F.col("guess").isNotNull()
    return d.select(*(c for c in d.columns if c not in ("letters", "guess")),
                    F.when(known, F.col("guess.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(known, F.col("guess.score")).otherwise(0.0).alias("score"),
                    (known & (F.col("guess.score") >= (model.least_score if model else 1.0))).alias("accepted"))
