"""Quality rules: plain limits, and outliers among the texts of a language and source.

Each text is described by a vector of transformed statistics.  For every
language and source the minimum-covariance-determinant estimate finds the
centre and spread of the most compact three quarters of the texts; texts too far
from it by Mahalanobis distance are rejected.  The same is done for whole
languages, and each group's estimate is blended with its language's: the more
texts the group has, the more its own counts.  The concentration steps run as
grouped aggregates over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from trackmart.sources.storage import new_run_dir

#: Share of a group's texts on which its estimate rests, and concentration steps.
CORE, STEPS = 0.75, 4
#: A language's estimate counts in each of its groups like so many texts of the group.
LANGUAGE_TEXTS = 200
#: Standard normal quantile for the cut-off: about one regular text in 30,000 lies beyond.
CUT = 4.0
#: Least standard deviation of each statistic, so that statistics that hardly vary don't reject by trifles.
STATISTICS = {"word_length": 0.08, "symbols": 0.15, "capitals": 0.04, "marks": 0.04, "repeats": 0.2, "lines": 0.25}
_SPACE, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words within three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    ids, distinct = pd.factorize(np.fromiter(words, object, len(words)))
    pairs = pd.factorize(ids[:-2] * len(distinct) + ids[1:-1])[0]
    windows = pd.factorize(pairs * len(distinct) + ids[2:])[0]
    again = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(words) - 2 + i] |= again
    return int(covered.sum())


def statistics(texts: pd.Series) -> pd.DataFrame:
    """The counts of the plain rules and the vector for the estimate, for each text."""
    rows = []
    for text in texts:
        raw = text.encode()
        words, size = raw.split(), len(text) - sum(map(text.count, _SPACE))
        lines = [line for line in text.split("\n") if line.strip(_SPACE)]
        symbols, repeats, again = sum(map(text.count, _SYMBOLS)), repeated_words(words), len(lines) - len(set(lines))
        n = max(len(words), 1)
        letters = np.frombuffer(raw, np.uint8)
        capitals = np.count_nonzero((letters >= 65) & (letters <= 90))
        rows.append((len(words), size, symbols, again, repeats,
                     [float(np.log(max(size, 1) / n)), float(np.log1p(symbols / n)), capitals / max(size, 1),
                      (text.count("!") + text.count("?")) / max(size, 1), repeats / n, again / max(len(lines), 1)]))
    return pd.DataFrame(rows, columns=[*_COUNTS, "x"])


def _distance(x: str = "x", centre: str = "centre", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance; ``inverse`` is the inverse covariance, row by row."""
    p = range(len(STATISTICS))
    off = [F.col(x)[i] - F.col(centre)[i] for i in p]
    return sum((off[i] * off[j] * F.col(inverse)[len(p) * i + j] for i in p for j in p), F.lit(0.0))


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn each group's covariances into the inverse matrix, with the least deviations."""
    p, least = len(STATISTICS), np.square(list(STATISTICS.values()))
    for batch in batches:
        batch["inverse"] = [np.linalg.inv(np.reshape(c, (p, p)) + np.diag(least)).ravel().tolist() for c in batch["covariance"]]
        yield batch


def _blended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and covariance of each group as if ``LANGUAGE_TEXTS`` texts spread like its language had joined it."""
    p = len(STATISTICS)
    for batch in batches:
        rows = []
        for r in batch.itertuples():
            centre, covariance = np.array(r.lang_centre), np.array(r.lang_covariance)
            if r.weight:
                off = np.array(r.centre) - centre
                covariance = r.weight * np.array(r.covariance) + (1 - r.weight) * (covariance + r.weight * np.outer(off, off).ravel())
                centre = centre + r.weight * off
            rows.append((r.name, r.weight, r.lang_half, centre.tolist(), covariance.reshape(p * p).tolist()))
        yield pd.DataFrame(rows, columns=["name", "weight", "lang_half", "centre", "covariance"])


def judge(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the counts, base_failed, kept and distance.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows.  ``kept``: neither that nor an outlier of its group.
    Null texts count as empty; null languages and sources form groups of their
    own.  A language in which all texts are alike rejects none of them.
    """
    spark, p, steps = docs.sparkSession, len(STATISTICS), iter(range(99))
    folder = new_run_dir(spark, "quality")

    def stored(df: DataFrame) -> DataFrame:
        """The rows read from files, whose known size lets Spark broadcast small tables instead of dealing texts by cell."""
        path = f"{folder}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    kind = ", ".join(f"{c} long" for c in _COUNTS) + ", x array<double>"
    name = F.concat_ws("\x00", F.coalesce("lang", F.lit("\x01")), F.coalesce("source", F.lit("\x01")))
    d = docs.select("doc_id", F.coalesce("lang", F.lit("\x01")).alias("lang"), name.alias("name"),
                    F.pandas_udf(statistics, kind)(F.coalesce("text", F.lit(""))).alias("s")).select("doc_id", "lang", "name", "s.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    d = stored(d.withColumn("base_failed", failed))
    good = d.where("not base_failed").select(F.explode(F.array("lang", "name")).alias("cell"), "x")

    middle = good.groupBy("cell").agg(F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(p))).alias("centre"))
    flat = [1 / v**2 if i == j else 0.0 for i, v in enumerate(STATISTICS.values()) for j in range(p)]
    estimate = stored(middle.withColumn("inverse", F.array(*map(F.lit, flat))))
    for _ in range(STEPS):
        near = good.join(estimate, "cell").select("cell", "x", _distance().alias("distance"))
        limit = stored(near.groupBy("cell").agg(F.percentile_approx("distance", CORE).alias("limit"), F.count("*").alias("n")))
        core = near.join(limit, "cell").where("distance <= limit").groupBy("cell").agg(
            F.max("n").alias("n"), F.array(*(F.avg(F.col("x")[i]) for i in range(p))).alias("centre"),
            F.array(*(F.covar_pop(F.col("x")[i], F.col("x")[j]) for i in range(p) for j in range(p))).alias("covariance"))
        estimate = stored(core.mapInPandas(_inverted, "cell string, n long, centre array<double>, covariance array<double>, inverse array<double>"))

    half = F.percentile_approx(_distance(), 0.5)
    languages = good.join(estimate, "cell").groupBy("cell").agg(half.alias("lang_half")).join(estimate, "cell").select(
        F.col("cell").alias("lang"), "lang_half", F.col("centre").alias("lang_centre"), F.col("covariance").alias("lang_covariance"))
    weight = F.coalesce(F.col("n") / (F.col("n") + LANGUAGE_TEXTS), F.lit(0.0)).alias("weight")
    groups = d.select("name", "lang").distinct().join(languages, "lang").join(estimate.withColumnRenamed("cell", "name"), "name", "left")
    kind = "name string, weight double, lang_half double, centre array<double>, covariance array<double>"
    groups = groups.select("name", weight, "lang_half", "lang_centre", "lang_covariance", "centre", "covariance").mapInPandas(_blended, kind)
    groups = stored(groups.mapInPandas(_inverted, f"{kind}, inverse array<double>"))
    # Scale the distances so that their median is that of a chi-square variable with p degrees of freedom.
    spread = 2 / (9 * p)
    median, most = (p * (1 - spread + z * spread**0.5) ** 3 for z in (0.0, CUT))
    own = d.where("not base_failed").join(groups, "name").groupBy("name").agg(half.alias("half"))
    typical = F.coalesce("half", F.lit(0.0)) * F.col("weight") + F.col("lang_half") * (1 - F.col("weight"))
    groups = stored(groups.join(own, "name", "left").select("name", "centre", "inverse", typical.alias("typical")))
    d = d.join(groups, "name", "left").withColumn("distance", _distance() * median / F.greatest("typical", F.lit(median / 4)))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most)
    return d.select("doc_id", *_COUNTS, "base_failed", kept.alias("kept"), F.sqrt("distance").alias("distance"))


def passing(docs: DataFrame) -> DataFrame:
    """The documents, with their own columns, that ``judge`` keeps; rows with one doc_id and text share its verdict."""
    key = F.struct("doc_id", F.xxhash64("text"))
    kept = judge(docs.withColumn("doc_id", key)).where("kept").select(F.col("doc_id").alias("kept_key")).distinct()
    return docs.join(kept, key == F.col("kept_key"), "left_semi")
