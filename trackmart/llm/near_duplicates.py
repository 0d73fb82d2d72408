"""Near-duplicate documents: groups linked by the similarity of their shingle sets.

Each text's set of five-word shingles is summarised by SetSketch registers:
for each register the smallest of the shingles' exponentially distributed
hashes, kept as a whole power of a base close to 1.  Sets that agree in a band
of three registers become candidates; the likelihood of all their registers
estimates the similarity and drops hopeless pairs; the others are confirmed on
their full sets.

Within a band's bucket, all members are first compared with one leader, which
takes few comparisons even for thousands of copies.  Those left outside the
bucket's largest group meet one more of its members, and what is still apart
then is compared in full, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from trackmart.llm import pretokens, shingles
from trackmart.sources.storage import ensure_checkpoint_dir, new_run_dir

#: Two sets at the least similarity share a band with a probability of 0.999994.
BANDS, ROWS = 22, 3
REGISTERS = BANDS * ROWS
#: Base and rate of the registers' exponential scale; the values fit 16 bits.
BASE, RATE = 1.001, 20.0
#: Estimates this far below the threshold, five standard errors, rule a pair out.
MARGIN = 0.27
#: Members that one task compares with a leader.
MEMBERS = 500
#: Members on each side of a block of full comparisons.
BLOCK = 250
_SALTS = shingles.mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each non-empty set; the larger of two registers is that of the union."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    every = np.concatenate(sets)
    least = np.stack([np.minimum.reduceat(shingles.mixed(every ^ salt), starts) for salt in _SALTS], 1)
    exponential = -np.log1p(-(least.astype(float) + 1) / 2.0**64.001) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("<u2")


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity, given rows of registers and the sizes of the sets."""
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    above, below = (a > b).sum(1), (a < b).sum(1)
    same = REGISTERS - above - below

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = (-np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j))
        return above * np.log(p) + below * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):  # the likelihood has one peak
        third = (high - low) / 3
        left = likelihood(low + third) > likelihood(high - third)
        low, high = np.where(left, low, low + third), np.where(left, high - third, high)
    return (low + high) / 2


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch.text.tolist()
        for a, b in pretokens.slices(texts, 1_000_000):
            sets = shingles.sets(texts[a:b])
            full = [s for s in sets if len(s)]
            rows = iter(registers(full) if full else ())
            out = batch.iloc[a:b][["doc_id", "text_hash"]].copy()
            out["n_shingles"] = [len(s) for s in sets]
            out["set"] = [s.sum().tobytes() + shingles.mixed(s).sum().tobytes() if len(s) else None for s in sets]
            out["registers"] = [next(rows).tobytes() if len(s) else None for s in sets]
            yield out


def _hopeful(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series, least: pd.Series) -> pd.Series:
    x, y = (np.frombuffer(b"".join(s), "<u2").reshape(-1, REGISTERS) for s in (a, b))
    return pd.Series(similarity(x, y, n_a.to_numpy(float), n_b.to_numpy(float)) >= least.to_numpy() - MARGIN)


def _confirm(percent: int):
    """Compare each leader, which comes first, with the members after it."""
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = leader = None
        for batch in batches:
            texts, links = batch.text.tolist(), []
            for a, b in pretokens.slices(texts):
                part = batch.iloc[a:b]
                for own, l, salt, m in zip(shingles.sets(texts[a:b]), part.leader, part.salt, part.member):
                    if (l, salt) != group:
                        group, leader = (l, salt), own  # sorted so that the leader's own row is the first
                    elif m != l:
                        common = np.isin(own, leader, assume_unique=True).sum()
                        if 100 * common >= percent * (len(own) + len(leader) - common):
                            links.append((l, m))
            yield pd.DataFrame(links, columns=["a", "b"])
    return confirm


def _alike(percent: int):
    """Rows (main, set) of each block that may be similar enough to one on the block's other side."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in chain(batches, [None]):
            rows = pd.concat([x for x in (rest, batch) if x is not None], ignore_index=True)
            if not len(rows):
                continue
            block = pd.factorize(rows.main)[0], rows.outer.to_numpy(), rows.inner.to_numpy()
            starts = np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in block], 0)))
            done = len(rows) if batch is None else starts[-1]  # the last block may go on in the next batch
            rest = rows.iloc[done:]
            if not done:
                continue
            label, outsider, n = pd.factorize(rows.label)[0], rows.outsider.to_numpy(), rows.n_shingles.to_numpy(float)
            values = np.frombuffer(b"".join(rows.registers), "<u2").reshape(-1, REGISTERS)
            left, right, size = [], [], 0
            starts = np.append(starts[starts < done], done)
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                x, y = (start + np.flatnonzero(outsider[start:end] == side) for side in (True, False))
                i, j = np.repeat(x, len(y)), np.tile(y, len(x))
                near = (label[i] != label[j]) & (100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j]))
                left.append(i[near])
                right.append(j[near])
                size += len(left[-1])
                if size > BLOCK * BLOCK or end == done:
                    i, j = np.concatenate(left), np.concatenate(right)
                    if len(i):
                        near = similarity(values[i], values[j], n[i], n[j]) >= percent / 100 - MARGIN
                        yield rows.loc[np.union1d(i[near], j[near]), ["main", "set"]]
                    left, right, size = [], [], 0
    return find


def _linked(percent: int):
    """One link (a, b) of each outsider in a block to every group that it is similar enough to."""
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.text.tolist()
        sets = [s for a, b in pretokens.slices(texts) for s in shingles.sets(texts[a:b])]
        left, right = np.flatnonzero(rows.outsider), np.flatnonzero(~rows.outsider)
        if not len(left) or not len(right):
            return pd.DataFrame(columns=["a", "b"])
        shared = np.intersect1d(np.concatenate([sets[i] for i in left]), np.concatenate([sets[i] for i in right]))
        common = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, len(shared), 8192):  # intersections as products of 0-1 matrices, some shingles at a time
            part = shared[at:at + 8192]
            x, y = (np.stack([np.isin(part, sets[i], assume_unique=True) for i in side]).astype(np.float32) for side in (left, right))
            common += x @ y.T
        n, label, names = np.array([len(s) for s in sets]), rows.label.to_numpy(), rows.set.to_numpy()
        near = 100 * common >= percent * (n[left][:, None] + n[right] - common)
        links = pd.DataFrame([(names[left[i]], names[right[j]], label[right[j]]) for i, j in zip(*np.nonzero(near))
                              if label[left[i]] != label[right[j]]], columns=["a", "b", "label"])
        return links.drop_duplicates(["a", "label"])[["a", "b"]]
    return find


class _Run:
    """One search; its tables lie in a new folder below ``spark.checkpoint.dir``."""

    def __init__(self, docs: DataFrame, percent: int):
        self.spark, self.percent, self.parts = docs.sparkSession, percent, 0
        self.folder = new_run_dir(self.spark, "near_duplicates")
        ensure_checkpoint_dir(self.spark)
        self.docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))

    def stored(self, df: DataFrame) -> DataFrame:
        self.parts += 1
        df.write.parquet(f"{self.folder}/{self.parts}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.parts}")

    def links(self, pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """The pairs (a, b) of sets that are similar enough, by estimate and then by their full sets."""
        n = nodes.select("set", "registers", "n_shingles")
        hopeful = F.pandas_udf(_hopeful, "boolean")
        p = (pairs.distinct().join(n.toDF("a", "ra", "na"), "a").join(n.toDF("b", "rb", "nb"), "b")
             .where(100 * F.least("na", "nb") >= self.percent * F.greatest("na", "nb"))
             .where(hopeful("ra", "rb", "na", "nb", F.lit(self.percent / 100))).select(F.col("a").alias("leader"), F.col("b").alias("member")))
        p = self.stored(p)
        salts = p.groupBy("leader").agg(F.ceil(F.count("member") / MEMBERS).cast("int").alias("salts"))
        members = p.join(salts, "leader").select("leader", F.pmod(F.xxhash64("member"), F.col("salts")).cast("int").alias("salt"), "member")
        leaders = salts.select("leader", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), F.col("leader").alias("member"))
        rows = members.unionByName(leaders).join(texts.withColumnRenamed("set", "member"), "member").repartition("leader", "salt")
        return self.stored(rows.select("leader", "salt", "member", "text").sortWithinPartitions("leader", "salt", F.col("member") != F.col("leader"))
                           .mapInPandas(_confirm(self.percent), "a binary, b binary"))

    def groups(self, links: DataFrame) -> DataFrame:
        """(set, label) for every linked set: the smallest set of those reachable from it."""
        both = self.stored(links.union(links.select("b", "a")).distinct())
        labels = self.stored(both.groupBy(F.col("a").alias("set")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
        while True:
            near = both.join(labels.withColumnRenamed("set", "b"), "b").groupBy(F.col("a").alias("set")).agg(F.min("label").alias("near"))
            nxt = labels.join(near, "set").select("set", F.col("label").alias("old"), F.least("label", "near").alias("via"))
            nxt = nxt.join(labels.toDF("via", "far"), "via").select("set", "old", F.least("via", "far").alias("label"))
            nxt = self.stored(nxt)
            labels = nxt.select("set", "label")
            if nxt.where("label != old").isEmpty():
                return labels

    def apart(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """The members (bucket, set, label) of buckets with several groups, beside the largest one."""
        now = members.select("bucket", "set").join(labels, "set", "left").select("bucket", "set", F.coalesce("label", "set").alias("label"))
        largest = now.groupBy("bucket", "label").count().groupBy("bucket").agg(
            F.max_by("label", "count").alias("main"), F.count("label").alias("labels")).where("labels > 1").drop("labels")
        return self.stored(now.join(largest, "bucket"))

    def blocks(self, members: DataFrame, *columns: str) -> DataFrame:
        """Each largest group's outsiders, in blocks against all that shares a bucket with the group."""
        sizes = members.groupBy("main").agg(*(F.ceil(F.count(x) / BLOCK).cast("int").alias(name) for name, x in (
            ("outers", F.when(F.col("label") != F.col("main"), 1)), ("inners", F.lit(1)))))
        m = members.join(sizes.where("outers > 0"), "main").withColumn("hash", F.xxhash64("set"))
        sides = []
        for outsider, own, other in ((True, "outer", "inner"), (False, "inner", "outer")):
            side = m.where("label != main") if outsider else m
            sides.append(side.withColumn(own, F.pmod("hash", f"{own}s").cast("int")).withColumn(
                other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).select(
                "main", "outer", "inner", F.lit(outsider).alias("outsider"), "set", "label", *columns))
        return sides[0].union(sides[1])


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets' intersection is at least
    ``percent`` % of their union.  ``component_id`` is the smallest doc_id that
    links lead to, and that document is kept.  Null texts, empty ones and those
    without words are linked with nothing.  Repeated rows share their result;
    null doc_ids rank last.
    """
    run = _Run(docs, percent)
    found = run.stored(run.docs.mapInPandas(_summaries, "doc_id long, text_hash long, n_shingles long, set binary, registers binary"))
    nodes = run.stored(found.where("set is not null").groupBy("set").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("holder"), F.min("doc_id").alias("first_id"),
        F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles")))
    band = F.posexplode(F.array(*(F.xxhash64(F.substring("registers", 2 * ROWS * i + 1, 2 * ROWS), F.lit(i)) for i in range(BANDS))))
    members = nodes.select("set", band.alias("band", "bucket")).select("set", "bucket")
    shared = members.groupBy("bucket").agg(F.min("set").alias("leader"), F.count("set").alias("n")).where("n > 1")
    members = run.stored(members.join(shared, "bucket").select("bucket", "set", "leader"))
    holders = members.select("set").distinct().join(nodes, "set").select("set", "holder.*")
    texts = run.stored(run.docs.join(holders, (run.docs.doc_id.eqNullSafe(holders.doc_id)) & (run.docs.text_hash == holders.text_hash))
                       .select("set", "text").dropDuplicates(["set"]))

    links = run.links(members.where("set != leader").select(F.col("leader").alias("a"), F.col("set").alias("b")), nodes, texts)
    labels = run.groups(links)
    members = run.apart(members, labels)
    lead = members.where("label = main").groupBy("bucket").agg(F.min_by("set", F.xxhash64("set", "bucket")).alias("a"))
    links = run.stored(links.union(run.links(members.where("label != main").join(lead, "bucket").select("a", F.col("set").alias("b")), nodes, texts)))
    labels = run.groups(links)

    members = run.stored(run.apart(members, labels).select("main", "set", "label").distinct())
    key = ["main", "outer", "inner"]
    near = run.blocks(members.join(nodes.select("set", "registers", "n_shingles"), "set"), "registers", "n_shingles")
    near = near.repartition(*key).sortWithinPartitions(*key).mapInPandas(_alike(percent), "main binary, set binary")
    members = run.stored(members.join(near.distinct(), ["main", "set"]))
    last = run.stored(run.blocks(members.join(texts, "set"), "text").groupBy(*key).applyInPandas(_linked(percent), "a binary, b binary"))
    if not last.isEmpty():
        labels = run.groups(links.union(last))
    grouped = nodes.select("set", "first_id").join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    result = found.join(grouped.join(smallest, "label").select("set", "component_id"), "set", "left")
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def first_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents of which no near-duplicate with a smaller doc_id exists, once each."""
    kept = near_duplicates(docs, percent).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi").dropDuplicates(["doc_id", "text"])
