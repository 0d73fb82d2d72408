"""SimHash fingerprints of texts, and the search for fingerprints within a Hamming radius.

Every distinct word of a text votes with its length on each bit of the text's
fingerprint: for a 1 if the word's hash has that bit, else for a 0.  Texts with
many words in common thus agree in most bits, and the share of agreeing bits
tells how alike they are.  All steps are Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from trackmart.llm.words import WORD
from trackmart.sources.storage import new_run_dir

BITS = 128
#: One long sums the votes on two bits, in its upper and its lower half; a text's votes stay below 2^31.
_HALVES = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, ``BITS`` bits in hexadecimal digits, one row per distinct keys.

    A text without words, or null, has a fingerprint of zeros.  If ``texts`` is
    partitioned by some of the keys, nothing is shuffled.
    """
    words = texts.select(*keys, F.explode_outer(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))).alias("word"))
    words = words.select(*keys, F.length("word").cast("long").alias("weight"),
                         *(F.xxhash64("word", F.lit(n)).alias(f"hash{n}") for n in range(BITS // 64)))
    votes = words.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *(F.sum(F.shiftrightunsigned(f"hash{n}", i).bitwiseAND(F.lit(_HALVES)) * F.col("weight")).alias(f"votes{n}_{i}")
          for n in range(BITS // 64) for i in range(32)))

    def digits(vote) -> Column:
        """Eight digits: the bits that more than half of the weight voted for."""
        bits = (F.when(2 * vote(i) > F.col("weight"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(32))
        return F.lower(F.lpad(F.hex(sum(bits, F.lit(0).cast("long"))), 8, "0"))

    parts = []
    for n in range(BITS // 64):
        parts.append(digits(lambda i, n=n: F.shiftrightunsigned(f"votes{n}_{i}", 32)))
        parts.append(digits(lambda i, n=n: F.col(f"votes{n}_{i}").bitwiseAND(F.lit(0xFFFFFFFF))))
    return votes.select(*keys, F.concat(*parts).alias("fingerprint"))


def distance(a: str, b: str) -> Column:
    """The number of bits in which two fingerprint columns differ."""
    part = "bit_count(cast(conv(substring({0}, {1}, 8), 16, 10) as bigint) ^ cast(conv(substring({2}, {1}, 8), 16, 10) as bigint))"
    return F.expr(" + ".join(part.format(a, at, b) for at in range(1, BITS // 4, 8)))


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (fingerprint, found) of a distinct query and a distinct indexed one at most ``radius`` bits apart.

    Two such fingerprints agree in at least one of ``radius`` + 1 blocks of
    bits.  Each side is therefore listed in one table per block, with that block
    as its key, and only equal keys are compared.  ``radius`` + 1 must divide
    the number of hexadecimal digits.
    """
    n = BITS // 4 // (radius + 1)
    if n * (radius + 1) != BITS // 4:
        raise ValueError(f"radius + 1 must divide {BITS // 4}")

    def tables(df: DataFrame, name: str) -> DataFrame:
        blocks = F.array(*(F.concat(F.lit(f"{i}:"), F.substring("fingerprint", i * n + 1, n)) for i in range(radius + 1)))
        return df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(blocks).alias("block"))

    return (tables(queries, "fingerprint").join(tables(index, "found"), "block")
            .where(distance("fingerprint", "found") <= radius).select("fingerprint", "found").distinct())


def with_matches(found: DataFrame, every: int = 20, radius: int = 3) -> DataFrame:
    """Add ``matches``: the other distinct fingerprints at most ``radius`` bits from the row's, sorted.

    Only rows whose doc_id is divisible by ``every`` are looked up, among the
    fingerprints of all rows; the others have null.
    """
    path = f"{new_run_dir(found.sparkSession, 'fingerprints')}/0"
    found.write.parquet(path)
    found = found.sparkSession.read.schema(found.schema).parquet(path)
    asked = F.coalesce(F.col("doc_id") % every == 0, F.lit(False))
    near = within_radius(found.where(asked), found, radius).where("fingerprint != found")
    near = near.groupBy("fingerprint").agg(F.array_sort(F.collect_list("found")).alias("matches"))
    matches = F.when(asked, F.coalesce("matches", F.array().cast("array<string>")))
    return found.join(near, "fingerprint", "left").select(*found.columns, matches.alias("matches"))


def _block(bounds: list[int]) -> Column:
    """The number of ``bounds`` below doc_id, looked up in two steps."""
    width = max(1, round(len(bounds) ** 0.5))
    chunks = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    ends = F.array(*(F.lit(c[-1]) for c in chunks))

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda b: b < F.col("doc_id")))

    chunk = below(ends)
    return chunk * width + below(F.get(F.array(*(F.array(*map(F.lit, c)) for c in chunks)), chunk))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of an edited text and of the next document.

    The next document is the one with the next smaller doc_id; the one with the
    largest follows the last.  The edited text has its last floor(n / 2) code
    points replaced by as many from the start of the next document's text, or by
    all of it if it is shorter.  ``near_edited`` and ``near_next`` are the shares
    of equal bits.  Null texts count as empty.  Documents with one doc_id stand
    in the order of their texts' hashes, those with a null doc_id come last.

    Ranges of doc_id are laid out over the cluster; the first document of each
    also goes, as a guest, to the range that it follows.
    """
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks + 1)], 100 * blocks)).first()[0]
    bounds = sorted(set(bounds or [0]))
    place = "named_struct('block', {}, 'guest', {})".format
    top = F.array(*map(F.lit, bounds))
    d = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(_block(bounds), F.lit(0)).alias("block"))
    d = d.withColumn("places", F.when(F.get(top, F.col("block")) == F.col("doc_id"), F.expr(
        f"array({place('block', 'false')}, {place(f'(block + 1) % {len(bounds)}', 'true')})")).otherwise(F.expr(f"array({place('block', 'false')})")))
    d = d.select("doc_id", "text", F.xxhash64("text").alias("tie"), F.inline("places"))
    order = Window.partitionBy("block").orderBy("guest", F.col("doc_id").desc_nulls_last(), "tie")
    d = d.withColumn("place", F.row_number().over(order)).withColumn("next", F.coalesce(F.lead("text").over(order), F.lit("")))
    d = d.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.expr("concat(left(text, n_chars - n_chars div 2), left(next, n_chars div 2))"))
    keys = ["block", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    texts = d.withColumn("edited_sha256", F.sha2("edited", 256)).select(*keys, F.posexplode(F.array("text", "edited")).alias("version", "text"))
    f = fingerprints(texts, [*keys, "version"]).groupBy(*keys).agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"))
    f = f.withColumn("next_fingerprint", F.coalesce(F.lead("fingerprint").over(Window.partitionBy("block").orderBy("place")), F.lit("0" * (BITS // 4))))
    return f.where(~F.col("guest")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        (1 - distance("fingerprint", "edited_fingerprint") / BITS).alias("near_edited"),
        (1 - distance("fingerprint", "next_fingerprint") / BITS).alias("near_next"))
