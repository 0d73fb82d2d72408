"""Token counts of whole texts, without a shuffle of their pieces.

A text's token count is the sum of the counts of its pieces (words with their
leading space, numbers, runs of punctuation or white space).  Two tiers supply
those: a compact table of the corpus' most frequent pieces, which every task
gets by broadcast, and, for the others, the tokenizer itself behind a cache in
each Python worker.  The table comes from a frequent-items sketch over all
texts; it decides only how fast a piece is counted, never the count.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

from trackmart.llm import pretokens

#: Strings whose pieces make up the broadcast table; at some 30 bytes each it stays far below 1 MB.
TABLE_SIZE = 4096
#: Strings that the sketch tracks in each task.
SKETCH_SIZE = 16384
#: Sketches that one task merges, at each of two levels.
MERGE_GROUPS = 256
#: Pieces that a worker's cache holds before it starts anew.
CACHE_SIZE = 400_000


def frequent_pieces(docs: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """Pieces of the most frequent space-separated strings, by mergeable sketches of bounded size over all texts."""
    strings = docs.select(F.explode(F.split("text", " ")).alias("string")).where(F.length("string") < 32)
    sketches = strings.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(string, {SKETCH_SIZE})").alias("sketch"))
    # Grouped by a constant, partitions without rows take no part in the merge.
    top = sketches.groupBy(F.lit("all").alias("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {SKETCH_SIZE}), {size})").alias("top")).first()
    return sorted({piece for x in (top.top if top else ()) for piece in pretokens.split(" " + x.item)})


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str, frequent: tuple[tuple[str, int], ...]):
    """A function from text to token count, kept by the worker between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = [x["content"] for x in json.loads(tokenizer_json).get("added_tokens", [])]
    cut = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
    table, cache = dict(frequent), {}

    class Lengths(dict):
        """Frequent pieces first; a miss is encoded once and then cached."""

        def __missing__(self, piece: str) -> int:
            n = cache.get(piece)
            if n is None:
                if len(cache) >= CACHE_SIZE:
                    cache.clear()
                n = len(tokenizer.encode(piece, add_special_tokens=False).ids)
                if len(piece) < 64:
                    cache[piece] = n
            return n

    lengths = Lengths(table).__getitem__

    def count(text: str) -> int:
        # An added token's string is one token wherever it stands, as the tokenizer reads it by default.
        parts = cut.split(text) if cut else [text]
        return len(parts) - 1 + sum(sum(map(lengths, pretokens.split(part))) for part in parts)

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, max_tokens: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and over_limit (more than ``max_tokens``).

    ``tokenizer_file`` is a byte-level BPE vocabulary of the ``tokenizers``
    library whose added tokens take no neighbouring white space.  A null text
    counts as empty (0 bytes, 0 tokens); repeated rows give repeated rows;
    other columns are ignored; an empty table gives an empty one.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    frequent = tuple((p, len(tokenizer.encode(p, add_special_tokens=False).ids)) for p in frequent_pieces(docs))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, frequent))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(*shared.value)
        for texts in batches:
            yield pd.Series([count(x) for x in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
