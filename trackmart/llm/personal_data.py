"""Personal data in texts: found by patterns, confirmed by checksums, weighed by context.

Each kind has a pattern that proposes spans.  A test on the match confirms it
(number ranges, the Luhn sum of card numbers, mod-97 of bank accounts), and
words just before the match raise its score.  Kinds that a pattern alone cannot
tell from harmless text count only with such words.  All steps are Spark
expressions on one row, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN = ("aggregate(transform(split(reverse({0}), ''), (c, i) -> "
         "int(if(i % 2 = 0, c, translate(c, '0123456789', '0246813579')))), 0, (a, c) -> a + c) % 10 = 0").format(_DIGITS)
_ACCOUNT = "replace(found, ' ', '')"
_MOD97 = ("aggregate(split(concat(substring({0}, 5), left({0}, 4)), ''), 0, (a, c) -> "
          "if(c between '0' and '9', (a * 10 + int(c)) % 97, (a * 100 + ascii(c) - 55) % 97)) = 1").format(_ACCOUNT)

#: kind: (pattern, test of a match named ``found``, words that speak for it, score without and with them).
#: Possessive quantifiers and the look-behinds change no match; they keep long runs from being read again and again.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "true", "mail|write|contact", 0.9, 1.0),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
           r"found rlike '^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'",
           "ip|host|address|server", 0.7, 0.9),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++",
             f"length({_DIGITS}) between 12 and 19 and {_LUHN}", "card|visa|pay|credit", 0.8, 1.0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]",
              f"length({_DIGITS}) between 9 and 15", "phone|tel|call|mobile|fax", 0.8, 1.0),
    "iban": (r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
             _MOD97, "iban|account|bank", 0.9, 1.0),
    "secret": (r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])", "true", "token|secret|key|password", 0.2, 0.9),
}
#: Kinds that every text is searched for whatever the score; the others need the threshold.
PLAIN = ("email", "ip", "card", "phone")
#: Code points before a match in which a context word counts.
CONTEXT = 40
#: Numbers whose running totals are made one after another.
BLOCK = 128


def _before(values: str, total: str) -> str:
    """Expression: for each of an array of integers, the total of those before it; ``total`` says how two add up.

    Appending to an array copies it, so the totals are made in short blocks,
    each from the total before it: a text with many matches takes time in
    proportion to their number, not to its square.
    """
    def scan(numbers: str, first: str) -> str:
        step = total.format("element_at(ts, -1)", "v")
        return f"aggregate({numbers}, array({first}), (ts, v) -> array_append(ts, {step}), ts -> slice(ts, 1, size(ts) - 1))"

    totals = f"transform(bs, b -> aggregate(slice(vs, b, {BLOCK}), 0, (t, v) -> {total.format('t', 'v')}))"
    return f"""flatten(flatten(transform(array({values}), vs -> transform(array(sequence(1, size(vs), {BLOCK})), bs ->
        flatten(zip_with(bs, {scan(totals, '0')}, (b, first) -> {scan(f'slice(vs, b, {BLOCK})', 'first')}))))))"""


def _spans(text: str, kind: str, threshold: float) -> str:
    """Expression: the confirmed spans of one kind, over columns ``text`` and ``found_<kind>``."""
    pattern, test, words, alone, near = KINDS[kind]
    score = f"if(lower(right(gap, {CONTEXT})) rlike '{words}', {near}D, {alone}D)"
    rank = list(KINDS).index(kind)
    least = 0.0 if kind in PLAIN else threshold
    matches = f"""zip_with(slice(split({text}, r'{pattern}', -1), 1, size(found_{kind})), found_{kind},
        (gap, found) -> named_struct('gap', gap, 'found', found))"""
    ends = _before("transform(xs, x -> length(x.gap) + length(x.found))", "{} + {}")
    located = f"""flatten(transform(array({matches}), xs -> zip_with(xs, {ends}, (x, at) -> named_struct(
        'start', at + length(x.gap), 'rank', {rank}, 'end', at + length(x.gap) + length(x.found),
        'kind', '{kind}', 'score', {score.replace('gap', 'x.gap')}, 'found', x.found))))"""
    return (f"if(size(found_{kind}) > 0, transform(filter({located}, s -> s.score >= {least} and ({test.replace('found', 's.found')})), "
            "s -> named_struct('start', s.start, 'rank', s.rank, 'end', s.end, 'kind', s.kind, 'score', s.score)), array())")


def find(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Columns ``row`` (the whole input row), ``text`` and ``spans``, sorted by start, kind and end.

    A span has start and end in code points (end exclusive), its kind and rank
    in ``KINDS``, and a score from 0 to 1.  Spans of one kind never overlap,
    those of different kinds may.  A null text has no spans.  Each row is searched
    on its own, so repeated rows give equal results and no rows give none.
    """
    d = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    d = d.select("row", "text", *(F.regexp_extract_all("text", F.lit(KINDS[k][0]), F.lit(0)).alias(f"found_{k}") for k in KINDS))
    return d.select("row", "text", F.array_sort(F.concat(*(F.expr(_spans("text", k, threshold)) for k in KINDS))).alias("spans"))


def report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, counts of the plain kinds, the digest of their spans, and all spans.

    Spans are written ``kind:start:end`` and joined by commas.  A null or empty
    text has counts of 0 and the digest of an empty string.
    """
    listed = "concat_ws(',', transform({0}, s -> concat(s.kind, ':', s.start, ':', s.end)))"
    return find(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in PLAIN),
        F.expr(f"sha2({listed.format(f'filter(spans, s -> s.rank < {len(PLAIN)})')}, 256)").alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span, or run of overlapping spans, replaced by its kind, as in ``<email>``.

    All other columns, null texts and texts without personal data stay as they are.
    """
    # Fixed-width code points: cutting a span costs its own length, not the way to it.
    spans = "array_append(spans, named_struct('start', length(text), 'rank', 0, 'end', length(text), 'kind', '', 'score', 0D))"
    done = _before("transform(xs, x -> x.end)", "greatest({}, {})")
    cut = f"""array_join(flatten(transform(array(encode(text, 'UTF-32')), wide -> flatten(transform(array({spans}), xs ->
        zip_with(xs, {done}, (x, at) -> if(x.start < at, '', concat(
            decode(substring(wide, 4 * at + 1, 4 * (x.start - at)), 'UTF-32'), if(x.kind = '', '', concat('<', x.kind, '>'))))))))), '')"""
    text = F.when(F.size("spans") > 0, F.expr(cut)).otherwise(F.col("row.text"))
    return find(docs).select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
