"""Base spans of personal data against a plain Python version, long texts and redaction."""

import hashlib
import random
import re

from trackmart.llm import personal_data

SCHEMA = "doc_id long, text string, spans string"


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match)


BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]


def base_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, ok) in enumerate(BASE)
             for m in re.finditer(pattern, text) if ok(m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def made_up_texts():
    """Invented addresses and numbers, whole and damaged, in random order."""
    r = random.Random(7)
    parts = ["ann@mail.example.org", "a@b", "x.@y.z.", "@", "10.0.0.7", "1.2.3.400", "1.2.3.4.5", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "0000000000000", "+49 (30) 123-45.67", "+1 2", "+", "12", "7", " ", " ", "é🎉", "-", "card", "\n", "."]
    return [None, "", " "] + ["".join(r.choices(parts, k=r.choice([3, 12, 700]))) for _ in range(120)]


def test_base_spans_equal_plain_search(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    found = {r.doc_id: r for r in personal_data.report(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, _ in rows:
        expected = base_spans(text or "")
        assert found[i].base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), text
        assert found[i].n_card == expected.count("card:") and found[i].n_ip == expected.count("ip:")


def test_redaction_cuts_exactly_the_spans(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, SCHEMA)
    spans = {r.doc_id: r.spans for r in personal_data.report(docs).collect()}
    for r in personal_data.redact(docs).collect():
        text, out, at = rows[r.doc_id][1], [], 0
        for span in filter(None, spans[r.doc_id].split(",")):
            kind, start, end = span.split(":")
            if int(start) >= at:
                out += [text[at:int(start)], f"<{kind}>"]
            at = max(at, int(end))
        assert r.text == (text if text is None else "".join(out) + text[at:])
        assert r.spans == "x"


def test_a_text_with_very_many_numbers(spark):
    docs = spark.createDataFrame([(1, "12345, 4111 1111 1111 1111; " * 40_000, "x")], SCHEMA)
    assert personal_data.report(docs).first().n_card == 40_000
    assert personal_data.redact(docs).first().text == "12345, <card>; " * 40_000


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.co", "x")] * 2 + [(None, "a@b.co", None)], SCHEMA)
    assert [r.n_email for r in personal_data.report(docs).collect()] == [1, 1, 1]
    assert personal_data.report(docs.limit(0)).count() == personal_data.redact(docs.limit(0)).count() == 0
