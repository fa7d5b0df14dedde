"""Personal data in made-up texts, against plain regular expressions."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from tiffin.llm.personal_data import mod_97, personal_data, running_totals

# All of this is made up: numbers that only have the right form and check digits.
CARD, SHORT, IBAN = "4539 1488 0343 6467", "4222222222222", "DE89 3704 0044 0532 0130 00"
TEXTS = [
    None, "", "nothing here", f"a.b@c.de_x@d.org, 1.2.3.4.5.6.7.8 and 256.1.1.1 or 010.000.001.255 {CARD}{CARD}", f"😀 {CARD} 1234-5678-9012-3456",
    "call +1 (017) 555-7713 or +49 30.1234567- ++12345678901, +1234", "@@ a@b @c.d e@f.g. h@-.i@j.k", f"{CARD}, {CARD}", "a" * 200_000, "1" * 200_000,
    "1." * 50_000, "a@" + "b." * 50_000, "x@y.zz " * 5000, "1 " * 40_000, f"ip 10.0.0.1:80 {CARD}",
]


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
}


def test_certain_kinds_are_what_the_plain_patterns_find(spark):
    short = [t if t is None or len(t) < 100_000 or t[1] != t[0] else t[:300] for t in TEXTS]  # the plain patterns are slow on long runs
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(short)], "doc_id int, text string, found string")
    for r in docs.select("doc_id", personal_data(F.col("text")).alias("spans")).collect():
        text = short[r.doc_id] or ""
        spans = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(PLAIN.values()) for m in re.finditer(p, text) if ok(m[0]))
        assert [(s.start, s.rank, s.end) for s in r.spans if s.kind in PLAIN] == spans, text[:80]


def test_very_long_runs_take_no_longer_than_texts(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS if t and len(t) > 90_000], "text string")
    assert [len(r[0]) for r in docs.select(personal_data(F.col("text"))).collect()] == [0, 0, 12_500, 1]


def test_words_nearby_decide_about_the_other_kinds(spark):
    cases = [
        (f"IBAN {IBAN} bank", {"iban"}), (f"{IBAN} IS it", {"iban"}), (IBAN.replace("89", "88", 1), set()), (f"invoice order {IBAN}", {"iban"}),
        (f"my visa {SHORT} ok", {"short_card"}), (f"part {SHORT} ok", set()), ("Tel. 030 123 45 67", {"national_phone"}), ("sum 030 123 45 67", set()),
        ("ssn 123-45-6789", {"social_security"}), ("code 123-45-6789", set()), ("order 123-45-6789, ssn", set()), ("call +1 (017) 555-7713", {"phone"}),
    ]
    docs = spark.createDataFrame([(t,) for t, _ in cases], "text string")
    found = [{s.kind for s in r[0]} for r in docs.select(personal_data(F.col("text"))).collect()]
    assert found == [k for _, k in cases]


def test_helpers(spark):
    for n in (0, 1, 2, 3, 10, 1000):
        numbers = list(range(n))
        assert spark.range(1).select(running_totals(F.lit(numbers).cast("array<int>"))).first()[0] == list(itertools.accumulate(numbers))
    values = [("GB82 WEST 1234 5698 7654 32",), ("GB82 WEST 1234 5698 7654 33",)]
    assert [r[0] for r in spark.createDataFrame(values, "v string").select(mod_97(F.col("v"))).collect()] == [True, False]
