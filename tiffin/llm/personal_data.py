"""Find personal data in texts.

Regular expressions propose spans. Checksums and digit counts confirm them, and
words nearby adjust their score: a number beside "phone" is more likely a phone
number than one beside "invoice". Addresses, card numbers and international phone
numbers are certain enough without such words; bank accounts, national phone
numbers, short card numbers and social security numbers are reported from a
score of 0.5 on. All of it is column expressions.

The patterns are written so that they take time in proportion to the text: runs
are taken whole (``++``) and begin only where a run begins or a match ended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTED = 0.5
BESIDE = 40  # characters on either side of a span in which words count
WORD_NEAR, WORD_AGAINST = 0.3, -0.3
AGAINST = ("invoice", "order", "isbn", "serial", "version", "article", "rechnung", "facture", "factura")
CALLS = ("phone", "tel", "call", "mobile", "fax", "whatsapp", "telefon", "handy", "téléphone", "appelez", "teléfono", "móvil")
CARDS = ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _count_between(value: Column, low: int, high: int) -> Column:
    return F.length(_digits(value)).between(low, high)


def luhn(value: Column) -> Column:
    """Whether the digits of a value end in a valid Luhn check digit."""
    return F.call_function("luhn_check", _digits(value))


def mod_97(value: Column) -> Column:
    """Whether an account number, spaces aside, leaves 1 when divided by 97 as ISO 7064 reads it."""
    plain = F.replace(value, F.lit(" "))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    codes = F.transform(F.split(turned, ""), lambda c: F.when(c == "", None).when(c.rlike("[0-9]"), c.try_cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(F.array_compact(codes), F.lit(0), lambda rest, c: (rest * F.when(c > 9, 100).otherwise(10) + c) % 97) == 1


def _octets(value: Column) -> Column:
    """Whether every part of a dotted number is 255 or less, leading zeros aside."""
    return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float  # of a confirmed span without any telling word beside it
    words: tuple[str, ...] = ()
    certain: bool = False  # reported whatever words are near


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, ("mail",), True),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets, 0.6, ("ip", "host", "server"), True),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda v: _count_between(v, 14, 19) & luhn(v), 0.7, CARDS, True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: _count_between(v, 10, 15), 0.7, CALLS, True),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])", mod_97, 0.8, ("iban", "account", "konto", "compte", "cuenta")),
    Kind("short_card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,12}(?![ -]?[0-9])", luhn, 0.3, CARDS),
    Kind("national_phone", r"(?<![0-9+])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![0-9])", lambda v: _count_between(v, 7, 12), 0.3, CALLS),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.4, ("ssn", "social security")),
)
CERTAIN = tuple(k.name for k in KINDS if k.certain)


def running_totals(numbers: Column) -> Column:
    """The sum of all numbers up to each one.

    Appending to an array copies it, so long arrays are summed in pieces of the
    square root of their length.
    """

    def scan(items: Column) -> Column:
        return F.aggregate(items, F.array().cast("array<int>"), lambda done, x: F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x))

    def in_pieces(items: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(0), size - 1), lambda i: scan(F.slice(items, i * size + 1, size)))

    def joined(pieces: Column) -> Column:
        ends = scan(F.transform(pieces, lambda p: F.coalesce(F.try_element_at(p, F.lit(-1)), F.lit(0))))
        return F.flatten(F.zip_with(pieces, F.array_prepend(F.slice(ends, F.lit(1), F.size(ends) - 1), F.lit(0)), lambda p, before: F.transform(p, lambda v: v + before)))

    return bound(bound(numbers, in_pieces), joined)


def _near(context: Column, words: tuple[str, ...]) -> Column:
    return context.rlike(r"(?iu)(?<!\p{L})(" + "|".join(words) + ")") if words else F.lit(False)


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed spans of one kind with their scores, found from left to right without overlaps."""
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string, score: double>>")

    def placed(x: Column) -> Column:
        # Texts between matches tell where each match begins.
        starts = running_totals(F.transform(x["gaps"], lambda g, i: F.length(g) + F.when(i > 0, F.length(F.get(x["found"], i - 1))).otherwise(0)))
        rows = F.arrays_zip(x["found"].alias("value"), starts.alias("start"), x["gaps"].alias("before"), F.slice(x["gaps"], F.lit(2), F.size(x["gaps"])).alias("after"))
        kept = F.filter(rows, lambda r: r["value"].isNotNull() & kind.confirmed(r["value"]))

        def span(r: Column) -> Column:
            beside = F.concat(F.right(r["before"], F.lit(BESIDE)), F.lit(" "), F.substring(r["after"], 1, BESIDE))
            words = F.when(_near(beside, kind.words), WORD_NEAR).otherwise(0.0) + F.when(_near(beside, AGAINST), WORD_AGAINST).otherwise(0.0)
            score = F.least(F.greatest(F.lit(kind.score) + words, F.lit(REPORTED if kind.certain else 0.0)), F.lit(1.0))
            end = r["start"] + F.length(r["value"])
            return F.struct(r["start"].alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))

        return F.filter(F.transform(kept, span), lambda s: s["score"] >= REPORTED)

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return bound(found, lambda f: F.when(F.size(f) == 0, none).otherwise(
        bound(F.struct(f.alias("found"), F.split(text, kind.pattern, -1).alias("gaps")), placed)
    ))


def personal_data(text: Column) -> Column:
    """All spans of a text as an array of ``start, rank, end, kind, score``, by start and then by the order of KINDS.

    Positions count code points from 0; the end is the first one after the span.
    Spans of the certain kinds may overlap those of other kinds. The others are
    left out where they overlap a certain one. Null counts as empty and has none.
    """
    text = F.coalesce(text, F.lit(""))
    sure, other = (F.concat(*[_spans(text, i, k) for i, k in enumerate(KINDS) if k.certain == c]) for c in (True, False))
    apart = lambda x: F.filter(x["other"], lambda o: ~F.exists(x["sure"], lambda s: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    return bound(F.struct(sure.alias("sure"), other.alias("other")), lambda x: F.array_sort(F.concat(x["sure"], apart(x))))
