"""Column expressions for reading landed JSON documents.

Documents are parsed once into Spark's VARIANT type. ``try_parse_json``
returns NULL for text that is not JSON or that repeats a key inside one
object, which is exactly the warehouse's definition of an invalid row.

The order system exports extended JSON: an object id is ``{"$oid": h}`` and
a time is ``{"$date": "YYYY-MM-DDTHH:MM:SS.mmmZ"}``. The helpers below read a
field whichever of the two forms it takes, and can rewrite a whole document
to plain JSON at any depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An object that is exactly {"$oid": "<text>"}, in canonical (compact) JSON.
_OID_OBJECT = r'\{"\$oid":"([^"\\]*)"\}'
# An object that is exactly {"$date": "YYYY-MM-DDTHH:MM:SS[.fff]Z"}.
_DATE_OBJECT = r'\{"\$date":"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?Z"\}'

# One piece of canonical JSON: a whole string, a run of other text such as a number, or a sign.
_TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^",:\[\]{}]+|.)'
# A number written as floating point: 100.0 or 1.0E7.
_FLOAT = r"^-?\d+\.\d+(E-?\d+)?$"


def parse(text: Column | str) -> Column:
    """VARIANT of a JSON text, or NULL when it is invalid or repeats a key."""
    return F.try_parse_json(_col(text))


def with_parsed(df, text: str, name: str = "doc"):
    """``df`` plus ``name``: the VARIANT of column ``text``, parsed exactly once.

    The parse sits in a one-element generator. A filter on fields read from
    the document cannot be pushed below a generator, so the optimizer never
    copies the parse into pushed-down predicates, which would parse each
    document again for every predicate.
    """
    return df.select("*", F.inline(F.array(F.struct(parse(text).alias(name)))))


def canonical(doc: Column | str) -> Column:
    """Compact JSON text of a parsed document with object keys sorted.

    Two documents that differ only in key order or spacing give the same
    text, at any depth; array order still matters.
    """
    return F.to_json(_col(doc))


def fingerprint(doc: Column | str) -> Column:
    """SHA-256 of the canonical text: equal content, equal fingerprint.

    Numbers compare by value: 100, 100.0 and 1e2 are the same.
    """
    # The text is an element here, because Spark would write a plain column anew for each place that reads it.
    return F.transform(F.array(canonical(doc)), _digest)[0]


def _digest(text: Column) -> Column:
    by_value = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(1)), _number_by_value), "")
    return F.sha2(F.when(text.rlike(r"\d\.(0[,\]}]|0$|\d+E)"), by_value).otherwise(text), 256)


def _number_by_value(token: Column) -> Column:
    """A floating-point number as plain digits, if these hold its exact value; other text as it is."""
    digits = F.coalesce(
        *[F.when(d.cast("double") == token.try_cast("double"), d.cast("string"))
          for d in (token.try_cast("decimal(38,18)"), token.try_cast("decimal(38,0)"))]
    )
    short = F.regexp_replace(F.regexp_replace(digits, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(token.rlike(_FLOAT), F.coalesce(short, token)).otherwise(token)


def plain(doc: Column | str) -> Column:
    """Plain JSON text of a parsed extended-JSON document.

    At any depth an object that is exactly ``{"$oid": h}`` becomes the text
    h and one that is exactly ``{"$date": t}`` becomes t as
    'YYYY-MM-DD HH:MM:SS' (the fraction is dropped). Everything else is kept.
    The rewrite runs on the canonical text, where string contents can never
    look like such an object because their quotes are escaped.
    """
    text = canonical(doc)
    text = F.regexp_replace(text, _OID_OBJECT, '"$1"')
    return F.regexp_replace(text, _DATE_OBJECT, '"$1 $2"')


def get(doc: Column | str, path: str, type_: str = "string") -> Column:
    """Field at a JSON path cast to a Spark type; NULL when absent or unfit.

    Numbers written as text ("450.00", " 3") are accepted for numeric types.
    """
    return F.try_variant_get(_col(doc), path, type_)


def get_whole(doc: Column | str, path: str, type_: str = "int") -> Column:
    """Whole number at a JSON path; NULL for a number with a fraction."""
    number = get(doc, path, "decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast(type_))


def present(doc: Column | str, path: str) -> Column:
    """True when the path exists and holds something other than JSON null."""
    value = F.try_variant_get(_col(doc), path, "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def get_id(doc: Column | str, path: str) -> Column:
    """Identifier at a path, written either as ``{"$oid": h}`` or as text."""
    return F.coalesce(get(doc, path + ".$oid"), _scalar_text(doc, path))


def get_time(doc: Column | str, path: str) -> Column:
    """TIMESTAMP_NTZ at a path: ``{"$date": t}`` in UTC, or time text."""
    return F.coalesce(
        get(doc, path + ".$date").try_cast("timestamp_ntz"),
        _scalar_text(doc, path).try_cast("timestamp_ntz"),
    )


def get_array(doc: Column | str, path: str) -> Column:
    """Array at a path as ARRAY<VARIANT>; NULL when absent or not an array."""
    return get(doc, path, "array<variant>")


def is_number(doc: Column | str, path: str) -> Column:
    """True when the field is a JSON number or text that reads as a number."""
    return get(doc, path, "decimal(38,10)").isNotNull() | get(doc, path, "double").isNotNull()


def _scalar_text(doc: Column | str, path: str) -> Column:
    # Objects and arrays also cast to text (their JSON); only scalars count.
    value = F.try_variant_get(_col(doc), path, "variant")
    kind = F.schema_of_variant(value)
    return F.when(~kind.startswith("OBJECT") & ~kind.startswith("ARRAY"), get(doc, path))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
