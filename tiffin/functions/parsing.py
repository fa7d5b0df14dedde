"""Parsing of free-text fields: delivery addresses and courier names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin import config


def address_parts(address: Column) -> Column:
    """Struct (street_name, house_num, flat_num, ok) parsed from an address.

    Addresses look like 'Street, 7, кв. 12'. The text is split at every comma.
    The street is token 1 exactly as written; the house is token 2 as a
    SMALLINT (surrounding spaces allowed); the flat is token 3 from its fifth
    character as a SMALLINT. ``ok`` is false when a token is missing, a
    number does not read as a SMALLINT or the street is too long.
    """
    tokens = F.split(address, ",")
    street = F.try_element_at(tokens, F.lit(1))
    house_text = F.try_element_at(tokens, F.lit(2))
    flat_text = F.try_element_at(tokens, F.lit(3))
    house = house_text.try_cast("smallint")
    flat = F.substring(flat_text, 5, 1 << 30).try_cast("smallint")
    ok = (
        street.isNotNull()
        & house.isNotNull()
        & flat.isNotNull()
        & (F.char_length(street) <= config.MAX_NAME_LEN)
    )
    return F.struct(
        street.alias("street_name"),
        house.alias("house_num"),
        flat.alias("flat_num"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def name_parts(full_name: Column) -> Column:
    """Struct (name, surname) from a full name split at every single space.

    Token 1 is the name and token 2 the surname; a double space makes the
    surname empty and further tokens are dropped. The surname is NULL when
    there is no second token.
    """
    tokens = F.split(full_name, " ")
    return F.struct(
        F.try_element_at(tokens, F.lit(1)).alias("name"),
        F.try_element_at(tokens, F.lit(2)).alias("surname"),
    )
