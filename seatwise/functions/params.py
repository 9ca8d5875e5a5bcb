"""Typed query parameters of paged reads, with the service's parse rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.ids import NIL_UUID, canonical_uuid, is_uuid

INTEGER = r"\A[+-]?[0-9]+\z"
# Spellings a boolean query value may take.
TRUE_WORDS = ["1", "t", "T", "TRUE", "true", "True"]
FALSE_WORDS = ["0", "f", "F", "FALSE", "false", "False"]


def param(fields: Column, name: str) -> Column:
    """A query value, with an empty value treated as absent."""
    value = F.try_element_at(fields, F.lit(name))
    return F.when(value != "", value)


def int_ok(text: Column) -> Column:
    """Absent, or an integer that fits in 64 bits."""
    return text.isNull() | (text.rlike(INTEGER) & as_int(text).isNotNull())


def as_int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER), F.regexp_replace(text, r"^\+", "").try_cast("long"))


def bool_ok(text: Column) -> Column:
    return text.isNull() | text.isin(TRUE_WORDS + FALSE_WORDS)


def as_bool(text: Column) -> Column:
    return F.coalesce(text.isin(TRUE_WORDS), F.lit(False))


def uuid_ok(text: Column) -> Column:
    return text.isNull() | F.coalesce(is_uuid(text), F.lit(False))


def cursor(text: Column, nil_is_absent: bool) -> Column:
    """A canonical cursor id; the all-zero id means "none" where asked."""
    value = canonical_uuid(text)
    return F.when(value != NIL_UUID, value) if nil_is_absent else value
