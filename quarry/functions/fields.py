"""Expressions for the chat protocol and for loosely typed text fields.

The chat protocol writes a message as a run of ``key@=value/`` fields; in
values ``@`` is escaped as ``@A`` and ``/`` as ``@S``, so neither a key nor a
value holds a bare ``/``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict integer: optional sign and digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _field_pattern(key: str) -> str:
    # '/', the key and '@=', then a value closed by '/'; a trailing field without its
    # '/' never matches. With a fixed beginning the pattern skips over other fields quickly.
    return rf"/{re.escape(key)}@=([^/]*)/"


def _fields(payload: Column) -> Column:
    """The payload with a ``/`` before its first field too, as every other field has one."""
    return F.concat(F.lit("/"), payload)


def field_text(payload: Column, key: str) -> Column:
    """Value of the first complete field named ``key``; empty when absent.

    Values never hold a bare ``/`` (it is escaped), so a match starting at
    ``/`` is always a field boundary and the leftmost match is the first
    occurrence.
    """
    return F.regexp_extract(_fields(payload), _field_pattern(key), 1)


def field_value(payload: Column, key: str) -> Column:
    """Value of the first complete field named ``key``; null when absent."""
    return F.when(_fields(payload).rlike(_field_pattern(key)), field_text(payload, key))


def strict_int(value: Column, data_type: str = "int") -> Column:
    """The integer a text holds, or null when it is not exactly an integer.

    Signs are allowed; blanks, decimals and out-of-range numbers give null.
    """
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(data_type))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
