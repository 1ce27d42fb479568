"""Typing of JSON message fields with built-in expressions.

Each message is parsed by ``from_json`` into text fields, and once more into
double-typed integer fields whose only purpose is to tell a JSON number from a
JSON string: the number 3.7 means 3, while the string "3.7" is not an integer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import (FEED_NAMES, MESSAGE_DATE_FIELDS, MESSAGE_DECIMAL_FIELDS,
                              MESSAGE_INT_FIELDS, STRICT_OPTIONAL_FIELDS)

TEXT_COL = "__sl_text"
KIND_COL = "__sl_kind"
NUMBER_FLAG = "__sl_is_number_"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_PART = "__sl_date_"


def is_json_object(value: str = "value") -> Column:
    """True when the text is exactly one JSON object (not an array, scalar or null).

    ``json_object_keys`` is NULL for anything but text that begins with a valid JSON
    object.  Inside brackets the text must also be an array of one element, which
    rules out a second object, trailing text and single quotes.
    """
    alone = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), "array<string>",
                        {"allowSingleQuotes": "false"})
    return (F.expr(f"json_object_keys(`{value}`)").isNotNull()
            & F.col(value).rlike(r"\}\s*$") & (F.coalesce(F.size(alone), F.lit(0)) == 1))


def fields_as_text(value: str = "value", names: list[str] | None = None) -> Column:
    """All fields as text: strings as is, numbers as their JSON text, null/absent NULL."""
    names = names or FEED_NAMES
    return F.from_json(F.col(value), ", ".join(f"`{n}` string" for n in names))


def number_as_written(text: Column, name: str, value: str = "value") -> Column:
    """A number field's text as the message has it; the parser turns 3.70 into 3.7 and 10000000.0 into 1.0E7.

    Quotes inside JSON strings are escaped, so a quoted name before a colon is a key.  A number found
    under the same key elsewhere in the message is told by its value.
    """
    pattern = rf'"{name}"\s*:\s*(-?[0-9]+[0-9.eE+-]*)\s*[,}}]'
    written = F.regexp_extract(F.col(value), pattern, 1)
    return F.when(text.rlike("[.E]") & (written.try_cast("double") == text.try_cast("double")), written).otherwise(text)


def number_kinds(value: str = "value", names: list[str] | None = None) -> Column:
    """For each field, a non-NULL double exactly when its JSON value is a number.

    Numeric fields of a JSON schema reject JSON strings, and partial results
    keep the other fields of the record, so one parse yields every flag.
    """
    names = names or MESSAGE_INT_FIELDS
    return F.from_json(F.col(value), ", ".join(f"`{n}` double" for n in names))


def lenient_int(text: Column, is_number: Column) -> Column:
    """JSON number -> integer part; integer text -> its value; otherwise NULL."""
    return (F.when(is_number, text.try_cast("decimal(38,18)").try_cast("int"))
            .when(text.rlike(_INTEGER_TEXT), text.try_cast("int")))


def lenient_decimal(text: Column, target: str) -> Column:
    """A number or numeric text rounded half-up to the target scale; otherwise NULL."""
    scale = int(target.split(",")[1].rstrip(")"))
    return F.round(text.try_cast("decimal(38,18)"), scale).try_cast(target)


def us_date_parts(name: str) -> list[Column]:
    """Month, day and year of an M/d/yyyy text column, as hidden int columns."""
    text = F.col(name)
    return [F.regexp_extract(text, _US_DATE, i).try_cast("int").alias(f"{_PART}{part}_{name}")
            for i, part in ((1, "m"), (2, "d"), (3, "y"))]


def lenient_us_date(name: str) -> Column:
    """M/d/yyyy as a date from the parts of :func:`us_date_parts`.

    A day past the month's end (but at most 31) becomes the month's last day;
    any other form is NULL.
    """
    m, d, y = (F.col(f"{_PART}{p}_{name}") for p in ("m", "d", "y"))
    ok = m.between(1, 12) & d.between(1, 31) & (y >= 1)
    first = F.make_date(F.when(ok, y).otherwise(F.lit(2000)), F.when(ok, m).otherwise(F.lit(1)),
                        F.lit(1))
    return F.when(ok, F.least(F.date_add(first, d - 1), F.last_day(first)))


def typed_field(name: str) -> Column:
    """One field typed leniently from its text column, number flag and date parts."""
    text = F.col(name)
    if name in MESSAGE_INT_FIELDS:
        return lenient_int(text, F.col(NUMBER_FLAG + name)).alias(name)
    if name in MESSAGE_DECIMAL_FIELDS:
        return lenient_decimal(text, MESSAGE_DECIMAL_FIELDS[name]).alias(name)
    if name in MESSAGE_DATE_FIELDS:
        return lenient_us_date(name).alias(name)
    return text.alias(name)


def with_date_parts(records):
    """Add the hidden date-part columns that :func:`typed_field` reads."""
    return records.select("*", *[c for n in MESSAGE_DATE_FIELDS for c in us_date_parts(n)])


def strict_failure(name: str) -> Column:
    """True when field ``name`` fails strict typing.

    Expects the text column ``name`` and the typed column ``__typed_<name>``:
    a required field fails when absent or null, and a present integer,
    decimal or date field fails when it does not type.
    """
    missing = F.col(name).isNull()
    if name in STRICT_OPTIONAL_FIELDS:
        return F.lit(False)
    if name in MESSAGE_INT_FIELDS or name in MESSAGE_DECIMAL_FIELDS or name in MESSAGE_DATE_FIELDS:
        return missing | F.col(f"__typed_{name}").isNull()
    return missing


def violation_names(flags: dict[str, str]) -> Column:
    """Comma-separated names of the fields whose flag column is true."""
    return F.concat_ws(",", F.array_compact(F.array(
        *[F.when(F.col(flag), F.lit(name)) for name, flag in flags.items()])))


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
