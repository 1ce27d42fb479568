"""The sales topic's messages: encode rows as JSON, parse, quarantine and type them.

Parsing happens once per message (``try_parse_json``); every field is then a
cheap lookup in the parsed value, all inside the JVM.  Messages that are not
exactly one JSON object are quarantined rather than failing the stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.coerce import (KIND_COL, NUMBER_FLAG, TEXT_COL, fields_as_text,
                                       is_json_object, number_as_written, number_kinds,
                                       strict_failure,
                                       typed_field, violation_names, with_date_parts)
from starloom.operators.materialize import after_spread
from starloom.schemas import (FEED_NAMES, MESSAGE_INT_FIELDS, PRODUCER_NUMBER_FIELDS,
                              STRICT_OPTIONAL_FIELDS)


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",),
                   with_kinds: bool = False) -> DataFrame:
    """Records of the 50 feed fields as text, one per message that is a JSON object.

    With ``with_kinds`` the integer fields also carry a hidden flag telling
    whether the JSON value was a number, which lenient typing needs.
    """
    cols = [*keep, fields_as_text().alias(TEXT_COL)]
    if with_kinds:
        cols.append(number_kinds().alias(KIND_COL))
    else:
        cols.append("value")  # for numbers as they are written
    parsed = messages.where(after_spread(is_json_object())).select(*cols)
    exact = (lambda n: F.col(f"{TEXT_COL}.`{n}`")) if with_kinds else \
        (lambda n: number_as_written(F.col(f"{TEXT_COL}.`{n}`"), n) if n in PRODUCER_NUMBER_FIELDS else F.col(f"{TEXT_COL}.`{n}`"))
    out = [*keep, *[exact(n).alias(n) for n in FEED_NAMES]]
    if with_kinds:
        out += [F.col(f"{KIND_COL}.`{n}`").isNotNull().alias(NUMBER_FLAG + n)
                for n in MESSAGE_INT_FIELDS]
    return parsed.select(*out)


def message_rejects(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Messages that are not exactly one JSON object, copied unchanged."""
    return messages.where(after_spread(~F.coalesce(is_json_object(), F.lit(False)))).select(*keep, "value")


def coerce_lenient(records: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Type parsed records: bad or missing values become NULL; text stays text."""
    return with_date_parts(records).select(*keep, *[typed_field(n) for n in FEED_NAMES])


def coerce_strict(records: DataFrame, keep: tuple[str, ...] = ("msg_offset",)
                  ) -> tuple[DataFrame, DataFrame]:
    """Split records into accepted typed rows and rejects naming the offending fields.

    A record is rejected when a required field is absent or null, or when a
    present integer, decimal or date field does not type.  Rows are split on
    one boolean per field; the list of names is built for rejects only.
    """
    flags = {n: f"__bad_{n}" for n in FEED_NAMES if n not in STRICT_OPTIONAL_FIELDS}
    typed = with_date_parts(records).select(
        *keep, *FEED_NAMES, *[typed_field(n).alias(f"__typed_{n}") for n in FEED_NAMES])
    # The partition id is nondeterministic; a filter that reads it stays
    # above this projection, so Catalyst does not re-derive every typed field
    # (and re-parse the JSON for each) inside an uncompiled filter.
    flagged = typed.select("*", *[strict_failure(n).alias(f) for n, f in flags.items()],
                           F.spark_partition_id().alias("__sl_barrier"))
    failed = reduce(lambda a, b: a | b, [F.col(f) for f in flags.values()])
    kept = F.col("__sl_barrier") >= 0
    accepted = (flagged.where(~failed & kept)
                .select(*keep, *[F.col(f"__typed_{n}").alias(n) for n in FEED_NAMES]))
    rejected = flagged.where(failed & kept).select(*keep,
                                                   violation_names(flags).alias("violations"))
    return accepted, rejected


_SPACES = " \t\n\r\v\f"


def producer_json(header: str = "header", fields: str = "fields") -> F.Column:
    """JSON object text from parallel arrays of header names and field texts.

    Every header name becomes a key.  For the producer's number fields a
    text with a '.' that is a decimal number becomes a JSON non-integer
    number, and one that is a whole number (of up to 38 digits) a JSON integer.
    Outer white space, a sign and single underscores between digits are
    allowed.  Everything else, including empty fields, stays a string.
    """
    names = ", ".join(f"'{n}'" for n in PRODUCER_NUMBER_FIELDS)
    digits, field = "[0-9]+(_[0-9]+)*", f"z.`{fields}`"
    number = f"replace(btrim({field}, '{_SPACES}'), '_', '')"
    whole = f"rlike({field}, '^[{_SPACES}]*[+-]?{digits}[{_SPACES}]*$')"
    broken = f"rlike({field}, '^[{_SPACES}]*[+-]?({digits}[.]({digits})?|[.]{digits})([eE][+-]?{digits})?[{_SPACES}]*$')"
    typed = (
        f"transform(arrays_zip(`{header}`, `{fields}`), z -> CASE "
        f"WHEN z.`{header}` IN ({names}) AND {broken} THEN CAST(try_cast({number} AS DOUBLE) AS VARIANT) "
        f"WHEN z.`{header}` IN ({names}) AND {whole} AND try_cast({number} AS DECIMAL(38,0)) IS NOT NULL "
        f"THEN CAST(try_cast({number} AS DECIMAL(38,0)) AS VARIANT) "
        f"ELSE CAST(coalesce({field}, '') AS VARIANT) END)"
    )
    return F.expr(f"to_json(map_from_arrays(`{header}`, {typed}))")


def encode_rows(rows: DataFrame) -> DataFrame:
    """One JSON message per export data row (see :func:`producer_json`)."""
    return rows.select("file_name", "row_number", producer_json().alias("value"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names).
MESSAGE_REJECTS_SQL = r"""
SELECT msg_offset, value FROM petstore_messages
WHERE NOT coalesce(CASE WHEN json_valid(value)
                        THEN json_type(value) = 'OBJECT' AND regexp_matches(value, '\}\s*$')
                        ELSE false END, false)
"""

TOPIC_SOURCE_SQL = "SELECT msg_offset, value FROM petstore_messages"


_OBJECT_FILTER = (r"WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' "
                  r"AND regexp_matches(value, '\}\s*$') ELSE false END, false)")


def coerce_lenient_sql(with_text: bool = False) -> str:
    """Reference SQL (DuckDB) for :func:`coerce_lenient` over the recorded topic.

    With ``with_text`` each field's text is kept too, as ``text_<name>``.
    """
    from starloom.schemas import MESSAGE_DATE_FIELDS, MESSAGE_DECIMAL_FIELDS
    cols = []
    if with_text:
        cols += [f"json_extract_string(value, '$.{n}') AS text_{n}" for n in FEED_NAMES]
    for n in FEED_NAMES:
        text = f"json_extract_string(value, '$.{n}')"
        kind = f"json_type(value, '$.{n}')"
        if n in MESSAGE_INT_FIELDS:
            cols.append(
                f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
                f"THEN TRY_CAST(trunc(TRY_CAST({text} AS DECIMAL(38,18))) AS INTEGER) "
                f"WHEN regexp_full_match({text}, '[+-]?[0-9]+') "
                f"THEN TRY_CAST({text} AS INTEGER) END AS {n}")
        elif n in MESSAGE_DECIMAL_FIELDS:
            target = MESSAGE_DECIMAL_FIELDS[n]
            scale = int(target.split(",")[1].rstrip(")"))
            cols.append(f"TRY_CAST(round(TRY_CAST(trim({text}) AS DECIMAL(38,18)), {scale}) "
                        f"AS {target.upper()}) AS {n}")
        elif n in MESSAGE_DATE_FIELDS:
            parts = f"regexp_extract({text}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', " \
                    f"['m', 'd', 'y'])"
            cols.append(f"(SELECT CASE WHEN TRY_CAST(p.m AS INTEGER) BETWEEN 1 AND 12 "
                        f"AND TRY_CAST(p.d AS INTEGER) BETWEEN 1 AND 31 "
                        f"AND TRY_CAST(p.y AS INTEGER) >= 1 THEN least("
                        f"make_date(CAST(p.y AS INTEGER), CAST(p.m AS INTEGER), 1) "
                        f"+ (CAST(p.d AS INTEGER) - 1), "
                        f"last_day(make_date(CAST(p.y AS INTEGER), CAST(p.m AS INTEGER), 1))) "
                        f"END FROM (SELECT {parts} AS p) AS q(p)) AS {n}")
        else:
            cols.append(f"{text} AS {n}")
    body = ",\n  ".join(cols)
    return f"SELECT msg_offset,\n  {body}\nFROM petstore_messages\n{_OBJECT_FILTER}"


def coerce_strict_sql() -> str:
    """Reference SQL (DuckDB) for the accepted rows of :func:`coerce_strict`."""
    from starloom.schemas import MESSAGE_DATE_FIELDS, MESSAGE_DECIMAL_FIELDS
    conds = []
    for n in FEED_NAMES:
        if n in STRICT_OPTIONAL_FIELDS:
            continue
        conds.append(f"text_{n} IS NOT NULL")
        if n in MESSAGE_INT_FIELDS or n in MESSAGE_DECIMAL_FIELDS or n in MESSAGE_DATE_FIELDS:
            conds.append(f"{n} IS NOT NULL")
    names = ", ".join(FEED_NAMES)
    return (f"WITH typed AS ({coerce_lenient_sql(with_text=True)})\n"
            f"SELECT msg_offset, {names} FROM typed WHERE " + "\n  AND ".join(conds))


def parse_messages_sql() -> str:
    """Reference SQL (DuckDB) for :func:`parse_messages`: every field as text."""
    cols = ", ".join(f"json_extract_string(value, '$.{n}') AS {n}" for n in FEED_NAMES)
    return f"SELECT msg_offset, {cols} FROM petstore_messages {_OBJECT_FILTER}"


COERCE_LENIENT_SQL = coerce_lenient_sql()
COERCE_STRICT_SQL = coerce_strict_sql()
PARSE_MESSAGES_SQL = parse_messages_sql()
