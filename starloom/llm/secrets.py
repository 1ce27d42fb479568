"""Finds credentials in documents and tells live-looking ones from copied examples by who has them.

Every candidate value is counted over the whole corpus: in how many repositories
(here: documents) and with how many owners it occurs.  A key in a tutorial that
everybody copies turns up with many owners, or in very many repositories of one; a
key that few have is likely to work.  Documents with equal texts count as one
repository of one owner: a leak stays a leak when its document is copied.

Kinds of candidates:

* ``assign``: a value of 8 or more characters assigned to a name like ``password``;
* ``access``: access-key ids that begin with ``AKIA``, 16 or more characters;
* ``hex``: runs of 32 or more lower-case hexadecimal digits;
* ``random``: words of 20 or more characters that mix digits, capitals and small
  letters, reported only where ownership says that they are live-looking.

Positions count code points, ends exclusive.  Null texts are empty; an empty table
gives an empty result; rows that repeat an id are reported one by one.  Only
built-in functions run: texts are searched once, and only short values, hashed,
are moved to be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
RANDOM = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
PATTERNS = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, RANDOM)))


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind in order, as structs of rank, gap (characters since the match before) and match."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), 0)
    gaps = F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(found))
    listed = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match")), lambda p: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), F.length(p["gap"]).alias("gap"), p["match"].alias("match")))
    return F.when(text.rlike(PATTERNS[kind]), listed).otherwise(F.array().cast("array<struct<rank:int,gap:int,match:string>>"))


def spans(rows: DataFrame) -> DataFrame:
    """A row per match in ``found``: the other columns and the struct ``span`` of start, rank, kind, end and value.

    Gaps and matches of a kind, added up along a text, give the places.
    """
    others = [c for c in rows.columns if c != "found"]
    along = Window.partitionBy("row", "item.rank").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select(*others, F.posexplode("found").alias("pos", "item")).withColumn("end", F.sum(F.col("item.gap") + F.length("item.match")).over(along).cast("int"))
    is_assign = F.col("item.rank") == KINDS.index("assign")
    value = F.when(is_assign, F.regexp_extract("item.match", ASSIGN, 1)).otherwise(F.col("item.match"))
    span = F.struct((F.col("end") - F.length("item.match")).alias("start"), "item.rank", F.get(F.array(*map(F.lit, KINDS)), F.col("item.rank")).alias("kind"), "end", value.alias("value"))
    return placed.select(*others, span.alias("span")).where(F.length("span.value") >= 8)


def ownership(found: DataFrame) -> DataFrame:
    """Per ``value``: ``repositories`` and ``owners`` that have it.

    Expects ``value``, ``owner``, ``repository``, which belongs to one owner, and ``copy``,
    equal for documents with equal texts; of those, one repository counts.  Documents
    without a repository count by their texts.  Each step counts what the one before has
    reduced, so a value that a third of all repositories contain is counted in parts.
    """
    place = F.struct("owner", F.coalesce(F.col("repository").cast("string"), F.concat(F.lit("text "), "copy")).alias("repository"))
    texts = found.groupBy("value", "copy").agg(F.min(place).alias("place"))
    pairs = texts.select("value", "place.*").distinct()
    owners = pairs.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(documents: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source", most_owners: int = 5, most_repositories: int = 20) -> DataFrame:
    """A row per document: ``repository``, ``owner`` and ``spans``, each with its ``owners``, ``repositories`` and ``live``.

    A value is live-looking if at most ``most_owners`` owners and ``most_repositories``
    repositories have it.  Leaks spread to a few places with edited copies of their
    documents; examples go far beyond that.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = documents.select(F.col(f"`{repository}`").alias("repository"), F.col(f"`{owner}`").alias("owner"), F.xxhash64(body).alias("copy"), F.concat(*(matches(body, k) for k in KINDS)).alias("found"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "candidates")  # texts are searched once
    each = spans(rows).withColumn("value", F.sha2("span.value", 256))
    judged = each.join(ownership(each), "value").withColumn("live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
    judged = judged.where((F.col("span.kind") != "random") | F.col("live"))
    placed = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.start", "span.rank", "span.kind", "span.end", "owners", "repositories", "live"))).alias("spans"))
    none = F.array().cast(placed.schema["spans"].dataType)
    return rows.select("row", "repository", "owner").join(placed, "row", "left").select("repository", "owner", F.coalesce("spans", none).alias("spans"))


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
