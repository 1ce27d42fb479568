"""Removes boilerplate lines: what a site repeats all over its pages, and its headers and footers.

*Anywhere.*  For every site, the pages that contain a line are divided by the site's
pages.  A line above ``ratio`` is boilerplate there and is dropped from that site's
pages; the same line stays on other sites.  Pages with equal texts count as one
page, so that a page isn't taken for a template because it was fetched often.

*Headers and footers.*  A site has many templates, each on few of its pages, where
ordinary short sentences are as frequent.  What sets a header apart is its place:
pages begin or end with the same run of lines and then go on differently.  A run is
a header or footer if it has ``least_pages`` different continuations and more than
``edge_ratio`` of the site's pages.  Copies of a page that differ further inside go
on alike, so they count once.  Lines of such runs are dropped only from the two ends of a page, up to the
first line that isn't one.

Measured headers and footers stand on 1 to 5 % of a site's pages, hence an
``edge_ratio`` of half the lower figure.  Runs have up to ``EDGE_LINES`` lines.

Lines are compared without white space at their ends.  Lines without letters or
digits are kept: closing braces end most files of code and belong to them.  A page
with nothing but boilerplate stays as it is: it repeats other pages, and whole
pages are for document deduplication to drop.

The boilerplate lines of a site are bounded by its mean number of lines per page and
the ratios, whatever its size, so they fit in one row per site.
Null texts stay null; a null site is a site; an empty table gives an empty
result; all columns are kept, whatever their names.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize

TRIM = "\t\n\x0b\f\r "
BROADCAST_LINES = 500_000  # eight bytes each
SITE_PARTS = 64
EDGE_LINES = 5
BLANK = 0
FILLED = r"[\p{L}\p{N}]"


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(TRIM))


def _key(line: Column) -> Column:
    """A line's hash; ``BLANK`` if it has no letter or digit."""
    return F.when(line.rlike(FILLED), F.xxhash64(_trimmed(line))).otherwise(F.lit(BLANK))


def _edge_runs(lines: Column) -> Column:
    """The first and last 1 to ``EDGE_LINES`` of the lines, each with the line that comes next to them."""
    lengths = F.sequence(F.lit(1), F.least(F.lit(EDGE_LINES), F.size(lines)))
    first = F.transform(lengths, lambda k: F.struct(F.slice(lines, F.lit(1), k).alias("run"), F.get(lines, k).alias("next")))
    last = F.transform(lengths, lambda k: F.struct(F.slice(lines, -k, k).alias("run"), F.get(lines, F.size(lines) - k - 1).alias("next")))
    return F.when(F.size(lines) > 0, F.array_distinct(F.concat(first, last)))


def boilerplate_lines(pages: DataFrame, text: Column, site: Column, ratio: float = 0.1, least_pages: int = 5, edge_ratio: float = 0.005) -> DataFrame:
    """A row per ``site`` with boilerplate: the hashes of ``lines`` to drop anywhere, and of those to drop at the ``edges``."""
    rows = pages.select(site.alias("site"), text.alias("text")).where(F.col("text").isNotNull())
    hashed = rows.select("site", F.xxhash64("text").alias("page"), F.transform(F.split("text", "\n", -1), _key).alias("all"))
    # one copy of every text: counted by a hash range first, so that a text with many copies is reduced before it is moved
    keyed = hashed.select("site", "page", F.array_distinct("all").alias("lines"))
    distinct = keyed.groupBy("site", "page").agg(F.first("lines").alias("lines"))
    sites = keyed.groupBy("site").agg(F.count_distinct("page").alias("pages"))

    def above(counted: DataFrame, least: float) -> DataFrame:
        often = counted.where(F.col("found") >= least_pages)
        return often.join(sites, often["site"].eqNullSafe(sites["site"])).where(F.col("found") > least * F.col("pages")).drop(sites["site"])

    anywhere = above(distinct.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("found")), ratio)
    filled = hashed.select("site", F.filter("all", lambda x: x != BLANK).alias("filled"))
    runs = filled.select("site", F.explode(_edge_runs(F.col("filled"))).alias("edge")).select("site", "edge.*").distinct()
    edges = above(runs.groupBy("site", "run").agg(F.count("*").alias("found")), edge_ratio)
    found = anywhere.select("site", "line", F.col("line").alias("anywhere")).union(edges.select("site", F.explode("run").alias("line"), F.lit(None).cast("long")))
    return found.groupBy("site").agg(F.collect_set("anywhere").alias("lines"), F.collect_set("line").alias("edges"))


def drop_boilerplate(pages: DataFrame, text: str = "text", site: str = "source", **options) -> DataFrame:
    """The pages as struct ``row``, the text ``cleaned``, and ``dropped``, how many lines went."""
    own, at = F.col(f"`{text}`"), F.col(f"`{site}`")
    found = materialize(boilerplate_lines(pages, own, at, **options), "boilerplate")
    rows = pages.select(F.struct("*").alias("row"), at.alias("of_site"), own.alias("text"))
    lines = found.agg(F.sum(F.size("lines") + F.size("edges") + 10)).first()[0] or 0
    if lines <= BROADCAST_LINES:
        marked = rows.join(F.broadcast(found), rows["of_site"].eqNullSafe(found["site"]), "left")  # texts stay where they are
    else:  # every site's pages are dealt to several tasks, each with a copy of the site's lines
        rows = rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(SITE_PARTS)))
        copies = found.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
        marked = rows.join(copies, rows["of_site"].eqNullSafe(copies["site"]) & (F.coalesce("part", F.lit(0)) == F.col("copy")), "left")
    split = F.split("text", "\n", -1)
    keys = F.when(F.col("lines").isNotNull(), F.transform(split, _key))
    own_line = F.transform("keys", lambda key: (key != BLANK) & ~F.array_contains("edges", key))
    # the first and last line that belong to the page itself; 0 if none does
    placed = marked.withColumn("keys", keys).withColumn("own", own_line) \
        .withColumn("begin", F.array_position("own", True)).withColumn("end", F.size("own") + 1 - F.array_position(F.reverse("own"), True))
    inside = lambda i: (F.col("begin") > 0) & (i + 1 >= F.col("begin")) & (i + 1 <= F.col("end"))
    kept = F.filter(split, lambda line, i: (F.get("keys", i) == BLANK) | (inside(i) & ~F.array_contains("lines", F.get("keys", i))))
    cleaned = F.when(F.col("lines").isNull() | F.col("text").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    emptied = ~F.col("cleaned").rlike(FILLED)
    return placed.withColumn("kept", F.when(F.col("lines").isNotNull(), kept)).withColumn("cleaned", cleaned) \
        .withColumn("cleaned", F.when(emptied, F.col("text")).otherwise(F.col("cleaned"))) \
        .select("row", "cleaned", F.when(F.col("kept").isNull() | (F.col("cleaned") == F.col("text")), 0).otherwise(F.size(split) - F.size("kept")).alias("dropped"))


def without_boilerplate(pages: DataFrame, text: str = "text", site: str = "source", **options) -> DataFrame:
    """The pages with cleaned texts and all their columns in place."""
    cleaned = drop_boilerplate(pages, text, site, **options)
    return cleaned.select(*(F.col("cleaned").alias(c) if c == text else F.col(f"row.`{c}`") for c in pages.columns))
