"""CSV export files: a typed staging load and a header-aware text scan.

Export files are read whole by one task each (quoted fields may span lines, so
a file cannot be split).  A row's position inside its file comes from
``monotonically_increasing_id`` taken straight after the scan, where a file's
rows are consecutive inside one partition: position = id - first id of the
file.  Only a one-row-per-file table is aggregated, so no data row is sorted
or shuffled to number it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.schemas import FEED_NAMES, feed_schema

# Unquoted empty fields read as this marker and then as NULL, while a quoted
# empty field stays an empty string.
NULL_MARKER = "\u0000"
TYPED_PATTERN = "MOCK_DATA*.csv"
SCAN_PATTERNS = ("*MOCK_DATA*.csv", "*mock_data*.csv")


def file_name_col():
    """The scanned file's name, decoded from the URI form Spark reports."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _reader(spark: SparkSession, pattern: str):
    return (spark.read.option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("nullValue", NULL_MARKER).option("encoding", "UTF-8")
            .option("pathGlobFilter", pattern))


def with_file_positions(rows: DataFrame, group: list[str], pos: str = "__pos") -> DataFrame:
    """Add ``row_number`` (1-based within each ``group``) and ``file_seq``, the
    position across all groups ordered by ``group`` then row.

    ``rows`` must carry ``pos`` from ``monotonically_increasing_id`` taken
    directly after the scan.  The per-file table (one row per file) is the only
    thing ranked; its window runs over files, not rows.
    """
    files = rows.groupBy(*group).agg(F.min(pos).alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (rows.join(files, group)
            .withColumn("row_number", (F.col(pos) - F.col("__first") + 1).cast("int"))
            .withColumn("file_seq", (F.col("__offset") + F.col("row_number")).cast("long"))
            .drop("__first", "__n", "__offset", pos))


def read_typed_exports(spark: SparkSession, folder: str, pattern: str = TYPED_PATTERN,
                       with_arrival: bool = False, names: list[str] | None = None) -> DataFrame:
    """Files named like ``pattern`` as the typed 50-column staging table, by position.

    Each file's header line is skipped.  A value that does not fit its type
    fails the read (FAILFAST), so a write of the result writes nothing.  With
    ``with_arrival`` the rows also carry ``source_file`` and ``arrival_seq``
    (file-name order, then row order).  ``names`` limits the read to some of the files.
    """
    reader = (_reader(spark, pattern).schema(feed_schema()).option("header", True)
              .option("dateFormat", "M/d/yyyy").option("mode", "FAILFAST"))
    df = reader.csv(folder)
    if names is not None:
        df = df.where(file_name_col().isin(names))  # Spark doesn't open the other files
    if not with_arrival:
        return df
    df = df.select("*", file_name_col().alias("source_file"),
                   F.monotonically_increasing_id().alias("__pos"))
    return (with_file_positions(df, ["source_file"])
            .withColumnRenamed("file_seq", "arrival_seq").drop("row_number"))


def _filled(cells: str):
    """How many cells there are up to the last one that holds something."""
    return F.array_max(F.transform(cells, lambda c, i: F.when(c.isNotNull(), i + 1).otherwise(0)))


def widest_header(spark: SparkSession, folder: str, patterns: tuple[str, ...]) -> int:
    """The most cells that a matching file's header can have.

    A header cell may hold line breaks, so the header is a record, not a line.  Read with a
    single column, a record of several cells is kept whole as a bad one.
    """
    widths = []
    for pattern in patterns:
        records = _reader(spark, pattern).schema("_c0 string, _record string").option("columnNameOfCorruptRecord", "_record").csv(folder)
        cells = F.size(F.split(F.coalesce("_record", "_c0"), ","))
        first = records.select("_metadata.file_path", F.monotonically_increasing_id().alias("pos"), cells.alias("width"))
        widths.append(first.groupBy("file_path").agg(F.min_by("width", "pos").alias("width"))
                      .agg(F.max("width")).first()[0] or 0)
    return max(widths)


def _last_of_each(header):
    """The places of a header's names; of a repeated name, the last."""
    return F.filter(F.transform(header, lambda _, i: i), lambda i: ~F.array_contains(
        F.slice(header, i + 2, F.size(header)), F.get(header, i)))


def read_export_rows(spark: SparkSession, folder: str,
                     patterns: tuple[str, ...] = SCAN_PATTERNS) -> DataFrame:
    """Data rows of the files matching any pattern, with their file's header.

    A file matching two patterns is read once per pattern (``copy`` tells the
    reads apart).  Columns: file_name, copy, row_number, file_seq, header
    (array of names) and fields (array of texts aligned with header; NULL for
    an unquoted empty field).  An empty header cell keeps its place under the
    name "".  A row with more fields than its header fails the read.
    """
    width = widest_header(spark, folder, patterns) + 1  # one more, to notice longer rows
    schema = ", ".join(f"_c{i} string" for i in range(width))
    reads = []
    for copy, pattern in enumerate(patterns):
        raw = _reader(spark, pattern).schema(schema).option("header", False) \
            .option("mode", "PERMISSIVE").csv(folder)
        reads.append(raw.select(file_name_col().alias("file_name"),
                                F.lit(copy).alias("copy"),
                                F.monotonically_increasing_id().alias("__pos"),
                                F.array(*[f"_c{i}" for i in range(width)]).alias("__all")))
    rows = reduce(DataFrame.unionByName, reads)
    rows = with_file_positions(rows, ["file_name", "copy"])
    header = (rows.where(F.col("row_number") == 1)
              .select("file_name", "copy", F.transform(F.slice("__all", F.lit(1), _filled("__all")),
                                                       lambda c: F.coalesce(c, F.lit(""))).alias("header"))
              .withColumn("places", _last_of_each(F.col("header"))))
    data = rows.where(F.col("row_number") > 1).join(header, ["file_name", "copy"])
    return data.select(
        "file_name", "copy", (F.col("row_number") - 1).alias("row_number"),
        "file_seq", F.transform("places", lambda i: F.get("header", i)).alias("header"),
        F.when(_filled("__all") > F.size("header"),
               F.raise_error(F.concat(F.lit("more fields than header cells in "), "file_name")).cast("array<string>"))
        .otherwise(F.transform("places", lambda i: F.get("__all", i))).alias("fields"))


def scan_by_header(rows: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One text column per feed name, aligned by header name across files.

    A name missing from a file's header is NULL; an empty field is "".
    Columns outside ``names`` (such as a notes column) are dropped.
    """
    names = names or FEED_NAMES
    by_name = F.map_from_arrays("header", "fields")
    return rows.select(
        "file_name", "row_number",
        *[F.when(F.array_contains("header", n), F.coalesce(by_name[n], F.lit(""))).alias(n)
          for n in names])
