"""A star schema kept current one micro-batch at a time, on plain Parquet.

Plain Parquet has no MERGE and Spark cannot overwrite a folder it is reading,
so every table is a folder of per-batch sub-folders (``batch=N``):

* a dimension's ``batch=N`` holds the rows batch N changed or added; the
  current table is the row of each id from its latest batch;
* ``records`` holds batch N's parsed and typed messages, so the upserts start
  from a plain scan and the batch can be audited;
* ``fact_sales``, ``rejects`` and ``fact_rejects`` hold what batch N appended;
* ``batch=-1`` holds the initial tables.

Batch N reads only batches before N and overwrites its own sub-folders, so
re-running it after a failure (Structured Streaming replays the same offsets
under the same batch id) rewrites identical rows: no fact is lost or doubled
and no id moves.  Dimensions are written before facts within a batch.

Every so many batches the dimensions are compacted: a snapshot of the current
rows takes the place of all earlier sub-folders, which later batches neither
list for reading nor open.  A snapshot counts once Spark has committed it
whole, so a compaction that breaks off leaves the store as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize, spread
from starloom.plans import messages as MSG
from starloom.plans import star as ST
from starloom.session import run_concurrently

BATCH = "batch"
INITIAL_BATCH = -1
SNAPSHOTS = "_snapshots"
UPTO = "upto"
APPEND_TABLES = ("records", "fact_sales", "rejects", "fact_rejects")
COUNTED_TABLES = ("dim_customer", "dim_seller", "dim_product", "dim_store", "dim_time",
                  "fact_sales", "rejects")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class StarStore:
    """The star's tables below ``root``, updated batch by batch."""

    def __init__(self, spark: SparkSession, root: str, seq: str = "msg_offset",
                 sale_ids: str = "sequence", parallelism: int = 5, order: Column | None = None,
                 compact_every: int | None = None):
        """``seq`` names the messages' unique number, which also orders them.

        Messages that can arrive out of order need ``order``, an array of
        numbers made from their columns; then any batches in any order give
        the same tables.
        """
        self.spark = spark
        self.order = order
        self.compact_every = compact_every
        self.dims = ST.ALL_DIMS if order is None else tuple(map(ST.with_order, ST.ALL_DIMS))
        self.parallelism = parallelism
        self.root = root.rstrip("/")
        self.seq = seq
        self.sale_ids = sale_ids

    # ------------------------------------------------------------ layout
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.table_path(table)}/{BATCH}={batch_id}"

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.batch_path(table, batch_id))

    def snapshot_path(self, table: str, upto: int) -> str:
        return f"{self.root}/{SNAPSHOTS}/{table}/{UPTO}={upto}"

    def numbered_folders(self, folder: str, prefix: str, complete: bool = False) -> list[int]:
        """The numbers of the sub-folders ``prefix=<number>``, on request only of committed ones."""
        if not path_exists(self.spark, folder):
            return []
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith(f"{prefix}=") and (not complete or fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def latest_snapshot(self, table: str, before: int | None = None) -> int | None:
        """The newest compaction point of ``table`` usable before batch ``before``."""
        points = self.numbered_folders(f"{self.root}/{SNAPSHOTS}/{table}", UPTO, complete=True)
        return max((p for p in points if before is None or p < before), default=None)

    def history(self, table: str, before: int | None = None) -> DataFrame:
        """Rows of ``table`` from batches before ``before``.

        After a compaction the latest snapshot stands for every batch up to
        its point, so only later batch folders are read.
        """
        upto = self.latest_snapshot(table, before) if table not in APPEND_TABLES else None
        batches = [n for n in self.numbered_folders(self.table_path(table), BATCH)
                   if (before is None or n < before) and (upto is None or n > upto)]
        parts = []
        if upto is not None:
            parts.append(self.spark.read.parquet(self.snapshot_path(table, upto)))
        if batches or upto is None:
            parts.append(self.spark.read.option("basePath", self.table_path(table))
                         .parquet(*[self.batch_path(table, n) for n in batches]))
        return reduce(DataFrame.unionByName, parts)

    def compact(self, upto: int) -> None:
        """Write each dimension's current rows as of batch ``upto`` as a snapshot.

        Later reads start from the snapshot instead of every earlier batch
        folder, so a batch's cost stops growing with the stream's age.  Older
        folders are left in place for the retention policy of the storage.
        """
        run_concurrently([lambda dim=dim: self.current(dim, upto + 1).withColumn(BATCH, F.lit(upto))
                          .write.mode("overwrite").parquet(self.snapshot_path(dim.table, upto))
                          for dim in self.dims if self.latest_snapshot(dim.table, upto + 1) != upto],
                         self.parallelism)

    @staticmethod
    def latest_per_id(history: DataFrame, dim: ST.StarDim) -> DataFrame:
        """The row of each id from its latest batch; partial aggregation reduces rows before they move."""
        latest = history.groupBy(dim.id_col).agg(
            F.max_by(F.struct(*dim.columns), F.col(BATCH)).alias("__row"))
        return latest.select(dim.id_col, *[F.col(f"__row.{c}").alias(c) for c in dim.columns])

    def current(self, dim: ST.StarDim, before: int | None = None) -> DataFrame:
        return self.latest_per_id(self.history(dim.table, before), dim)

    # ----------------------------------------------------------- loading
    def initialize(self, initial: dict[str, DataFrame]) -> None:
        """Write the starting tables once; an existing store is left as it is."""
        tasks = []
        for dim in self.dims:
            if path_exists(self.spark, f"{self.batch_path(dim.table, INITIAL_BATCH)}/_SUCCESS"):
                continue
            rows = ST.empty_dimension(self.spark, dim)
            if (start := initial.get(dim.table)) is not None:
                rows = ST.conform(start.withColumns({c: F.lit(None) for c in (ST.LATEST, ST.FIRST)
                                                     if c in dim.columns}), dim)
            tasks.append(lambda rows=rows, dim=dim: self.write(rows, dim.table, INITIAL_BATCH))
        run_concurrently(tasks, self.parallelism)

    def _upsert(self, dim: ST.StarDim, typed: DataFrame, batch_id: int) -> DataFrame:
        """Write batch ``batch_id``'s changes to one dimension; return its lookup rows."""
        seq = self.seq
        hist = self.history(dim.table, batch_id)
        keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in dim.key])
        keys = typed.where(keyed).select(*dim.key).distinct()
        existing = self.latest_per_id(hist.join(keys, list(dim.key), "left_semi"), dim)
        top = hist.agg(F.max(dim.id_col).alias("max_id"))
        if dim is ST.DIM_TIME:
            changes = ST.time_changes(existing, typed, seq, top)
        elif self.order is not None:
            changes = ST.ordered_changes(existing, typed, dim, seq, top, materialize)
        else:
            changes = ST.upsert_changes(existing, typed, dim, seq, top, materialize)
        self.write(changes, dim.table, batch_id)
        written = self.spark.read.parquet(self.batch_path(dim.table, batch_id))
        if dim is not ST.DIM_TIME:
            return written
        return ST.conform(existing, dim).unionByName(ST.conform(written, dim))

    def apply_records(self, typed: DataFrame, batch_id: int) -> None:
        """Upsert the dimensions from typed records, then append their facts.

        The five dimensions are independent, so their upserts run as
        concurrent jobs; facts start only after all of them are written.
        """
        dims = self.dims
        lookups = dict(zip([d.table for d in dims], run_concurrently(
            [lambda d=d: self._upsert(d, typed, batch_id) for d in dims], self.parallelism)))
        facts = ST.resolve_facts(typed, lookups, self.seq, self.sale_ids)
        run_concurrently([lambda: self.write(facts, "fact_sales", batch_id),
                          lambda: self.write(ST.fact_rejects(typed, self.seq), "fact_rejects",
                                             batch_id)], self.parallelism)

    def process_messages(self, messages: DataFrame, batch_id: int) -> None:
        """One micro-batch of raw topic messages: quarantine, type, upsert, append."""
        keep = (self.seq,)
        if self.order is not None:
            messages, keep = messages.withColumn(ST.ORDER, self.order), (self.seq, ST.ORDER)
        messages = spread(messages)
        self.write(MSG.message_rejects(messages, keep[:1]), "rejects", batch_id)
        self.write(MSG.coerce_lenient(MSG.parse_messages(messages, keep, with_kinds=True), keep),
                   "records", batch_id)
        self.apply_records(self.spark.read.parquet(self.batch_path("records", batch_id)),
                           batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    # ----------------------------------------------------------- reading
    def table(self, table: str) -> DataFrame:
        """The current content of a star table."""
        for dim in self.dims:
            if dim.table == table:
                return self.current(dim)
        return self.history(table).drop(BATCH)

    def described_facts(self) -> DataFrame:
        """All facts with the current columns of the dimension rows that their ids name."""
        return ST.facts_with_dimensions(self.table("fact_sales"), {d.table: self.table(d.table) for d in self.dims})

    def counts(self, tables: tuple[str, ...] = COUNTED_TABLES) -> DataFrame:
        parts = []
        for name in tables:
            if not path_exists(self.spark, self.table_path(name)):
                parts.append(self.spark.createDataFrame([(name, 0)],
                                                        "table_name string, row_count bigint"))
                continue
            parts.append(self.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
        return reduce(DataFrame.unionByName, parts)
