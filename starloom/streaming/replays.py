"""Messages that a topic delivers again, kept from counting twice.

A message is a replay if an earlier one with exactly the same value came at most
``hours`` before it, whether or not that one was a replay.  The time of a message is the
latest time stamp up to it, so a clock that steps back does no harm.

The store keeps when each value last came, as a digest, in folders per batch.  A batch
reads only earlier ones, so it can be replayed itself, and a restart knows what was
there before.  Values too old to matter are skipped when reading and left out when
the folders are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.coerce import is_json_object
from starloom.operators.carry import last_before
from starloom.streaming.star_store import BATCH, StarStore

SEEN, CLOCK = "seen_messages", "clock"  # the digest of no value, under which the latest time is kept


class ReplayFilter:
    def __init__(self, store: StarStore, hours: int = 720, compact_every: int | None = None, stretch: int = 100_000):
        self.store, self.hours, self.compact_every, self.stretch = store, hours, compact_every, stretch

    def _earlier(self, before: int) -> DataFrame:
        """When each value last came in batches before ``before``."""
        if not any(n < before for n in self.store.numbered_folders(self.store.table_path(SEEN), BATCH)):
            return self.store.spark.createDataFrame([], "digest string, time timestamp")
        return self.store.history(SEEN, before).groupBy("digest").agg(F.max("time").alias("time"))

    def _timed(self, messages: DataFrame, earlier: DataFrame) -> DataFrame:
        """Add each message's time and the stretch of offsets it lies in."""
        placed = messages.withColumn("stretch", F.floor(F.col("msg_offset") / self.stretch))
        so_far = Window.partitionBy("stretch").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, 0)
        clock = earlier.where(F.col("digest") == CLOCK).select(F.lit(-1).cast("bigint").alias("stretch"), "time")
        ends = placed.groupBy("stretch").agg(F.max("msg_timestamp").alias("time")).unionByName(clock)
        before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # a row per stretch
        starts = ends.select("stretch", F.max("time").over(before).alias("start"))
        return placed.withColumn("time", F.max("msg_timestamp").over(so_far)).join(starts, "stretch").withColumn("time", F.greatest("time", "start")).drop("start")

    def new_messages(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The messages of a batch that aren't replays; those that aren't JSON objects all stay."""
        earlier = self._earlier(batch_id)
        digest = F.when(F.coalesce(is_json_object(), F.lit(False)), F.sha2("value", 256))
        self.store.write(self._timed(messages, earlier).withColumn("digest", digest), "timed_messages", batch_id)
        timed = self.store.spark.read.parquet(self.store.batch_path("timed_messages", batch_id))

        last = timed.where("digest is not null").groupBy("digest").agg(F.max("time").alias("time"))
        clock = timed.agg(F.max("time").alias("time")).select(F.lit(CLOCK).alias("digest"), "time")
        self.store.write(last.unionByName(clock), SEEN, batch_id)

        window = F.expr(f"interval {self.hours} hours")
        start = timed.agg((F.min("time") - window).alias("start"))
        known = earlier.join(last.select("digest"), "digest", "left_semi").crossJoin(F.broadcast(start)).where("time >= start") \
            .select("digest", "time", F.lit(-1).cast("bigint").alias("stretch"), F.lit(-1).cast("bigint").alias("msg_offset"))
        sent = timed.where("digest is not null").select("digest", "time", "stretch", "msg_offset").unionByName(known)
        compared = last_before(sent, ["digest"], F.col("msg_offset"), F.col("time"), F.col("stretch"), "previous")
        replays = compared.where((F.col("msg_offset") >= 0) & (F.col("previous") + window >= F.col("time"))).select("msg_offset")
        fresh = timed.join(replays, "msg_offset", "left_anti").select(*messages.columns)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)
        return fresh

    def compact(self, upto: int) -> None:
        """Bring the times up to batch ``upto`` together; forget values that no later message can repeat."""
        if self.store.latest_snapshot(SEEN, upto + 1) != upto:
            seen = self._earlier(upto + 1)
            now = seen.where(F.col("digest") == CLOCK).select(F.col("time").alias("now"))
            recent = seen.crossJoin(F.broadcast(now)).where(F.col("time") + F.expr(f"interval {self.hours} hours") >= F.col("now")).drop("now")  # one row
            recent.withColumn(BATCH, F.lit(upto)).write.mode("overwrite").parquet(self.store.snapshot_path(SEEN, upto))
