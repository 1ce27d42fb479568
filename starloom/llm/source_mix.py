"""Mixes sources to target weights on a low-discrepancy schedule.

A source's documents, shuffled, form a stream of tokens that starts over at its
end; the stream is read in blocks of equal size.  Slot t of the mix belongs to
the source under the t-th point of the golden-ratio sequence, mapped through the
cumulative targets.  Such points fill every stretch of the schedule evenly, so
each source keeps its share not only overall but in any window of the mix.  The
n-th slot of a source takes its n-th block.  The schedule ends for a source when
its target is reached; slots that the points leave short of it, a few at most,
follow at the end.

Nothing is ordered in one place: documents are ranked inside hash ranges, slots
inside runs of slots, and both ranks are completed with sums per range or run.
A source with most of the documents is thus spread like any other.

The same documents give the same mix, however they are divided into files and
partitions: their order is drawn from id, source and text, and copies equal in
all three are numbered.  The driver holds one row per source.  A null text, or one without tokens, has size
0 and is never taken; a null source is a source; an empty table gives an empty
mix.  Rows that repeat an id are documents of their own.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.ordering import range_part
from starloom.operators.materialize import materialize

WEIGHTS = (5.0, 2.0, 1.0)
GOLDEN = 679_539_743_887  # the golden ratio's fraction, 0.618..., in units of 2 ** -40
RANGE_TOKENS = 1 << 22    # tokens of one source ranked by one task, about
RUN_SLOTS = 1 << 16       # slots ranked by one task
COPY_PARTS = 1 << 12      # tasks that number the copies of one document, at most


def word_count(text: Column) -> Column:
    """Runs of anything but space, tab, newline, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = 3.0) -> dict:
    """Tokens to take from each source, given its size.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total of all sizes.  No target exceeds ``most_repeats`` times its source's size;
    the excess is shared by weight among the others until none exceeds it.
    """
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, left = {}, float(sum(sizes.values()))
    while open_ := [s for s in names if s not in fixed]:
        unit = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if unit * weight[s] > most_repeats * sizes[s]]
        if not over:
            return fixed | {s: unit * weight[s] for s in open_}
        for s in over:
            fixed[s] = most_repeats * sizes[s]
            left -= fixed[s]
    return fixed


def schedule(spark: SparkSession, targets: dict, block: int) -> DataFrame:
    """The mix's slots: ``slot``, ``code`` (a source's place in ``targets``) and ``turn``, counted from 0 in each source.

    A source has as many slots as its target has blocks.
    """
    total = sum(targets.values())
    slots = -(-int(total) // block)
    t = F.col("id")
    # t * GOLDEN modulo 2 ** 40, in two steps that stay inside 64 bits
    low, high = t % (1 << 20), F.floor(t / (1 << 20)) % (1 << 20)
    point = (low * GOLDEN + high * (GOLDEN * (1 << 20) % (1 << 40))) % (1 << 40)
    reached = [round(x / total * (1 << 40)) for x in accumulate(targets.values())] if total else []
    code = range_part(point, reached[:-1])
    drawn = spark.range(slots).select(t.alias("slot"), code.alias("code"), F.floor(t / RUN_SLOTS).alias("run"))
    runs = drawn.groupBy("code", "run").count()
    before = runs.withColumn("before", F.coalesce(F.sum("count").over(Window.partitionBy("code").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    turn = F.row_number().over(Window.partitionBy("code", "run").orderBy("slot")) - 1
    ranked = drawn.withColumn("turn", turn).join(before.drop("count"), ["code", "run"]).select("slot", "code", (F.col("turn") + F.col("before")).alias("turn"))
    needs = spark.createDataFrame([(k, -(-int(x + 0.5) // block)) for k, x in enumerate(targets.values())], "code int, blocks bigint")
    reached_by = needs.join(runs.groupBy("code").agg(F.sum("count").alias("drawn")), "code", "left").select("code", "blocks", F.coalesce("drawn", F.lit(0)).alias("drawn"))
    late = reached_by.where("drawn < blocks").select("code", "drawn", F.explode(F.sequence("drawn", F.col("blocks") - 1)).alias("turn"))
    late = late.select((slots + (F.col("turn") - F.col("drawn")) * len(targets) + F.col("code")).alias("slot"), "code", "turn")
    return ranked.join(needs, "code").where("turn < blocks").select("slot", "code", "turn").union(late)


def number_copies(rows: DataFrame) -> DataFrame:
    """Add ``copy``, which numbers rows of equal ``key`` and ``doc_id`` from 0.

    Such rows are dealt to parts by ``row``, numbered there, and shifted by the sizes
    of lower parts, so that no task gets all copies of one document.
    """
    same = ["key", "doc_id", "part"]
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(COPY_PARTS)))
    sizes = dealt.groupBy(*same).agg(F.count("*").alias("many"))
    lower = Window.partitionBy("key", "doc_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.withColumn("shift", F.sum("many").over(lower)).where("shift > 0").select(*(F.col(c).alias(f"of_{c}") for c in same), "shift")
    inside = F.row_number().over(Window.partitionBy(*same).orderBy("row")) - 1
    at = (F.col("key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of_doc_id")) & (F.col("part") == F.col("of_part"))
    return dealt.withColumn("inside", inside).join(shifts, at, "left").select(*rows.columns, (F.col("inside") + F.coalesce("shift", F.lit(0))).alias("copy"))


def mix_sources(documents: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id", block: int = 256,
                weights: tuple[float, ...] = WEIGHTS, most_repeats: float = 3.0, seed: int = 7, row: str | None = None, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Returns the documents and the mix.

    The documents have ``row``, ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    The mix has a row for each stretch of a document in a block: ``slot``, ``row``,
    ``first`` (its first token) and ``taken`` (tokens).  ``row`` names a column that tells
    rows apart, if there is one; else rows are numbered.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"), size.cast("long").alias("size"),
                            (F.col(f"`{row}`") if row else F.monotonically_increasing_id()).alias("row"),
                            F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{source}`"), F.col(f"`{text}`")).alias("key"))
    rows = materialize(rows, "sizes")  # fixes the numbers, and counts tokens once
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}  # a row per source
    targets = source_targets(sizes, weights, most_repeats)
    known = spark.createDataFrame([(k, s, sizes[s], float(t)) for k, (s, t) in enumerate(targets.items())], "code int, source string, source_size bigint, target double")
    listed = rows.join(known, rows["source"].eqNullSafe(known["source"])).drop(known["source"])

    # a document's place in its source's shuffled stream
    shuffled = number_copies(listed.where("size > 0")).withColumn("key", F.xxhash64("key", "copy"))
    ranges = F.greatest(F.lit(1), F.ceil(F.col("source_size") / RANGE_TOKENS))
    shuffled = shuffled.withColumn("range", F.pmod(F.shiftrightunsigned("key", 20), ranges))
    whole = shuffled.groupBy("code", "range").agg(F.sum("size").alias("range_size"))
    whole = whole.select("code", "range", F.coalesce(F.sum("range_size").over(Window.partitionBy("code").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("code", "range").orderBy("key", "doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    streams = shuffled.withColumn("inside", inside).join(whole, ["code", "range"]).withColumn("begin", F.col("before") + F.col("inside"))

    # each time that the stream comes round, the document covers some blocks
    end = F.least(F.col("begin") + F.col("size") + F.col("round") * F.col("source_size"), F.round("target").cast("long"))
    rounds = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1))
    covered = streams.withColumn("round", F.explode(rounds)).select("row", "code", (F.col("begin") + F.col("round") * F.col("source_size")).alias("at"), end.alias("end")).where("at < end")
    pieces = covered.withColumn("turn", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("end") - 1) / block)))) \
        .select("row", "code", "turn", F.greatest(F.lit(0), F.col("turn") * block - F.col("at")).alias("first"),
                (F.least("end", (F.col("turn") + 1) * block) - F.greatest("at", F.col("turn") * block)).alias("taken"))
    slots = schedule(spark, targets, block) if targets else spark.createDataFrame([], "slot bigint, code int, turn bigint")
    mixed = pieces.join(slots, ["code", "turn"]).select("slot", "row", "first", "taken")
    return listed.select("row", "doc_id", "source", "size", "source_size", "target"), mixed


def taken_by_document(documents: DataFrame, size: Column, **options) -> DataFrame:
    """Per document, the tokens that the mix takes from it in all, repeats counted, and the first slot that it fills."""
    listed, mixed = mix_sources(documents, size, **options)
    taken = mixed.groupBy("row").agg(F.sum("taken").alias("taken"), F.min("slot").alias("first_slot"))
    return listed.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source", "first_slot")


def repeat_by_mix(documents: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", **options) -> DataFrame:
    """The mix as whole documents: each as often as the mix takes it, with its columns as they are.

    Of a source, at most one document is taken in part; it counts if at least half is taken.
    """
    numbered = materialize(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    inner = numbered.select("row", F.col(f"document.`{text}`").alias("text"), F.col(f"document.`{source}`").alias("source"), F.col(f"document.`{doc_id}`").alias("doc_id"))
    listed, mixed = mix_sources(inner, word_count(F.col("text")), row="row", **options)
    times = mixed.groupBy("row").agg(F.sum("taken").alias("taken")).join(listed.select("row", "size"), "row") \
        .select("row", F.round(F.col("taken") / F.col("size")).cast("int").alias("times")).where("times > 0")
    return numbered.join(times, "row").select("document", F.explode(F.sequence(F.lit(1), "times")).alias("time")).select("document.*")
