"""Cut lineage by writing a DataFrame to the shared work folder and reading it back.

Used where one expensive input (parsed and typed messages, a built snowflake)
feeds several plans: it is computed once, stored as Parquet where every
executor can read it, and later stages start from a plain scan.  If an
executor is lost afterwards, its partitions are re-read, not recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import new_work_dir


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh work folder) and return the re-read table."""
    target = path or new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it has fewer.

    Parsing JSON costs far more per row than moving the raw text, so a source
    with few partitions (a topic with few partitions, a file with one large
    row group) is spread before CPU-heavy per-row work.  Sources that are
    already wide pass through without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def after_spread(condition: Column) -> Column:
    """A costly filter condition that is evaluated where the rows are, after :func:`spread`.

    Catalyst moves plain filters below an exchange, back into the few tasks that read the
    source.  One that reads the nondeterministic partition id stays above it.
    """
    return F.when(F.spark_partition_id() >= 0, condition)
