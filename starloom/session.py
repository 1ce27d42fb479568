"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins at run time: a
# dimension whose shuffled size is under the broadcast threshold becomes a
# broadcast join, a larger one stays a sort-merge join, and skewed partitions
# (one hot product can hold a tenth of all sales) are split.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so the
    folder must be visible to every executor.  When the setting is absent and
    the session runs in local mode (tests, a laptop), a private folder is
    created and registered as the checkpoint folder; on a cluster a missing
    setting is an error rather than a silent fallback to node-local disk.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
        if folder:
            folder = os.path.dirname(folder.rstrip("/"))
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="starloom-")
        spark.sparkContext.setCheckpointDir(folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle width, used to size hash buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def run_concurrently(tasks: list, max_workers: int = 4) -> list:
    """Run independent Spark actions from several driver threads; return results in order.

    Small jobs (a dimension upsert, a mart write) leave most cores idle when
    run one after another; submitted together, the scheduler interleaves
    their stages.  The first failure is raised after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor
    if len(tasks) <= 1 or max_workers <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        errors = [f.exception() for f in futures]
        for error in errors:
            if error is not None:
                raise error
        return [f.result() for f in futures]
