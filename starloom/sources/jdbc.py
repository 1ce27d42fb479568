"""Warehouse tables over JDBC: parallel scans, appends and batch upserts.

These need a database server and its JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str, id_col: str,
              properties: dict[str, str], slices: int = 8) -> DataFrame:
    """Read a whole table in ``slices`` parallel range reads of ``id_col``.

    The bounds come from one small MIN/MAX query; rows outside them still land
    in the first or last slice, so the slice count never changes the result.
    """
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi "
                                   f"FROM {table}) bounds", properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=id_col, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=slices,
                           properties=properties)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 1000) -> None:
    """Append rows; the database fills generated id columns.  No conflict handling."""
    df.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table,
                                                                      properties=properties)


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]):
    """Run statements in one transaction on the driver's JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def jdbc_upsert_batch(batch: DataFrame, batch_id: int, url: str, table: str, key: list[str],
                      columns: list[str], seq: str, properties: dict[str, str],
                      batches_table: str = "applied_batches", retries: int = 5) -> None:
    """Upsert one micro-batch: one row per key (latest by ``seq``), staged, then merged.

    The staging table is rewritten per batch; the MERGE and the record of the
    batch id commit together, so a batch retried after a failure is skipped
    once applied and never duplicates rows.  Records whose key is NULL match
    nothing; each is inserted as its own row through the same staged MERGE
    (its NULL key never equals a stored key).
    """
    spark = batch.sparkSession
    keyed = batch.where(F.col(key[0]).isNotNull())
    latest = (keyed.groupBy(*key)
              .agg(F.max_by(F.struct(*[c for c in columns if c not in key]), F.col(seq))
                   .alias("__r"))
              .select(*key, *[F.col(f"__r.{c}").alias(c) for c in columns if c not in key])
              .unionByName(batch.where(F.col(key[0]).isNull()).select(*key, *[
                  c for c in columns if c not in key])))
    stage = f"{table}_stage"
    latest.write.mode("overwrite").option("batchsize", "1000").jdbc(url, stage,
                                                                    properties=properties)
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in key)
    names = ", ".join(columns)
    merge = (f"MERGE INTO {table} t USING {stage} s ON {on} "
             f"WHEN MATCHED THEN UPDATE SET {updates} "
             f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES "
             f"({', '.join('s.' + c for c in columns)})")
    guard = (f"INSERT INTO {batches_table} (table_name, batch_id) "
             f"VALUES ('{table}', {int(batch_id)})")
    for attempt in range(retries):
        try:
            _execute(spark, url, properties, [guard, merge])
            return
        except Exception as exc:
            if "unique" in str(exc).lower() or "duplicate" in str(exc).lower():
                return
            if attempt == retries - 1:
                raise
