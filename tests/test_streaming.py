"""Streaming jobs: exactly-once results across restarts, and line de-duplication semantics."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

from pyspark.sql import functions as F

from saleslake.plans.tables import TXN_SCHEMA, load


def _land(lines, base, days_before=None):
    """Writes one Parquet file per UTC arrival day (optionally only days before a date), oldest first."""
    by_day = lines.withColumn("_day", F.to_date(F.col("arrived_at")))
    if days_before is not None:
        by_day = by_day.where(F.col("_day") < F.lit(days_before))
    days = sorted(r._day for r in by_day.select("_day").distinct().collect())
    for i, d in enumerate(days):
        folder = f"{base}/day={d.isoformat()}"
        if os.path.exists(folder):
            continue
        by_day.where(F.col("_day") == F.lit(d)).drop("_day").coalesce(1).write.parquet(folder)
        for f in glob.glob(f"{folder}/*.parquet"):
            os.utime(f, (1_600_000_000 + i, 1_600_000_000 + i))
    return f"{base}/*/*.parquet"


def _brute_dedupe(rows, horizon):
    last: dict = {}
    kept = []
    for r in sorted(rows, key=lambda r: r[-1]):
        key = r[:-1]
        if key not in last or r[-1] - last[key] > horizon:
            kept.append(r)
            last[key] = r[-1]
    return sorted(kept, key=str)


def test_incremental_load_resumes_and_reruns_without_duplicates(spark, tiny, scratch):
    from saleslake.plans import incremental, silver

    lines = load(spark, tiny, "txn_lines").withColumn("_day", F.to_date("arrived_at"))
    days = sorted(r._day for r in lines.select("_day").distinct().collect())
    folders = {}
    for d in days:
        path = f"{scratch}/batches/day={d.isoformat()}"
        lines.where(F.col("_day") == F.lit(d)).drop("_day").coalesce(1).write.parquet(path)
        folders[d] = path
    table, control = f"{scratch}/fact", f"{scratch}/control"
    half = dict(list(folders.items())[: len(folders) // 2])
    incremental.load_batches(spark, half, table, control)
    assert incremental.last_loaded(spark, control) == max(half)
    incremental.load_batches(spark, folders, table, control)
    final = incremental.load_batches(spark, folders, table, control, reload=True)
    expected = silver.fact_transactions(load(spark, tiny, "txn_lines")).drop("year", "month", "day")
    got = sorted(tuple(r)[:6] for r in final.collect())
    assert got == sorted(tuple(r) for r in expected.collect())


def test_reloaded_day_without_clean_lines_is_emptied(spark, scratch):
    from saleslake.plans import incremental

    def batch(name, day, quantity):
        line = ("1", "1/2/2023", "P", "C", quantity, "2.5", dt.datetime(2023, 1, day, 12))
        spark.createDataFrame([line], TXN_SCHEMA).write.parquet(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    table, control = f"{scratch}/fact", f"{scratch}/control"
    days = {dt.date(2023, 1, 3): batch("a", 3, "4"), dt.date(2023, 1, 4): batch("b", 4, "5")}
    assert incremental.load_batches(spark, days, table, control).count() == 2
    corrected = {dt.date(2023, 1, 3): batch("c", 3, "none")}
    left = incremental.load_batches(spark, corrected, table, control, reload=True).collect()
    assert [(r.Quantity, r.arrival_date) for r in left] == [(5, dt.date(2023, 1, 4))]
