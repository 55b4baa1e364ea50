"""Nearest vectors by cosine: probed lists, scanned a few dimensions at a time.

Vectors lie in lists around centroids, and a query reads the lists nearest to
it. All vectors are turned by one random rotation, which spreads their length
evenly over the dimensions, so the first few tell much of a distance. Within a
list, a block of columns is added at a time; a hypothesis test then abandons
each candidate whose part of the distance already makes the whole one
improbable to be among the nearest. What is left is measured exactly.

An audit compares sampled queries with all vectors. It says how many lists
must be probed, and judges the answers; if they fall short, more lists are
probed and the test gives way, up to an exact scan of everything.

Equal vectors are one candidate that keeps its smallest ids, as no others could
be in an answer. Lists are dealt into cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.operators.joins import spread_join
from saleslake.plans.tables import load
from saleslake.session import checkpoint_root, ship_package

COLUMNS = 16  # dimensions added at a time
QUERIES, ROWS = 256, 4096  # compared at once, which bounds a task's memory


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones go on with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def _rotation(size: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def _centroids(unit: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """``n`` or fewer directions that the unit vectors gather around."""
    centres = unit[:n]
    for _ in range(rounds):
        own = (unit @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, own, unit)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 0, total / np.maximum(length, 1e-300), centres)
    return centres


def _best(who: np.ndarray, far: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest values of each query."""
    order = np.lexsort((far, who))
    ranked = who[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def scan(rows: np.ndarray, queries: np.ndarray, limit: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) positions of up to ``k`` nearest rows of each query, found dimension block by block.

    ``rows`` and ``queries`` are unit vectors after the rotation; ``limit``
    bounds the squared distance of each query's k-th nearest. A candidate is
    abandoned once its distance so far exceeds what a true one would show, by
    ``slack`` standard errors; with an infinite slack none is lost.
    """
    size = rows.shape[1]
    found = []
    for q0 in range(0, len(queries), QUERIES):
        asked, most = queries[q0 : q0 + QUERIES], limit[q0 : q0 + QUERIES].copy()
        who, row, far = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for r0 in range(0, len(rows), ROWS):
            block = rows[r0 : r0 + ROWS]
            part = 2 * np.maximum(0, 0.5 * ((asked[:, :COLUMNS] ** 2).sum(axis=1)[:, None] + (block[:, :COLUMNS] ** 2).sum(axis=1)) - asked[:, :COLUMNS] @ block[:, :COLUMNS].T)
            seen = min(COLUMNS, size)
            i, j = np.nonzero(part <= (most * _share(seen, size, slack))[:, None])
            part = part[i, j]
            while seen < size:
                upto = min(seen + COLUMNS, size)
                part = part + ((asked[i, seen:upto] - block[j, seen:upto]) ** 2).sum(axis=1)
                seen = upto
                near = part <= most[i] * _share(seen, size, slack)
                i, j, part = i[near], j[near], part[near]
            who, row, far = np.concatenate([who, i]), np.concatenate([row, j + r0]), np.concatenate([far, part])
            kept = _best(who, far, k)
            who, row, far = who[kept], row[kept], far[kept]
            full = np.bincount(who, minlength=len(asked)) >= k
            worst = np.zeros(len(asked))
            np.maximum.at(worst, who, far)
            most = np.where(full, np.minimum(most, worst + 1e-9), most)
        found.append((who + q0, row))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _share(seen: int, size: int, slack: float) -> float:
    """The share of its squared distance that a candidate may show in ``seen`` of ``size`` dimensions."""
    return 1 + 1e-9 if seen == size else min(1.0, seen / size * (1 + slack / np.sqrt(seen)) ** 2)


def nearest_vectors(
    vectors: DataFrame, asked: Column, k: int = 5, recall: float = 0.97, sample: int = 16_384, audits: int = 200, cell: int = 16_384
) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``vectors`` for which ``asked`` holds, by cosine.

    ``vectors`` has vec_id and embedding; other columns are ignored. Rows take
    no part if vec_id is null, or if the embedding is null or zero or holds a
    null or non-finite component. A shorter vector counts as if it went on with
    zeros. Rows that repeat both vec_id and embedding count once, and a row is
    never an answer to its own vec_id. With fewer candidates than ``k`` all are
    returned; without queries the result is empty.

    Lists are laid around centroids of up to ``sample`` vectors, at most 1,024
    lists. ``audits`` queries are compared with all vectors; on average they
    find at least ``recall`` of their true neighbours.

    Returns query_id, rank (from 1; ties go to the smaller vec_id), vec_id and
    score (the cosine, in double precision).
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    k1 = k + 1  # a query may find itself
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    node = F.concat_ws(" ", F.xxhash64("v"), F.xxhash64(F.lit(1), "v"))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("v"), asked.alias("asked")).where(F.col("vec_id").isNotNull() & sound).withColumn("node", node)

    # Equal vectors: the k1 smallest ids are all that an answer can need.
    smallest = Window.partitionBy("node").orderBy("vec_id")
    nodes = (
        rows.select("node", "vec_id", "v")
        .withColumn("place", F.dense_rank().over(smallest))
        .where(F.col("place") <= k1)
        .groupBy("node")
        .agg(F.first("v").alias("v"), F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .checkpoint()
    )
    queries = rows.where("asked").groupBy("node").agg(F.first("v").alias("v")).checkpoint()
    n, size = nodes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    shape = "query_id long, rank int, vec_id long, score double"
    drawn = nodes.orderBy("node").limit(sample).collect()
    checked = queries.orderBy(F.xxhash64("node")).limit(audits).collect()
    if not n or not checked:
        return spark.createDataFrame([], shape)
    turn = _rotation(size)
    known = _unit(_vectors(pa.array([r.v for r in drawn], pa.list_(pa.float64())), size))
    centres = _centroids(known, min(1024, int(np.ceil(np.sqrt(n)))))
    lists, some = len(centres), known[:2048]
    some_ids = pa.array([r.ids for r in drawn[: len(some)]], pa.list_(pa.int64()))
    found_type = "query string, ids array<long>, score double"

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the list that each vector lies in."""
        for b in batches:
            own = (_unit(_vectors(b.column("v"), size)) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(own.astype(np.int32))], [*b.schema.names, "list"])

    v_type = nodes.schema["v"].dataType.simpleString()
    stored = nodes.mapInArrow(listed, f"node string, v {v_type}, ids array<long>, list int").checkpoint()

    # The audit: true neighbours of the sampled queries, and how far down their order of lists these lie.
    names = [r.node for r in checked]
    audit = _unit(_vectors(pa.array([r.v for r in checked], pa.list_(pa.float64())), size))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                near = audit @ _unit(_vectors(b.column("v"), size)).T
                at = np.argpartition(-near, min(k1, len(b)) - 1, axis=1)[:, :k1]
                who, at = np.repeat(np.arange(len(audit)), at.shape[1]), at.ravel()
                columns = [pa.array(who), b.column("node").take(pa.array(at)), b.column("list").take(pa.array(at)), pa.array(near[who, at])]
                yield pa.RecordBatch.from_arrays(columns, ["query", "node", "list", "score"])

    top = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    true = stored.mapInArrow(compared, "query long, node string, list int, score double").withColumn("place", F.row_number().over(top)).where(F.col("place") <= k1).collect()
    order = (-(audit @ centres.T)).argsort(axis=1).argsort(axis=1)
    depths = np.sort([order[t.query, t.list] for t in true])
    probes = int(depths[min(len(depths) - 1, int(np.ceil(recall * len(depths))))]) + 1
    slack = 2.1

    def first_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of some known vectors: answers to begin with, so that every query has enough."""
        for b in batches:
            for at in range(0, len(b), QUERIES):
                part = b.slice(at, QUERIES)
                cosines = _unit(_vectors(part.column("v"), size)) @ some.T
                near = np.argsort(-cosines, axis=1)[:, :k1]
                who = np.repeat(np.arange(len(part)), near.shape[1])
                columns = [part.column("node").take(pa.array(who)), some_ids.take(pa.array(near.ravel())), pa.array(cosines[who, near.ravel()])]
                yield pa.RecordBatch.from_arrays(columns, ["query", "ids", "score"])

    def probing(batches: Iterator[pa.RecordBatch], probes: int) -> Iterator[pa.RecordBatch]:
        """Adds the nearest lists of each query."""
        for b in batches:
            near = np.argsort(-(_unit(_vectors(b.column("v"), size)) @ centres.T), axis=1, kind="stable")[:, :probes].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(near.tolist(), pa.list_(pa.int32()))], [*b.schema.names, "lists"])

    def searched(slack: float):
        def run(key: tuple, there: pa.Table, asking: pa.Table) -> pa.Table:
            found = {"query": [], "ids": [], "score": []}
            if len(there) and len(asking):
                r, q = (_vectors(t.column("v").combine_chunks(), size) for t in (there, asking))
                who, at = scan(_unit(r) @ turn, _unit(q) @ turn, asking.column("limit").to_numpy(), k1, slack)
                a, b = _unit(q)[who], _unit(r)[at]
                found = {"query": asking.column("node").take(pa.array(who)), "ids": there.column("ids").take(pa.array(at)), "score": np.einsum("nd,nd->n", a, b)}
            return pa.table(found, pa.schema([("query", pa.string()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

        return run

    begun = queries.mapInArrow(first_found, found_type).checkpoint()
    limits = begun.groupBy("query").agg(F.when(F.count(F.lit(1)) == k1, 2 - 2 * F.min("score") + 1e-9).otherwise(4.1).alias("limit"))
    queries = queries.join(limits.withColumnRenamed("query", "node"), "node").checkpoint()
    sizes = stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / cell).cast("int").alias("pieces"))
    while True:
        going = queries.mapInArrow(lambda b, p=probes: probing(b, p), f"node string, v {v_type}, limit double, lists array<int>").withColumn("list", F.explode("lists")).drop("lists")
        blocks = going.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / cell).cast("int").alias("blocks"))
        plan = F.broadcast(sizes.join(blocks, "list"))  # a row per list
        piece, block = (F.pmod(F.xxhash64(F.lit(c), "node"), c).cast("int").alias(c[:-1]) for c in ("pieces", "blocks"))
        there = stored.join(plan, "list").select("list", piece, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "v", "ids")
        asking = going.join(plan, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), block, "node", "v", "limit")
        cells = ["list", "piece", "block"]
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
        answers = (
            there.groupBy(*cells)
            .cogroup(asking.groupBy(*cells))
            .applyInArrow(searched(slack), found_type)
            .unionByName(begun)
            .groupBy("query", "ids")
            .agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= k1)
            .checkpoint()
        )
        if probes >= lists and slack == float("inf"):
            break
        worst = {names[t.query]: t.score for t in sorted(true, key=lambda t: -t.score)}
        got = answers.where(F.col("query").isin(names)).select("query", "score").collect()
        if sum(g.score >= worst[g.query] - 1e-9 for g in got) >= recall * len(true):
            break
        probes, slack = (min(2 * probes, lists), 2 * slack) if probes < lists else (lists, float("inf"))

    found = answers.groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("found")).withColumnRenamed("query", "node")
    each = F.flatten(F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct((-f["score"]).alias("far"), i.alias("vec_id")))))
    others = F.slice(F.array_sort(F.filter(each, lambda c: c["vec_id"] != F.col("query_id"))), 1, k)
    asked_rows = rows.where("asked").select(F.col("vec_id").alias("query_id"), "node").distinct()
    placed = spread_join(asked_rows, found, "node", "inner").select("query_id", F.posexplode(others).alias("place", "c"))
    return placed.select("query_id", (F.col("place") + 1).alias("rank"), F.col("c.vec_id").alias("vec_id"), (-F.col("c.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every embedding whose vec_id is divisible by 50."""
    return nearest_vectors(load(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
