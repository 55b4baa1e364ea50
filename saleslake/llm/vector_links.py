"""Near-duplicate embeddings by navigable small-world graphs.

Vectors are compared within their label. A label's vectors are dealt into
shards of bounded size; each shard builds a hierarchical navigable small-world
graph once, which is stored, and every vector of the label searches every shard
of it. A search is a beam over the graph that then spreads over all that is near
enough. Beams widen until an audit, which compares a sample of the searching
vectors with the whole shard, finds enough of the true links. Where few of the
sample have any, slightly turned copies of the shard's own vectors are audited as
well. If the widest beam still misses too many, or most vectors of the shard are
near each other, it is compared exactly.
Links count only if the cosine in double precision reaches the threshold.

Identical vectors are one node with a count, so a third of all rows may hold the
same vector. A shard counts and joins links batch by batch and emits counts, and
links that connect what it found, never all pairs; shards and searching blocks
meet by a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.unions import joined
from saleslake.operators.components import connected_components
from saleslake.operators.joins import spread_join
from saleslake.plans.tables import load
from saleslake.session import checkpoint_root, ship_package

NEIGHBOURS = 12
BATCH = 256
SPREAD = 8192  # found vectors whose links are followed at a time
# Wider beams, and following links where a query has this share of the shard near it, cost more than comparing everything.
WIDEST, DENSE = 512, 0.25


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

    def __init__(self, vectors: np.ndarray, beam: int = 48, seed: int = 5):
        n = len(vectors)
        self.order = np.random.default_rng(seed).permutation(n)
        # Every upper layer holds the first sixteenth of the layer below, in insertion order.
        self.sizes = [n]
        while self.sizes[-1] > 16 * NEIGHBOURS:
            self.sizes.append(self.sizes[-1] // 16)
        self.links = [np.full((size, 2 * NEIGHBOURS), -1, np.int32) for size in self.sizes]
        self.nodes = vectors[self.order].astype(np.float32)
        done = min(n, 1)
        while done < n:
            block = np.arange(done, min(n, 2 * done, done + BATCH))
            self._insert(block, beam)
            done = block[-1] + 1

    def _insert(self, block: np.ndarray, beam: int) -> None:
        """Links new nodes with near ones among those before them and among each other."""
        own = self.nodes[block] @ self.nodes[block].T
        np.fill_diagonal(own, -2)
        entry = np.zeros((len(block), 1), np.int64)
        for layer in reversed(range(len(self.sizes))):
            here = block < self.sizes[layer]
            found, scores = self._beam(self.nodes[block], entry, layer, min(block[0], self.sizes[layer]), beam)
            entry = found[:, :1]
            if not here.any():
                continue
            peers = np.where(here, own, -2)
            ids = np.concatenate([found, np.broadcast_to(block, own.shape)], axis=1)
            near = np.concatenate([scores, peers], axis=1)
            for i in np.flatnonzero(here):
                chosen = self._diverse(ids[i], near[i])
                self.links[layer][block[i], : len(chosen)] = chosen
                for other in chosen:
                    self._link_back(layer, other, block[i])

    def _diverse(self, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The nearest nodes, leaving out those nearer to a chosen one, so that links reach out of a dense group."""
        order = np.argsort(-scores)[: 4 * NEIGHBOURS]
        ids = ids[order[scores[order] > -1.5]]
        between = self.nodes[ids] @ self.nodes[ids].T
        scores = scores[order][: len(ids)]
        chosen: list[int] = []
        for i in range(len(ids)):
            if len(chosen) < NEIGHBOURS and (not chosen or between[i, chosen].max() < scores[i]):
                chosen.append(i)
        rest = [i for i in range(len(ids)) if i not in chosen]
        return ids[chosen + rest[: max(0, NEIGHBOURS // 2 - len(chosen))]]

    def _link_back(self, layer: int, node: int, new: int) -> None:
        row = self.links[layer][node]
        if (row == new).any():
            return
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        ids = np.append(row, new)
        kept = self._diverse(ids, self.nodes[ids] @ self.nodes[node])
        row[:] = -1
        row[: len(kept)] = kept

    def _beam(self, queries: np.ndarray, entry: np.ndarray, layer: int, upto: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of all queries at once: (nodes, cosines), nearest first; -2 marks empty places."""
        q = len(queries)
        rows = np.arange(q)[:, None]
        seen = np.zeros((q, upto + 1), bool)
        seen[:, upto] = True  # stands for missing links
        ids = np.full((q, beam), upto, np.int64)
        scores = np.full((q, beam), -2.0, np.float32)
        open_ = np.zeros((q, beam), bool)
        width = entry.shape[1]
        ids[:, :width], open_[:, :width] = entry, True
        scores[:, :width] = np.einsum("qd,qwd->qw", queries, self.nodes[entry])
        seen[rows, entry] = True
        active = np.arange(q)
        while len(active):
            best = np.where(open_[active], scores[active], -3).argmax(axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            near = self.links[layer][ids[active, best]].astype(np.int64)
            near[(near < 0) | (near >= upto)] = upto
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            near = np.where(fresh, near, upto)
            got = np.where(fresh, np.einsum("qd,qwd->qw", queries[active], self.nodes[np.minimum(near, len(self.nodes) - 1)]), -2)
            all_ids = np.concatenate([ids[active], near], axis=1)
            all_scores = np.concatenate([scores[active], got], axis=1)
            all_open = np.concatenate([open_[active], got > -2], axis=1)
            top = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            lines = np.arange(len(active))[:, None]
            ids[active], scores[active], open_[active] = all_ids[lines, top], all_scores[lines, top], all_open[lines, top]
        return ids, scores

    def within(self, queries: np.ndarray, beam: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, position in the vectors given) of all pairs found with a cosine of ``least`` or more.

        The beam finds where such vectors begin; from there the search goes on
        over the links of each one found, however many they are.
        """
        queries = queries.astype(np.float32)
        entry = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(range(1, len(self.sizes))):
            entry = self._beam(queries, entry, layer, self.sizes[layer], 8)[0][:, :1]
        ids, scores = self._beam(queries, entry, 0, len(self.nodes), beam)
        who, place = np.nonzero(scores >= least)
        node = ids[who, place]
        reached = np.zeros((len(queries), len(self.nodes)), bool)
        reached[who, node] = True
        todo = [(who, node)]
        while todo:
            who, node = todo.pop()
            if len(who) > SPREAD:
                todo.append((who[SPREAD:], node[SPREAD:]))
                who, node = who[:SPREAD], node[:SPREAD]
            near = self.links[0][node]
            i, j = np.nonzero(near >= 0)
            pairs = np.unique(who[i] * len(self.nodes) + near[i, j])
            who, node = np.divmod(pairs[~reached.ravel()[pairs]], len(self.nodes))
            close = np.einsum("nd,nd->n", queries[who], self.nodes[node]) >= least
            who, node = who[close], node[close]
            reached[who, node] = True
            if len(who):
                todo.append((who, node))
        who, node = np.nonzero(reached)
        return who, self.order[node]


def _linked(graph: SmallWorld, tree: np.ndarray, queries: np.ndarray, least: float, beam: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (query, position) pairs found with a cosine of ``least`` or more, batch by batch; exact without a beam."""
    for at in range(0, len(queries), BATCH):
        asked = queries[at : at + BATCH]
        if beam is None:
            i, j = np.nonzero(asked @ tree.T >= least)
            yield at + i, j
            continue
        i, j = graph.within(asked, min(beam, len(tree)), least - 1e-3)
        for part in range(0, len(i), 1 << 16):
            a, b = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
            exact = np.einsum("nd,nd->n", asked[a], tree[b]) >= least
            yield at + a[exact], b[exact]


def _spread(vectors: np.ndarray, n: int) -> np.ndarray:
    """At most ``n`` of the vectors, evenly spread."""
    return vectors[np.unique(np.linspace(0, len(vectors) - 1, min(n, len(vectors))).astype(int))]


def _turned(vectors: np.ndarray, least: float, seed: int = 7) -> np.ndarray:
    """Each unit vector turned in a random direction; the cosines with the originals lie evenly between ``least`` and 1."""
    cosine = least + (1 - least) * (np.arange(len(vectors))[:, None] + 0.5) / len(vectors)
    aside = np.random.default_rng(seed).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    turned = cosine * vectors + np.sqrt(1 - cosine**2) * aside
    return turned / np.linalg.norm(turned, axis=1, keepdims=True)


def _true_links(queries: np.ndarray, tree: np.ndarray, least: float) -> np.ndarray:
    """Whether each query links with each vector of the shard, by comparing all; links with itself are left out."""
    cosines = queries @ tree.T
    return (cosines >= least) & (cosines < 1 - 1e-12)


def _recall(graph: SmallWorld, tree: np.ndarray, queries: np.ndarray, true: np.ndarray, least: float, beam: int) -> float:
    """The share of its true links that a query finds, averaged over the queries that have any."""
    total = true.sum(axis=1)
    if not total.any():
        return 1.0
    hits = np.zeros(len(queries))
    for q, t in _linked(graph, tree, queries, least, beam):
        hits += np.bincount(q, weights=true[q, t], minlength=len(queries))
    return float((hits[total > 0] / total[total > 0]).mean())


def audited_links(
    tree: np.ndarray, queries: np.ndarray, least: float, recall: float = 0.98, audits: int = 200, graph: SmallWorld | None = None
) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], float]:
    """Pairs of ``queries`` with the shard ``tree`` (unit vectors, double precision) in batches, and the audited share found.

    The beam doubles until ``audits`` evenly spread queries find on average at
    least ``recall`` of the links that comparing them with the whole shard
    gives. Turned copies of the shard's vectors make up for queries without
    links; they have to reach ``recall`` on their own.
    """
    graph = graph or SmallWorld(tree)
    asked = _spread(queries, audits)
    samples = [(asked, _true_links(asked, tree, least))]
    lacking = audits - int(samples[0][1].any(axis=1).sum())
    if lacking:
        turned = _turned(_spread(tree, lacking), least)
        samples.append((turned, _true_links(turned, tree, least)))
    beam = 32 if samples[0][1].mean() < DENSE else 2 * WIDEST
    while beam <= WIDEST:
        share = min(_recall(graph, tree, asked, true, least, beam) for asked, true in samples)
        if share >= recall:
            return _linked(graph, tree, queries, least, beam), share
        beam *= 2
    return _linked(graph, tree, queries, least, None), 1.0


def _unit(vectors: pd.Series) -> np.ndarray:
    unit = np.array(vectors.tolist(), np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def _built(group: pd.DataFrame) -> pd.DataFrame:
    """A shard with its graph, as one row."""
    unit = _unit(group["v"])
    shard = pickle.dumps((group["node_id"].to_numpy(), group["n"].to_numpy(), unit, SmallWorld(unit)))
    return group[["size", "label", "tree", "shards"]].iloc[:1].assign(shard=[shard])


def _searched(least: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame, built: pd.DataFrame) -> pd.DataFrame:
        """Link counts of a searching block, and links that connect it with what it found in a shard."""
        if group.empty or built.empty:
            return pd.DataFrame({"node_id": [], "other": [], "links": []}).astype("int64")
        there, counts, tree, graph = pickle.loads(built["shard"].iloc[0])
        here = group["node_id"].to_numpy()
        ids, places = np.unique(np.concatenate([there, here]), return_inverse=True)
        standing, asking = places[: len(there)], places[len(there) :]
        links, root = np.zeros(len(here), np.int64), np.arange(len(ids))
        for q, t in audited_links(tree, _unit(group["v"]), least, graph=graph)[0]:
            other = asking[q] != standing[t]
            q, t = q[other], t[other]
            links += np.bincount(q, weights=counts[t], minlength=len(here)).astype(np.int64)
            root = joined(root, asking[q], standing[t])
        some, linked = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame(
            {
                "node_id": np.append(here[some], ids[linked]),
                "other": np.append(here[some], ids[root[linked]]),
                "links": np.append(links[some], np.zeros(len(linked), np.int64)),
            }
        )

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93, shard: int = 20_000) -> DataFrame:
    """Links between the rows of ``vectors`` (columns vec_id, embedding and label; others are ignored).

    Rows are linked if their labels are equal and not null and their cosine is
    ``least`` or more. Vectors that are null or zero, or hold a null or a
    non-finite component, link with nothing; vectors of different lengths are
    never compared.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    least vec_id reachable, itself included) and kept (vec_id is that least).
    Rows with a null vec_id are returned without a component.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    values = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", values.alias("v")).withColumn("sound", F.coalesce(sound, F.lit(False)))
    rows = rows.select("vec_id", "sound", F.when(F.col("sound"), F.struct("label", "v")).alias("node")).withColumn("node_id", F.xxhash64("node"))
    nodes = (
        rows.where("sound")
        .groupBy("node_id", "node")
        .agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("n"))
        .select("node_id", "least_id", "n", F.struct("node.label", F.size("node.v").alias("size")).alias("space"), F.col("node.v").alias("v"))
        .checkpoint()
    )
    shards = nodes.groupBy("space").agg(F.ceil(F.count(F.lit(1)) / shard).cast("int").alias("shards"))
    own = F.pmod(F.xxhash64(F.lit("shard"), "node_id"), "shards").cast("int")
    dealt = nodes.join(shards, "space").select("space.*", "shards", own.alias("own"), "node_id", "n", "v")
    label = f"label {vectors.schema['label'].dataType.simpleString()}"
    standing = dealt.withColumnRenamed("own", "tree").groupBy("size", "label", "tree").applyInPandas(_built, f"size int, {label}, tree int, shards int, shard binary")
    standing = standing.checkpoint().withColumn("block", F.explode(F.expr("sequence(0, shards - 1)")))
    # Each shard with one searching block is a task's work: at most about two shards of vectors.
    searching = dealt.withColumnRenamed("own", "block").withColumn("tree", F.explode(F.expr("sequence(0, shards - 1)")))
    cell = ["size", "label", "tree", "block"]
    found = searching.groupBy(*cell).cogroup(standing.groupBy(*cell)).applyInPandas(_searched(least), "node_id long, other long, links long").checkpoint()
    direct = found.groupBy("node_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("node_id", "other"), "node_id", "other").withColumnRenamed("node", "node_id")
    rooted = nodes.select("node_id", "least_id", "n").join(parts, "node_id", "left").withColumn("root", F.coalesce("component", "node_id"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = rooted.join(named, "root").join(direct, "node_id", "left").select("node_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    # Unsound rows get keys of their own, so that they spread over all tasks.
    key = F.when(F.col("sound"), F.col("node_id")).otherwise(F.xxhash64(F.lit("none"), "vec_id"))
    marked = spread_join(rows.select("vec_id", "sound", key.alias("node_id")), classes, "node_id")
    component = F.when(F.col("sound"), F.col("component_id")).otherwise(F.col("vec_id"))
    return marked.select(
        "vec_id", F.when(F.col("sound"), F.col("n_links")).otherwise(0).cast("long").alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of equal label, at a cosine of 0.93."""
    return near_vectors(load(spark, root, "embeddings"))
