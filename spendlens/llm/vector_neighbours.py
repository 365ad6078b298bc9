"""Near-duplicate embeddings by searching a robust-pruned flat graph.

Vectors are dealt to the nearest few of many pivots, so that clusters overlap.  In every
cluster each vector gets edges to near ones, pruned so that no edge leads where a shorter
one already does.  The edge lists of all clusters are united: one flat graph.  Every
vector then searches the part of the graph that lies in its clusters, from their medoids and
from its own place: greedily towards itself, and on from whatever lies within range until
nothing new does.  What is found is verified in double precision.  An audit compares a
sample of vectors with all others; if too many links are missing, clusters overlap more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.embeddings import is_finite, matrix
from spendlens.llm.near_duplicates import _forest, connected
from spendlens.llm.storage import stored

DEGREE, POOL, FAR_EDGES, BEAM, MEDOIDS = 16, 48, 8, 16, 8
MAX_CLUSTERS = 16_384


def pruned_edges(x: np.ndarray, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) between unit vectors, both ways.

    Candidates are the nearest ``POOL`` vectors and a few random ones.  The nearest is
    taken, then all that are nearer to it than to the vector itself go, and so on.
    """
    n = len(x)
    rng = np.random.default_rng(seed)
    pool = min(POOL, n - 1)
    if pool < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    tails, heads = [], []
    for at in range(0, n, 256):
        own = np.arange(at, min(at + 256, n))
        near = x[own] @ x.T
        near[np.arange(len(own)), own] = -2
        pick = np.column_stack([np.argpartition(-near, pool - 1, axis=1)[:, :pool], rng.integers(0, n, (len(own), FAR_EDGES))])
        close = np.take_along_axis(near, pick, axis=1)
        order = np.argsort(-close, axis=1)
        pick, close = np.take_along_axis(pick, order, axis=1), np.take_along_axis(close, order, axis=1)
        among = np.einsum("ncd,ned->nce", x[pick], x[pick])
        open_ = pick != own[:, None]
        row = np.arange(len(own))
        for _ in range(DEGREE):
            best = open_.argmax(axis=1)
            row = row[open_[row, best[row]]]
            if not len(row):
                break
            tails.append(own[row])
            heads.append(pick[row, best[row]])
            # Squared distances are 2 - 2 cos; the factor keeps some longer edges.
            open_[row] &= 1.44 * (1 - among[row, best[row]]) > 1 - close[row]
            open_[row, best[row]] = False
    a, b = np.concatenate(tails), np.concatenate(heads)
    return np.concatenate([a, b]), np.concatenate([b, a])


def medoids(x: np.ndarray) -> np.ndarray:
    """The vector nearest to the mean, then those farthest from all taken before."""
    found = [int((x @ x.mean(axis=0)).argmax())]
    near = x @ x[found[0]]
    while len(found) < min(MEDOIDS, len(x)):
        found.append(int(near.argmin()))
        near = np.maximum(near, x @ x[found[-1]])
    return np.array(found)


def range_search(x: np.ndarray, tail: np.ndarray, head: np.ndarray, reach: float) -> np.ndarray:
    """Boolean matrix of the pairs of unit vectors with a cosine of at least ``reach`` that searching finds."""
    n = len(x)
    order = np.argsort(tail, kind="stable")
    head, first = head[order], np.searchsorted(tail[order], np.arange(n + 1))
    starts, hits = medoids(x), np.zeros((n, n), bool)
    for low in range(0, n, 512):
        size = min(512, n - low)
        seen = np.zeros(size * n, bool)
        query = np.repeat(np.arange(size), len(starts) + 1)
        node = np.column_stack([np.tile(starts, (size, 1)), np.arange(low, low + size)]).ravel()
        beam = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, x.dtype), np.zeros(0, bool))
        while len(query):
            code = np.unique(query * n + node)
            code = code[~seen[code]]
            seen[code] = True
            query, node = code // n, code % n
            close = np.einsum("nd,nd->n", x[low + query], x[node])
            within = close >= reach
            hits[low + query[within], node[within]] = True
            # Nodes in range are all followed; of the others, the nearest that is left in each beam.
            beam = tuple(np.concatenate(c) for c in zip(beam, (query[~within], node[~within], close[~within], np.ones((~within).sum(), bool))))
            order = np.lexsort((-beam[2], beam[0]))
            beam = tuple(c[order] for c in beam)
            rank = np.arange(len(order)) - np.searchsorted(beam[0], beam[0])
            beam = tuple(c[rank < BEAM] for c in beam)
            left = np.flatnonzero(beam[3])
            left = left[np.unique(beam[0][left], return_index=True)[1]]
            beam[3][left] = False
            query, node = np.concatenate([query[within], beam[0][left]]), np.concatenate([node[within], beam[1][left]])
            count = first[node + 1] - first[node]
            at = np.repeat(first[node] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            query, node = np.repeat(query, count), head[at]
    return hits | hits.T


def _unit(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    x = matrix(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, width)
    x /= np.abs(x).max(axis=1, keepdims=True)  # else squares of very small or large entries are lost
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _build(width: int) -> Callable[[pa.Table], pa.Table]:
    def run(part: pa.Table) -> pa.Table:
        node = part["node"].to_numpy()
        a, b = pruned_edges(_unit(part["vector"], width).astype(np.float32))
        code = np.unique(a * len(node) + b)
        ends = np.searchsorted(code, np.arange(len(node) + 1) * len(node))
        return pa.table({"node": node, "near": pa.ListArray.from_arrays(ends.astype(np.int32), node[code % len(node)])})

    return run


def _search(width: int, min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by("node")
        node, copies = part["node"].to_numpy(), part["copies"].to_numpy()
        cell = part["cell"][0].as_py()
        x = _unit(part["vector"], width)
        near = part["near"].combine_chunks()
        tail, to = np.repeat(np.arange(len(node)), np.diff(near.offsets.to_numpy())), near.flatten().to_numpy()
        head = np.minimum(np.searchsorted(node, to), len(node) - 1)
        here = node[head] == to
        tail, head = tail[here], head[here]
        block = part["block"].to_numpy()
        if cell["low"] != cell["high"]:  # the graph has few edges between blocks
            more = pruned_edges(x.astype(np.float32))
            tail, head = np.concatenate([tail, more[0]]), np.concatenate([head, more[1]])
        pairs = range_search(x.astype(np.float32), tail, head, min_cosine - 1e-5)
        np.fill_diagonal(pairs, False)
        homes = part["clusters"].combine_chunks()
        homes = homes.flatten().to_numpy().reshape(len(node), -1)
        links = np.zeros(len(node), np.int64)
        forest = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for low in range(0, len(node), 256):
            a, b = np.nonzero(pairs[low : low + 256] & (x[low : low + 256] @ x.T >= min_cosine))
            a += low
            # A pair that shares several clusters counts in the first of them, and there where its blocks meet.
            counts = block[a] != block[b] if cell["low"] != cell["high"] else np.ones(len(a), bool)
            for i in range(homes.shape[1]):
                for j in range(homes.shape[1]):
                    counts &= (homes[a, i] != homes[b, j]) | (homes[a, i] >= cell["cluster"])
            links += np.bincount(a[counts], copies[b[counts]], len(node)).astype(np.int64)
            forest = _forest(*(np.concatenate(ends) for ends in zip(forest, (a, b))))
        root = np.arange(len(node))
        root[forest[0]] = forest[1]
        return pa.table({"node": node, "links": links, "root": node[root]})

    return run


def _pivots(vectors: DataFrame, width: int, n: int, clusters: int) -> np.ndarray:
    """``clusters`` vectors of a sample, no two of them near each other as long as there are others."""
    draw = F.pmod(F.xxhash64(F.lit("pivots"), "node"), F.lit(1 << 30)) / (1 << 30)
    rows = vectors.where(draw < 4 * clusters / n).select("vector").limit(8 * clusters).toArrow()
    x = _unit(rows["vector"], width).astype(np.float32)
    taken, near = [], np.full(len(x), -1.0, np.float32)
    for apart in (0.6, 0.9, 2.0):
        for i in range(len(x)):
            if len(taken) < clusters and near[i] < apart:
                taken.append(i)
                near = np.maximum(near, x @ x[i])
                near[i] = 3  # taken
    return x[taken]


def _links(vectors: DataFrame, width: int, n: int, overlap: int, cell_rows: int, min_cosine: float) -> DataFrame:
    """(node, links, root) of every vector in each of its cells; roots link the vectors of a group."""
    clusters = min(-(-2 * n * overlap // cell_rows), MAX_CLUSTERS) if n > cell_rows else 1
    pivots = _pivots(vectors, width, n, clusters) if clusters > 1 else np.zeros((1, width), np.float32)
    overlap = min(overlap, len(pivots))

    def assign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                near = -(_unit(part.column("vector"), width).astype(np.float32) @ pivots.T)
                own = np.argpartition(near, overlap - 1, axis=1)[:, :overlap].astype(np.int32)
                own = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * overlap, own.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, own], names=[*part.schema.names, "clusters"])

    kind = dict(vectors.dtypes)["vector"]
    dealt = vectors.select("node", "copies", "vector").mapInArrow(assign, f"node long, copies long, vector {kind}, clusters array<int>")
    dealt = stored(dealt, "clusters")
    # A cluster beyond a cell's size is cut into blocks; every two blocks meet in a cell.
    sizes = dealt.select(F.explode("clusters").alias("cluster")).groupBy("cluster").agg(F.ceil(F.count("*") * 2 / cell_rows).cast("int").alias("blocks"))
    sizes = F.broadcast(sizes.select("cluster", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")).alias("blocks")))
    member = dealt.withColumn("cluster", F.explode("clusters")).join(sizes, "cluster")
    member = member.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    edges = member.select("node", "vector", "cluster", "block").groupBy("cluster", "block").applyInArrow(_build(width), "node long, near array<long>")
    graph = stored(edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = member.withColumn("other", other).withColumn("cell", F.struct("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    cells = cells.join(graph, "node").select("node", "copies", "vector", "clusters", "block", "near", "cell")
    return stored(cells.groupBy("cell").applyInArrow(_search(width, min_cosine), "node long, links long, root long"), "links")


def _audit(vectors: DataFrame, width: int, found: DataFrame, n: int, min_cosine: float, sample: int) -> float:
    """Share of the true links of about ``sample`` vectors that are among those found; 1 if they have none."""
    draw = F.pmod(F.xxhash64(F.lit("audit"), "node"), F.lit(1 << 30)) / (1 << 30)
    asked = vectors.where(draw < sample / n).limit(2 * sample)
    rows = asked.select("node", "copies", "vector").toArrow()
    node, query = rows["node"].to_numpy(), _unit(rows["vector"], width)

    def count(batches):
        total = np.zeros(len(node), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                near = query @ _unit(part.column("vector"), width).T >= min_cosine
                total += near @ part.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(total)], names=["node", "links"])

    true = vectors.select("copies", "vector").mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("true"))
    true = true.join(asked.select("node", "copies"), "node").select("node", (F.col("true") - F.col("copies")).alias("true"))
    both = true.join(found, "node", "left").agg(F.sum("true").alias("true"), F.sum(F.least("true", F.coalesce("links", F.lit(0)))).alias("found")).first()
    return both["found"] / both["true"] if both["true"] else 1.0


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", overlap: int = 4, cell_rows: int = 4096, min_recall: float = 0.97, audited: int = 1000) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id``, ``kept`` and ``recall``.

    ``n_links`` counts the other rows within ``min_cosine``, ``component_id`` is the smallest id
    that links reach, itself included, and ``kept`` marks that row.  ``recall`` is the audited
    share of all links that were found.  Vectors that are null, zero or hold a null or non-finite
    entry link with nothing; shorter ones count as if they ended in zeros.  Equal vectors are
    searched once.  Clusters overlap up to 32 times where the audit finds less than ``min_recall``.  Repeated rows count as several; a null id is never the smallest unless the
    whole group has none.  Other columns are not read.

    The driver holds a sample for the pivots, about eight vectors for every
    ``cell_rows / 2 / overlap`` rows and at most 131,072, and one for the audit.
    """
    usable = is_finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)
    source = vectors.select(F.col(id_col).alias("id"), F.when(usable, F.col(vector_col)).alias("vector"))
    # Two hashes tell vectors apart, so that the vectors themselves are not shuffled for the last join.
    rows = stored(source.select("id", "vector", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"), F.monotonically_increasing_id().alias("row")), "vectors")
    equal = rows.where("vector is not null").groupBy("h1", "h2").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("low"), F.min("row").alias("node"))
    equal = stored(equal, "distinct")
    n, width = equal.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    recall = 1.0
    while n:
        links = _links(equal, width, n, overlap, cell_rows, min_cosine)
        found = links.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _audit(equal, width, found, n, min_cosine, audited)
        if recall >= min_recall or n <= cell_rows or overlap >= 32:
            break
        overlap *= 2
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if n:
        roots = connected(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
        placed = equal.select("h1", "h2", "node", "copies", "low").join(found, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        groups = placed.groupBy("root").agg(F.min("low").alias("component_id"))
        placed = placed.join(groups, "root").select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
        alone = alone.unionByName(rows.where("vector is not null").select("id", "h1", "h2").join(placed, ["h1", "h2"]).select("id", "n_links", "component_id"))
    return alone.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), F.lit(recall).alias("recall"))
