"""Approximate nearest neighbours: a navigable small-world graph of layers per shard.

Vectors are dealt over shards of bounded size. In each shard every vector is on the
lowest layer and each next layer keeps one in sixteen; a layer links a vector to near
ones in different directions. A shard's index is one row of flat arrays. Blocks of
queries descend the layers together, and the shards' best results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.llm.tables import stored

SHARD_ROWS = 8192
QUERY_ROWS = 256
LINKS = 24
CANDIDATES = 64
BEAM = 160
LAYER_SHARE = 16
NEIGHBOURS = 5


def layer_links(vectors: np.ndarray, links: int = LINKS) -> np.ndarray:
    """Flat neighbour array of one layer (unit vectors): -1 where there are fewer.

    Of a vector's nearest ones, those are linked that are nearer to it than to an
    already linked one; the links also hold backwards, up to twice the number.
    """
    n = len(vectors)
    near = min(CANDIDATES, n - 1)
    out = np.full((n, 2 * links), -1, np.int32)
    if near < 1:
        return out
    pairs = []
    for start in range(0, n, 512):
        rows = np.arange(start, min(start + 512, n))
        likeness = vectors[rows] @ vectors.T
        likeness[np.arange(len(rows)), rows] = -np.inf
        best = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
        close = np.take_along_axis(likeness, best, 1)
        order = np.argsort(-close, axis=1, kind="stable")
        best, close = np.take_along_axis(best, order, 1), np.take_along_axis(close, order, 1)
        among = np.matmul(vectors[best], vectors[best].transpose(0, 2, 1))
        linked = np.zeros(best.shape, bool)
        for j in range(near):
            covered = (linked & (among[:, j] > close[:, j:j + 1])).any(axis=1)
            linked[:, j] = ~covered & (linked.sum(axis=1) < links)
        i, j = np.nonzero(linked)
        pairs.append(np.stack([rows[i], best[i, j], -close[i, j]]))
    source, target, far = np.concatenate(pairs, axis=1)
    ends = np.concatenate([source, target]).astype(np.int64), np.concatenate([target, source]).astype(np.int64)
    _, once = np.unique(ends[0] * n + ends[1], return_index=True)
    a, b, far = ends[0][once], ends[1][once], np.concatenate([far, far])[once]
    order = np.lexsort((far, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    kept = place < out.shape[1]
    out[a[kept], place[kept]] = b[kept]
    return out


def build(vectors: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the layers, widest first, and all neighbour arrays end to end. The vectors
    must be in random order: a layer holds the first ones of the layer below."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * LAYER_SHARE:
        sizes.append(math.ceil(sizes[-1] / LAYER_SHARE))
    return sizes, np.concatenate([layer_links(vectors[:n]) for n in sizes])


def descend(vectors: np.ndarray, sizes: list[int], links: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query the positions of up to ``beam`` near vectors, best first (-1: none)."""
    starts = np.cumsum([0, *sizes[:-1]])
    found = np.zeros((len(queries), 1), np.int64)
    for layer in range(len(sizes) - 1, -1, -1):
        width = min(beam if layer == 0 else 16, sizes[layer])
        found = _beam_search(vectors, links[starts[layer]:starts[layer] + sizes[layer]], queries, found, width)
    return found


def _beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> np.ndarray:
    every = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for "no neighbour"
    seen[:, -1] = True
    seen[every, entry] = True
    best, close = entry, np.einsum("qd,qkd->qk", queries, vectors[entry])
    close = np.where(entry < 0, -np.inf, close)
    opened = entry < 0
    while not opened.all():
        order = np.argsort(np.where(opened, np.inf, -close), axis=1)[:, :4]
        fresh = ~np.take_along_axis(opened, order, 1)
        near = np.where(fresh[:, :, None], links[np.take_along_axis(best, order, 1)], -1).reshape(len(queries), -1)
        np.put_along_axis(opened, order, True, 1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[every, near]] = -1
        seen[every, near] = True
        likeness = np.where(near < 0, -np.inf, np.einsum("qd,qkd->qk", queries, vectors[near]))
        best, close = np.concatenate([best, near], 1), np.concatenate([close, likeness], 1)
        opened = np.concatenate([opened, near < 0], 1)
        kept = np.argsort(-close, axis=1, kind="stable")[:, :width]
        best, close, opened = (np.take_along_axis(x, kept, 1) for x in (best, close, opened))
    return best


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _usable(vector: Column) -> Column:
    """Neither null, zero nor with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_shards(vectors: DataFrame, copies: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The index of ``vectors`` (vec_id, embedding array<double>): one row per shard.

    Equal vectors are one entry that holds their ``copies`` smallest ids, so that common
    vectors neither fill a shard nor crowd out others.
    """
    ranked = Window.partitionBy("embedding").orderBy("vec_id")
    entries = (vectors.distinct().withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= copies)
               .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    entries = stored(entries.withColumn("dims", F.size("embedding")).withColumn("draw", F.xxhash64("embedding")), "distinct-vectors")
    shards = math.ceil(max(entries.count(), 1) / (0.8 * shard_rows))

    def index(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        exact = np.array(table["embedding"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        sizes, links = build(_units(exact))
        return pa.table({"dims": table["dims"][:1], "shard": table["shard"][:1], "exact": [exact.tobytes()],
                         "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "sizes": pa.array([sizes], pa.list_(pa.int64())), "links": [links.tobytes()]})

    return stored(entries.withColumn("shard", F.pmod("draw", F.lit(shards)).cast("int")).groupBy("dims", "shard").applyInArrow(
        index, "dims int, shard int, exact binary, ids array<array<bigint>>, sizes array<bigint>, links binary"), "vector-index")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest cosine found for each query.

    Both tables have ``vec_id`` and ``embedding``. A row isn't its own neighbour; ties go to
    the smaller id; vectors of other lengths don't compare. Unusable vectors (null, zero,
    with null or non-finite components) and null ids take no part. Rows repeated in full
    count once. Without usable rows the result is empty. Other columns are left out.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
            F.col("vec_id").isNotNull() & _usable(F.col("embedding")))

    index = build_shards(usable(vectors), k + 1)
    asked = usable(queries).distinct()
    blocks = math.ceil(max(asked.count(), 1) / QUERY_ROWS)
    packed = (asked.groupBy(F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    places = index.select("dims", "shard")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row]
                asked = get("queries").values
                query_ids = asked.field("vec_id").to_numpy()
                wanted = np.array(asked.field("embedding").flatten()).reshape(len(query_ids), -1)
                exact = np.frombuffer(get("exact").as_py(), np.float64).reshape(-1, wanted.shape[1])
                links = np.frombuffer(get("links").as_py(), np.int32).reshape(-1, 2 * LINKS)
                best = descend(_units(exact), get("sizes").as_py(), links, _units(wanted))[:, :2 * k + 6]
                ids, out = get("ids"), []
                norms, lengths = np.sqrt((exact * exact).sum(1)), np.sqrt((wanted * wanted).sum(1))
                for q, places_found in enumerate(best):
                    places_found = places_found[places_found >= 0]
                    scores = exact[places_found] @ wanted[q] / (norms[places_found] * lengths[q])
                    out += [(int(query_ids[q]), v, float(s)) for p, s in zip(places_found.tolist(), scores, strict=True)
                            for v in ids[p].as_py() if v != query_ids[q]]
                columns = zip(*out, strict=True) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                                                 ["query_id", "vec_id", "score"])

    found = (packed.join(places, "dims").join(index, ["dims", "shard"])
             .select("queries", "exact", "ids", "sizes", "links").mapInArrow(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_report(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, among all."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
