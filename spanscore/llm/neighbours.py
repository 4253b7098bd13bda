"""Approximate nearest neighbours by cross-polytope hashing.

Each of several tables turns a unit vector by a pseudo-random rotation, three
rounds of random signs and a fast Hadamard transform, and files it under the
nearest signed axis.  A query looks into the buckets of its nearest axes in
every table; the vectors found there are ranked by exact distance.  How many
axes are probed is chosen on a sample, to reach the wanted recall.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscore.llm.common import map_rows, saved, table
from spanscore.session import ship_package


def rotations(size: int, tables: int, seed: int) -> np.ndarray:
    """Signs of three rounds for each table; ``size`` is a power of two."""
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, size))


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, by doubling steps."""
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        width *= 2
    return x / np.sqrt(x.shape[1])


def nearest_axes(vectors: np.ndarray, signs: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector in one table, nearest first."""
    turned = np.zeros((len(vectors), signs.shape[1]))
    turned[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True)
    for round_signs in signs:
        turned = hadamard(turned * round_signs)
    return np.argsort(-np.hstack([turned, -turned]), axis=1, kind="stable")[:, :probes]


def usable(vector: Column) -> Column:
    """Not NULL, not all zero, and without NULL, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def closest(query: np.ndarray, points: np.ndarray, ids: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the ``count`` nearest points, ties to smaller ids."""
    distance = np.sqrt(((points - query) ** 2).sum(axis=1))
    distance[ids == own] = np.inf
    order = np.lexsort((ids, distance))[:count]
    order = order[np.isfinite(distance[order])]
    return ids[order], distance[order]


def choose_probes(sample: np.ndarray, signs: np.ndarray, count: int, recall: float, queries: int = 200) -> int:
    """The fewest probes that find ``recall`` of the sample's true neighbours."""
    most = 2 * signs.shape[2]
    ids = np.arange(len(sample))
    buckets = [nearest_axes(sample, s, 1)[:, 0] for s in signs]
    needed = []
    for q in range(min(queries, len(sample))):
        near, _ = closest(sample[q], sample, ids, q, count)
        place = [np.argsort(nearest_axes(sample[q:q + 1], s, most)[0]) for s in signs]
        needed.append(np.min([p[b[near]] for p, b in zip(place, buckets)], axis=0))
    return int(np.quantile(np.concatenate(needed), recall, method="higher")) + 1 if needed and len(needed[0]) else most


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, tables: int = 8, recall: float = 0.97,
                       sample_rows: int = 4000, block_rows: int = 8192, seed: int = 42) -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each of ``queries``, both ``(id, vector)``.

    Returns ``(query_id, rank, vec_id, score)``: Euclidean distances in double
    precision, nearest first, ties to the smaller id.  A query's own id is no
    candidate.  Unusable vectors, NULL ids and vectors whose length is not the
    commonest one take no part.  Repeated rows count once.  A query that finds
    fewer than ``count`` vectors looks into all buckets.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))).select("id", F.col("vector").cast("array<double>").alias("vector"))

    vectors, queries = clean(vectors), clean(queries).distinct()
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    size = lengths["n"] if lengths else 1
    vectors, queries = vectors.filter(F.size("vector") == size), queries.filter(F.size("vector") == size)
    signs = rotations(1 << (size - 1).bit_length(), tables, seed)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    probes = choose_probes(np.array([r[0] for r in sample]), signs, count, recall) if len(sample) > 1 else 2 * signs.shape[2]
    # Of equal vectors only the smallest ids can be among the nearest; one more for the query's own.
    copies = Window.partitionBy("vector").orderBy("id")
    points = vectors.distinct().withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= count + 1).drop("copy")

    def filed(rows: DataFrame, probed: int, used: int) -> DataFrame:
        def run(batch):
            if batch.num_rows:
                axes = [nearest_axes(_matrix(batch.column(1)), s, probed) for s in signs[:used]]
                buckets = np.concatenate([a + t * 2 * signs.shape[2] for t, a in enumerate(axes)], axis=1)
                yield {"id": batch.column(0), "vector": batch.column(1), "buckets": buckets.tolist()}

        return map_rows(rows, run, "id bigint, vector array<double>, buckets array<int>").select(
            "id", "vector", F.explode("buckets").alias("bucket"))

    def search(asked: DataFrame, probed: int, used: int) -> DataFrame:
        stored, asked = filed(points, 1, used), filed(asked, probed, used)
        parts = stored.groupBy("bucket").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"))
        stored = stored.join(parts, "bucket").select(
            "id", "vector", "bucket", F.expr("cast(pmod(xxhash64(id, vector), parts) as int)").alias("part"))
        asked = asked.join(parts, "bucket").select(
            "id", "vector", "bucket", F.expr("explode(sequence(0, parts - 1))").alias("part"))
        ship_package(spark)

        def rank(block: pa.Table, looking: pa.Table) -> pa.Table:
            found = {"query_id": [], "vec_id": [], "score": []}
            if block.num_rows and looking.num_rows:
                matrix, ids = _matrix(block["vector"]), block["id"].to_numpy()
                for own, query in zip(looking["id"].to_pylist(), _matrix(looking["vector"])):
                    near, distance = closest(query, matrix, ids, own, count)
                    found["query_id"] += [own] * len(near)
                    found["vec_id"] += near.tolist()
                    found["score"] += distance.tolist()
            return pa.table({k: pa.array(v, pa.float64() if k == "score" else pa.int64()) for k, v in found.items()})

        near = (stored.groupBy("bucket", "part").cogroup(asked.groupBy("bucket", "part"))
                .applyInArrow(rank, "query_id bigint, vec_id bigint, score double"))
        best = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
                .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
                .select("query_id", "rank", "vec_id", "score"))

    found = saved(search(queries, probes, tables))
    full = found.filter(F.col("rank") == count).select(F.col("query_id").alias("id"))
    rest = search(queries.join(full, "id", "left_anti"), 2 * signs.shape[2], 1)
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.filter("id % 100 = 0"))
