"""Nearest vectors by inner product with a permutation index.

Vectors that see the same pivots nearest, in the same order, are near each
other. The index keeps each vector's nearest pivots in order and posts it in
the inverted file of each of them. A query adds up, over its own pivots'
files, how little the ranks differ (Spearman's footrule with absent pivots
ranked last), and the vectors with the smallest distance are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpunct.session import materialize

PIVOTS = 256
"""Sampled vectors that serve as pivots."""
ALIKE = 0.8
"""Cosine from which a pivot would only repeat another one."""
RANKED_PIVOTS = 64
"""Nearest pivots kept for each vector."""
COMPARED_SHARE = 0.15
"""Share of a block that is compared exactly with a query."""
COMPARED_LEAST = 400
CROWDED = 4
"""Times the mean size from which the vectors nearest to one pivot count as a crowd."""
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def _spread(sample: np.ndarray) -> np.ndarray:
    """The first PIVOTS directions of a sample that are not near copies of an earlier one."""
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen: list[int] = []
    for i, row in enumerate(sample):
        if len(chosen) < PIVOTS and (not chosen or (sample[chosen] @ row).max() < ALIKE):
            chosen.append(i)
    return sample[chosen]


def _search(found: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names, types = ["key", "vec_id", "score"], [pa.int64(), pa.int64(), pa.float64()]
        if not len(vectors) or not len(queries):
            return pa.table([pa.array([], t) for t in types], names)
        ids, rows = vectors["ids"].to_pylist(), _matrix(vectors["vector"])
        pivots = np.frombuffer(b"".join(vectors["pivots"].to_pylist()), np.int16).reshape(len(ids), -1)
        ranked = pivots.shape[1]
        # Inverted files: for each pivot, who has it among its nearest and at which rank.
        order = np.argsort(pivots, axis=None, kind="stable")
        holder, rank = (order // ranked).astype(np.int32), (order % ranked).astype(np.int32)
        files = np.searchsorted(pivots.ravel()[order], np.arange(PIVOTS + 1))
        # A crowd of near copies has one nearest pivot; it counts as few, or it would displace all others.
        crowd = np.bincount(pivots[:, 0], minlength=PIVOTS) * PIVOTS / (CROWDED * len(ids))
        weight = 1 / np.maximum(crowd, 1)[pivots[:, 0]]
        budget = max(COMPARED_SHARE * weight.sum(), COMPARED_LEAST)
        out = []
        for key, query, own in zip(queries["key"].to_pylist(), _matrix(queries["vector"]), queries["pivots"].to_pylist()):
            agreement = np.zeros(len(ids), np.int32)
            for place, pivot in enumerate(np.frombuffer(own, np.int16).tolist()):
                file = slice(files[pivot], files[pivot + 1])
                agreement[holder[file]] += ranked - np.abs(rank[file] - place)
            near = np.argsort(-agreement, kind="stable")
            near = near[: np.searchsorted(np.cumsum(weight[near]), budget) + 1]
            scores = rows[near] @ query
            least = np.sort(scores)[-found:][0]
            best = sorted((-score, i) for at, score in zip(near, scores.tolist()) if score >= least for i in ids[at])[:found]
            out += [(key, i, -score) for score, i in best]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, id_column: str, vector_column: str, found: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``found`` nearest vectors of each query, nearest first.

    ``is_query`` is a condition on the rows of ``vectors``; every other row is a
    candidate. Scores are inner products in double precision; ties go to the
    smaller id. Null or zero vectors, those with null or non-finite components
    and those of another length than most take no part.

    Pivots are a sample of fixed size; every row is indexed. Equal vectors are
    indexed once, with their smallest ids: no more can be among the nearest.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    ).where("id is not null and vector is not null").where(usable)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(4 * PIVOTS).select("vector").toPandas()["vector"]
    lengths = sample.map(len)
    width = int(lengths.mode()[0]) if len(sample) else 0
    sample = sample[lengths == width].tolist()
    pivots = _spread(np.array(sample, np.float64).reshape(len(sample), width))

    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest = np.argsort(-(_matrix(batch.column("vector")) @ pivots.T), axis=1, kind="stable")[:, :RANKED_PIVOTS]
                yield batch.append_column("pivots", pa.array([x.tobytes() for x in nearest.astype(np.int16)], pa.binary()))

    rows = rows.where(F.size("vector") == width)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (
        rows.withColumn("place", place).where(F.col("place") <= found + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("key", F.col("ids")[0])
    )
    asking = rows.where("is_query").select("vector").distinct().withColumn("asked", F.lit(True))
    index = materialize(
        distinct.join(asking, "vector", "left").select("key", "ids", "vector", F.coalesce("asked", F.lit(False)).alias("asked"))
        .mapInArrow(rank_pivots, "key long, ids array<long>, vector array<double>, asked boolean, pivots binary")
    )
    n, queries = index.agg(F.count("*"), F.count_if("asked")).first()
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-queries // BLOCK_QUERIES) or 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(count)).cast("int")

    stored = index.select("ids", "vector", "pivots", own(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = index.where("asked").select("key", "vector", "pivots", own(query_blocks).alias("query_block"), every(blocks).alias("block"))
    hits = (
        stored.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
        .applyInArrow(_search(found + 1), "key long, vec_id long, score double")
    )
    # A query's own id may be among the hits of its vector, so one more is kept until it is dropped.
    nearest_first = lambda by: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "vec_id"))
    hits = hits.withColumn("rank", nearest_first("key")).where(F.col("rank") <= found + 1).drop("rank")
    query_ids = rows.where("is_query").select(F.col("id").alias("query_id"), "vector").join(index.select("key", "vector"), "vector")
    return (
        query_ids.select("query_id", "key").join(hits, "key").where("query_id <> vec_id")
        .withColumn("rank", nearest_first("query_id")).where(F.col("rank") <= found)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0, "vec_id", "embedding")
