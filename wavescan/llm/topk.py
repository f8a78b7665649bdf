"""Exact top-k search by inner product, with a distributed histogram selection.

Queries and candidates meet in blocks. Every pass scores all of them anew, which costs less than
keeping the scores. The first passes only count scores in bins; after each, every query keeps the
bin that holds its k-th best score, and the next pass divides that bin, until a bin is a single
score. The last pass takes what reaches that score; ties go to smaller ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavescan.llm.storage import stored

K, SCALE, EVERY = 20, 64, 20
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096
#: Bins into which a pass divides the range that is left.
BINS = 128
BLOCK = "dim int, ids binary, vectors binary, reach double"


def vector_blocks(vectors: DataFrame, key: str, column: str, scale: int, size: int) -> DataFrame:
    """Blocks of up to `size` vectors of one dimension, as whole numbers: their ids and vectors in
    bytes and the greatest squared length. Null and non-finite vectors are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            ids, found = batch.column(0), batch.column(1)
            good = pc.and_(ids.is_valid(), found.is_valid())
            ids, found = ids.filter(good).to_numpy(), found.filter(good)
            dims = found.value_lengths().to_numpy() if len(found) else np.zeros(0, int)
            flat = found.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            after = np.concatenate([[0], np.cumsum(dims)])
            for dim in set(dims[dims > 0].tolist()):
                rows = np.flatnonzero(dims == dim)
                matrix = np.floor(scale * flat[after[rows][:, None] + np.arange(dim)])
                whole = np.isfinite(matrix).all(1)
                waiting.setdefault(dim, []).append((ids[rows[whole]], matrix[whole]))
                if sum(len(x) for x, _ in waiting[dim]) >= size:
                    yield from pack(dim, waiting.pop(dim))
        for dim, parts in waiting.items():
            yield from pack(dim, parts)

    def pack(dim: int, parts: list) -> Iterator[pa.RecordBatch]:
        ids, matrix = np.concatenate([x for x, _ in parts]), np.concatenate([m for _, m in parts])
        for at in range(0, len(ids), size):
            part = matrix[at : at + size]
            yield pa.RecordBatch.from_pydict(
                {"dim": pa.array([dim], pa.int32()), "ids": pa.array([ids[at : at + size].astype("<i8").tobytes()], pa.binary()), "vectors": pa.array([part.astype("<i8").tobytes()], pa.binary()), "reach": pa.array([float((part**2).sum(1).max())])}
            )

    return vectors.select(F.col(key).cast("long"), column).mapInArrow(run, BLOCK)


def exact_type(bound: float) -> type:
    """The fastest type that holds all whole numbers up to `bound` exactly."""
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def meet(queries: DataFrame, candidates: DataFrame, groups: int, k: int, schema: str, work: Callable) -> DataFrame:
    """What `work` makes of the scores of each query block with each candidate block.

    `work` gets the block's row, and for every score that can be among the k best: its query's
    place in the block, the candidate's id and the score, in order of query and id. Scores are exact:
    no sum within one exceeds the product of the two blocks' greatest lengths.
    """
    sent = queries.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(groups, "group", "dim")
    both = sent.join(candidates.repartition(groups, "group", "dim"), ["group", "dim"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                exact = exact_type(1.001 * (row["query_reach"] * row["reach"]) ** 0.5)
                lowest = np.iinfo(exact).min if exact is np.int64 else -np.inf
                q, c = (np.frombuffer(row[x], "<i8").reshape(-1, row["dim"]).astype(exact) for x in ("query_vectors", "vectors"))
                query_ids, ids = (np.frombuffer(row[x], "<i8") for x in ("query_ids", "ids"))
                scores = q @ c.T
                scores[ids[None, :] == query_ids[:, None]] = lowest
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), lowest)
                low = np.full(len(q), lowest)
                if row["bins"]:
                    low[[x["at"] for x in row["bins"]]] = [x["low"] for x in row["bins"]]
                at, which = np.nonzero((scores >= np.maximum(least, low)[:, None]) & (scores > lowest))
                yield work(row, at, ids[which], scores[at, which].astype(np.int64))

    return both.mapInArrow(run, schema)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, scale: int = SCALE, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """For every row of `queries` its `k` best rows of `vectors`, or all if there are fewer:
    `query_id`, `rank` from 1, `vec_id` and `score`, the inner product of the two vectors with
    each component x taken as floor(scale * x). Equal scores rank by smaller id.

    Rows with a null id, and vectors that are null, empty or hold a null or non-finite component,
    take no part; vectors of different length do not meet. Scores must fit into 64 bits. A row never finds rows with its own
    id. A repeated row counts as often as it occurs, as a candidate and as a query.
    """
    numbered = vector_blocks(vectors, key, column, scale, CANDIDATE_BLOCK).withColumn("group", F.monotonically_increasing_id())
    candidates = stored(numbered, "candidates")
    asked = stored(vector_blocks(queries, key, column, scale, QUERY_BLOCK).withColumn("block", F.monotonically_increasing_id()), "queries")
    groups, reach = candidates.agg(F.count("*"), F.max("reach")).first()
    reach = int(max(reach or 0, asked.agg(F.max("reach")).first()[0] or 0))
    groups = max(1, groups)
    reach += reach >> 40  # squared lengths are rounded
    if reach >= 1 << 62:
        raise ValueError("scores of such long vectors do not fit into 64 bits")
    candidates = candidates.select("dim", "ids", "vectors", "reach", F.pmod(F.xxhash64("group"), F.lit(groups)).cast("int").alias("group"))
    asked = asked.select("block", "dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.col("reach").alias("query_reach"))
    asked = asked.withColumn("bins", F.lit(None).cast("array<struct<at:int,low:long,above:long>>"))

    width = 2 * reach + 1
    while width > 1:
        span, width = width, -(-width // BINS)
        asked = stored(asked.drop("bins").join(kth_bins(meet(asked, candidates, groups, k, "block long, at int, low long, above long, n long", counter(reach, span, width)), k), "block", "left"), "refined")

    def take(row: dict, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((ids, -scores, at))
        at, ids, scores = at[order], ids[order], scores[order]
        best = np.arange(len(at)) - np.searchsorted(at, at) < k
        at = at[best]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(at), row["block"])), pa.array(at.astype(np.int32)), pa.array(np.frombuffer(row["query_ids"], "<i8")[at]), pa.array(ids[best]), pa.array(scores[best])], ["block", "at", "query_id", "vec_id", "score"])

    found = meet(asked, candidates, groups, k, "block long, at int, query_id long, vec_id long, score long", take)
    order = Window.partitionBy("block", "at").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def counter(reach: int, span: int, width: int) -> Callable:
    """Counts scores in bins of `width` from each query's present bin on, which is `span` wide."""

    def count(row: dict, at: np.ndarray, _: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        places = len(row["query_ids"]) // 8
        low, above = np.full(places, -reach), np.zeros(places, np.int64)
        for x in row["bins"] or ():
            low[x["at"]], above[x["at"]] = x["low"], x["above"]
        inside = scores < low[at] + span
        at, scores = at[inside], scores[inside]
        both, n = np.unique(np.stack([at, (scores - low[at]) // width]), axis=1, return_counts=True)
        at = both[0]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(at), row["block"])), pa.array(at.astype(np.int32)), pa.array(low[at] + both[1] * width), pa.array(above[at]), pa.array(n)], ["block", "at", "low", "above", "n"])

    return count


def kth_bins(counts: DataFrame, k: int) -> DataFrame:
    """For each query block, the bin of each query's k-th best score and how many lie above it.
    Queries with fewer scores are left out; they take all."""
    total = counts.groupBy("block", "at", "low").agg(F.sum("n").alias("n"), F.first("above").alias("above"))
    down = Window.partitionBy("block", "at").orderBy(F.desc("low"))  # at most BINS rows
    total = total.withColumn("upto", F.col("above") + F.sum("n").over(down)).where(F.col("upto").between(k, F.col("n") + k - 1))
    return total.groupBy("block").agg(F.collect_list(F.struct("at", "low", (F.col("upto") - F.col("n")).alias("above"))).alias("bins"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every embedding of the folder whose id is divisible by EVERY."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
