"""Exact nearest vectors by tiled matrix products.

Queries and candidates are packed into blocks of bounded size. Every pair of a
query block and a candidate block is one tile: a matrix product from which the
best few candidates per query are kept. The short lists are then merged level
by level until one list per query is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.session import cut_lineage
from shopscore.sources.tables import read_table

#: A double holds whole numbers up to this size exactly.
EXACT_DOUBLE = 2.0 ** 53
FAN_IN = 16


def _blocks(vectors: DataFrame, count: int, block: str) -> DataFrame:
    """One row per block: sorted ids and the matrix of their vectors, row by row.

    Rows that share an id are sorted by their vectors' hash, so a row's place in its block is always the same.
    """

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["vec_id", "digest"], kind="stable")
        width = max(map(len, rows["units"]))
        matrix = np.zeros((len(rows), width))
        for i, units in enumerate(rows["units"]):
            matrix[i, :len(units)] = units
        return pd.DataFrame({block: [rows[block].iloc[0]], f"{block}_ids": [rows["vec_id"].to_numpy()],
                             f"{block}_width": [width], f"{block}_matrix": [matrix.tobytes()]})

    dealt = vectors.withColumn("digest", F.xxhash64("vec_id", "units")).withColumn(
        block, F.pmod("digest", F.lit(count)).cast("int"))
    return dealt.groupBy(block).applyInPandas(
        gather, f"{block} int, {block}_ids array<long>, {block}_width int, {block}_matrix binary")


def tile_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products. Missing last components count as zero.

    Doubles are used where they are exact, and Python integers beyond.
    """
    width = min(queries.shape[1], candidates.shape[1])
    a, b = queries[:, :width], candidates[:, :width]
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(width, 1)
    if bound < EXACT_DOUBLE:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = np.dot(whole(a).astype(object), whole(b).astype(object).T)
    return np.clip(exact, -(2 ** 63) + 1, 2 ** 63 - 1).astype(np.int64)


def best_of_tile(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """Per query its ``k`` best candidates in one tile, other rows only, ties to the smaller id.

    ``ids`` ascend, so a stable partial choice is one by (score, place).
    """
    for query, row in zip(query_ids.tolist(), scores, strict=True):
        others = np.concatenate([np.arange(np.searchsorted(ids, query)),
                                 np.arange(np.searchsorted(ids, query, "right"), len(ids))])
        row = row[others]
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            above = np.flatnonzero(row > least)
            chosen = np.concatenate([above, np.flatnonzero(row == least)[:k - len(above)]])
        else:
            chosen = np.arange(len(row))
        yield query, row[chosen], ids[others[chosen]]


def _best(lists: Column, k: int) -> Column:
    return F.slice(F.array_sort(F.flatten(F.collect_list(lists))), 1, k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                    query_rows: int = 1024, candidate_rows: int = 8192) -> DataFrame:
    """The ``k`` best candidates of every query by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    ``floor(scale * x)``. Every row but the query's own is a candidate. Rows
    whose id or vector is null, or that hold null, infinite or undefined
    components, take no part. Where lengths differ, missing components count as
    zero. Returns ``query_id``, ``rank``, ``vec_id``, ``score``: fewer rows per
    query if there are fewer candidates, none for an empty table. Rows that
    share an id are candidates each, but not for one another; as queries, each
    has a list of its own.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    units = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", units.alias("units"), is_query.alias("is_query"))
    sizes = usable.agg(F.count(F.lit(1)).alias("all"), F.count_if("is_query").alias("queries")).first()
    query_blocks = max(1, math.ceil(sizes["queries"] / query_rows))
    candidate_blocks = max(1, math.ceil(sizes["all"] / candidate_rows))
    asked = _blocks(usable.where("is_query"), query_blocks, "q")
    tiles = (_blocks(usable, candidate_blocks, "c")
             .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
             .repartition(min(query_blocks * candidate_blocks, 10000), "q", "c").join(asked, "q"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tile = batch.slice(i, 1).to_pylist()[0]
                q, c = (np.frombuffer(tile[f"{x}_matrix"]).reshape(-1, tile[f"{x}_width"])
                        if tile[f"{x}_width"] else np.zeros((len(tile[f"{x}_ids"]), 0)) for x in "qc")
                query_ids, ids = np.array(tile["q_ids"]), np.array(tile["c_ids"])
                rows = []
                for at in range(0, len(q), 256):
                    rows += best_of_tile(tile_scores(q[at:at + 256], c), query_ids[at:at + 256], ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([tile["q"]] * len(rows), pa.int32()),
                     pa.array(range(len(rows)), pa.int32()), pa.array([tile["c"]] * len(rows), pa.int32()),
                     pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                     pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["query_id", "q", "place", "c", "scores", "ids"])

    partial = tiles.mapInArrow(
        multiply, "query_id long, q int, place int, c int, scores array<long>, ids array<long>").select(
        "query_id", "q", "place", "c", F.transform(F.arrays_zip("scores", "ids"), lambda x: F.struct(
            (-x["scores"]).alias("minus"), x["ids"].alias("vec_id"))).alias("best"))
    lists = cut_lineage(partial)
    while candidate_blocks > 1:
        candidate_blocks = math.ceil(candidate_blocks / FAN_IN)
        lists = lists.withColumn("c", F.floor(F.col("c") / FAN_IN).cast("int")).groupBy(
            "query_id", "q", "place", "c").agg(_best(F.col("best"), k).alias("best"))
    return lists.select("query_id", F.posexplode(F.array_sort("best"))).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.minus")).alias("score"))


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
