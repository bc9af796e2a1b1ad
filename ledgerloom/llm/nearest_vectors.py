"""Exact top-k search by inner product with a Voronoi join.

Vectors are grouped by their nearest pivot. For each group of queries, its
radius and the vectors' products with its pivot give a score that the k-th
best match surely reaches and, for every vector, a score that it cannot
exceed. Only vectors that can still matter are sent to a group, where the
search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nlargest
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.versions import write_version
from ledgerloom.session import run_folder

PIVOTS = 16
VECTORS_PER_TASK = 20_000
QUERIES_PER_TASK = 4_000
SCALE = 256


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    size = np.abs(left).max(initial=0).astype(float) * np.abs(right).max(initial=0) * left.shape[1]
    if size < 2**53:  # every sum is an exact double, and doubles multiply faster
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _pack(width: int):
    """Whole vectors as bytes, shorter ones filled up with zeros."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v + [0] * (width - len(v)), np.int64).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.record_batch([batch.column("vec_id"), pa.array(rows, pa.binary())], names=["vec_id", "v"])

    return packed


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each vector
    where ``is_query`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are scaled to ``floor(256 * x)`` and scores are exact integers
    (products must fit 64 bits). Ties go to the smaller id. Vectors that are
    null, hold a null or a component that is not finite, or have a null id
    take no part; shorter vectors count as filled up with zeros. Rows that
    share an id are never each other's match. With fewer than ``k`` other
    vectors, all are returned; an empty table gives an empty result.

    The ``PIVOTS`` pivots are a sample; every vector is indexed. A group
    that holds many queries or vectors is split into blocks of bounded size,
    whose best matches are merged.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col)
    finite = F.forall(x, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    scaled = vectors.where(x.isNotNull() & finite & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * SCALE)).alias("v"),
        is_query.alias("is_query"),
    )
    width, total, asked = scaled.agg(F.max(F.size("v")), F.count(F.lit(1)), F.count_if("is_query")).first()
    width = width or 0
    table = write_version(
        scaled.select("vec_id", "v").mapInArrow(_pack(width), "vec_id long, v binary"),
        run_folder(spark, "nearest_vectors"),
        "vectors",
    )
    chosen = table.orderBy(F.xxhash64("vec_id", "v")).limit(PIVOTS).collect()
    pivots = np.frombuffer(b"".join(bytes(r.v) for r in chosen), np.int64).reshape(len(chosen), width).astype(float)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), width).astype(float)
            apart = ((v**2).sum(1)[:, None] - 2 * v @ pivots.T + (pivots**2).sum(1)[None]).clip(0)
            cell = apart.argmin(1)
            distance = np.sqrt(apart[np.arange(len(v)), cell])
            yield pa.record_batch(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)], names=["vec_id", "v", "cell", "distance"]
            )

    asking = vectors.where(is_query).select(F.col(id_col).cast("bigint").alias("vec_id")).distinct()
    queries = table.join(asking, "vec_id").dropDuplicates(["vec_id"]).mapInArrow(cells, "vec_id long, v binary, cell int, distance double")
    radius = np.full(len(chosen), -1.0)
    for row in queries.groupBy("cell").agg(F.max("distance").alias("r")).collect():
        radius[row.cell] = row.r * (1 + 1e-9) + 1e-6
    groups = np.flatnonzero(radius >= 0)

    def reach(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector and group: its score at the pivot and how far a query's
        score can differ from it."""
        return v @ pivots[groups].T, np.sqrt((v**2).sum(1))[:, None] * radius[groups][None] + 1e-6

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[dict[int, float]] = [{} for _ in groups]
        for batch in batches:
            if not batch.num_rows:
                continue
            middle, slack = reach(_matrix(batch.column("v"), width).astype(float))
            ids = batch.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, start = np.unique(ids[order], return_index=True)
            scores = np.maximum.reduceat((middle - slack)[order], start, axis=0)
            for i, top in enumerate(np.argsort(-scores, axis=0)[: k + 1].T):
                for vec_id, score in zip(ids[top].tolist(), scores[top, i].tolist()):
                    best[i][vec_id] = max(score, best[i].get(vec_id, -np.inf))
                best[i] = dict(nlargest(k + 1, best[i].items(), key=itemgetter(1)))
        rows = [(int(cell), *found) for cell, scores in zip(groups, best) for found in scores.items()]
        cell, vec_id, score = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch(
            [pa.array(cell, pa.int32()), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())],
            names=["cell", "vec_id", "sure"],
        )

    # one of the k + 1 best ids may be the query's own, in however many rows
    place = F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("sure")))
    sure = table.mapInArrow(summaries, "cell int, vec_id long, sure double").groupBy("cell", "vec_id")
    sure = sure.agg(F.max("sure").alias("sure")).withColumn("place", place).where(F.col("place") == k + 1)
    floor = np.full(len(chosen), -np.inf)
    for row in sure.collect():
        floor[row.cell] = row.sure

    spread, query_blocks = ceil(total / VECTORS_PER_TASK) or 1, ceil(asked / QUERIES_PER_TASK) or 1

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            middle, slack = reach(_matrix(batch.column("v"), width).astype(float))
            row, group = np.nonzero(middle + slack >= floor[groups][None])
            sent = batch.take(pa.array(row))
            yield pa.record_batch([*sent.columns, pa.array(groups[group], pa.int32())], names=["vec_id", "v", "cell"])

    def split(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    keys = ["cell", "block", "query_block"]
    data = table.mapInArrow(needed, "vec_id long, v binary, cell int").select(
        "*", split("vec_id", spread).alias("block"), every(query_blocks).alias("query_block")
    )
    asked_for = queries.drop("distance").select(
        "*", split("vec_id", query_blocks).alias("query_block"), every(spread).alias("block")
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
        if left.num_rows and right.num_rows:
            ids = right.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, v = ids[order], _matrix(right.column("v"), width)[order]
            query_ids, q = left.column("vec_id").to_numpy(), _matrix(left.column("v"), width)
            for i in range(0, len(q), 256):
                scores = _dot(q[i : i + 256], v)
                for query, row in zip(query_ids[i : i + 256], scores):
                    other = np.flatnonzero(ids != query)
                    if len(other) > k:
                        # the k-th best and all that tie with it, by id
                        other = other[row[other] >= np.partition(row[other], -k)[-k]]
                        other = other[np.lexsort((other, -row[other]))[:k]]
                    found.append([np.full(len(other), query), ids[other], row[other]])
        query, match, score = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query_id": query, "vec_id": match, "score": score})

    found = asked_for.groupBy(keys).cogroup(data.groupBy(keys)).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
