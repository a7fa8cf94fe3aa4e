"""Exact top-k inner-product search with vector-approximation files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = "ids binary, dims int, exact binary, cells binary, low binary, width binary"

#: Vectors per block, and queries per block of queries.
VECTORS, QUERIES = 2048, 1024


def _blocks(size: int):
    """Pack rows (id, vector of longs) into blocks: exact values, and one byte per component."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for dims, same in rows.groupby(rows["vector"].map(len)):
                for low in range(0, len(same), size):
                    part = same.iloc[low : low + size]
                    exact = np.array(part["vector"].tolist(), np.int64).reshape(len(part), dims)
                    least = exact.min(0).astype(float)
                    width = np.maximum((exact.max(0) - least + 1) / 256, 1e-9)
                    cells = np.clip((exact - least) // width, 0, 255).astype(np.uint8)
                    yield pd.DataFrame({
                        "ids": [part["id"].to_numpy(np.int64).tobytes()], "dims": [dims], "exact": [exact.tobytes()],
                        "cells": [cells.tobytes()], "low": [least.tobytes()], "width": [width.tobytes()],
                    })

    return pack


def _search(k: int):
    """Best k of every query over the blocks that one task sees."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bytes, list[tuple[np.ndarray, np.ndarray]]] = {}
        for pairs in batches:
            for row in pairs.itertuples(index=False):
                asked = np.frombuffer(row.q_ids, np.int64)
                queries = np.frombuffer(row.q_exact, np.int64).reshape(len(asked), row.q_dims)
                ids = np.frombuffer(row.ids, np.int64)
                exact = np.frombuffer(row.exact, np.int64).reshape(len(ids), row.dims)
                cells = np.frombuffer(row.cells, np.uint8).reshape(len(ids), row.dims)
                low, width = np.frombuffer(row.low), np.frombuffer(row.width)
                shared = min(row.dims, row.q_dims)  # a component that one side lacks counts as zero
                queries, exact, cells, low, width = queries[:, :shared], exact[:, :shared], cells[:, :shared], low[:shared], width[:shared]
                tops = found.setdefault(row.q_ids, [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked))
                # bounds of the inner products from the cells alone
                wide = queries.astype(float)
                middle = wide @ (low + (cells + 0.5) * width).T
                slack = (np.abs(wide) @ width) * 0.5 * 1.000001 + 1e-6 * (1 + np.abs(middle).max(1, initial=0))
                for i, own in enumerate(asked):
                    upper = middle[i] + slack[i]
                    scores, names = tops[i]
                    others = np.flatnonzero(ids != own)
                    floor = scores[-1] if len(scores) == k else -np.inf
                    if len(others) > k:  # k vectors reach at least their lower bounds
                        floor = max(floor, np.partition(upper[others], -k)[-k] - 2 * slack[i])
                    near = others[upper[others] >= floor]
                    near = near[np.argsort(-upper[near], kind="stable")]
                    step = 4 * k
                    for at in range(0, len(near), step):
                        if len(scores) == k and upper[near[at]] < scores[-1]:
                            break  # the k-th result is certain: no later bound reaches it
                        some = near[at : at + step]
                        scores = np.concatenate((scores, exact[some] @ queries[i]))
                        names = np.concatenate((names, ids[some]))
                        order = np.lexsort((names, -scores))[:k]
                        scores, names = scores[order], names[order]
                    tops[i] = scores, names
        for key, tops in found.items():
            sizes = [len(s) for s, _ in tops]
            yield pd.DataFrame({
                "query_id": np.repeat(np.frombuffer(key, np.int64), sizes),
                "vec_id": np.concatenate([n for _, n in tops]), "score": np.concatenate([s for s, _ in tops]),
            })

    return best


def top_k(
    vectors: DataFrame, k: int = 10, every: int = 100, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products.

    Components become floor(scale * x). Queries are the rows whose id is divisible by
    ``every``; candidates are all rows with another id. Equal scores rank by smaller id.
    A task scans the one-byte cells of a block for bounds of all its queries, then reads
    exact vectors from the highest bound down until the k-th result is certain. Blocks of
    queries meet blocks of vectors, so neither side has to fit into one task.

    Rows without an id or a vector, or with a null or non-finite component, take no part.
    Of two vectors of unlike length the longer one's rest counts for nothing. Repeated
    rows are separate candidates; of query rows that share an id, the smallest vector is asked.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    data = whole.mapInPandas(_blocks(VECTORS), BLOCK_SCHEMA)
    asked = whole.where(F.col("id") % every == 0).groupBy("id").agg(F.min("vector").alias("vector"))
    queries = asked.mapInPandas(_blocks(QUERIES), BLOCK_SCHEMA).select(
        F.col("ids").alias("q_ids"), F.col("dims").alias("q_dims"), F.col("exact").alias("q_exact")
    )
    near = data.crossJoin(queries).mapInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
