"""Exact nearest vectors by inner product, searched best-first in M-trees.

Rows are dealt over parts of bounded size, and queries over blocks. Each task
builds an M-tree over one part: pages of routing objects, each with the radius
that covers what lies below it and its distance from the page's own object. Every
query goes to the page that could hold the best score, until no page can improve
on what it has found. Queries that are at the same page share one matrix product.
By the triangle inequality, stored distances rule out pages before any distance is
computed. The best of all parts are merged in the end.

An inner product is half of |q|² + |x|² - d(q, x)², so a page also keeps the
largest |x|² below it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.vectors import is_complete, to_matrix, whole_numbers

#: Rows per part, queries per block, entries per page.
PART_ROWS, BLOCK_QUERIES, PAGE = 8192, 4096, 256
_NONE = np.iinfo(np.int64).min


class Page(NamedTuple):
    """Entries of a node, with arrays by entry; a leaf's entries are rows, below are their numbers."""

    vectors: np.ndarray
    to_parent: np.ndarray      # distance from the object that leads to this page
    norms: np.ndarray          # largest squared length at or below the entry
    radii: np.ndarray | None   # None for a leaf
    below: list[Page] | np.ndarray


def build_tree(vectors: np.ndarray, ids: np.ndarray, center: np.ndarray) -> Page:
    """An M-tree page over rows; center is the routing object that leads to it."""
    norms = (vectors ** 2).sum(1)
    to_parent = np.sqrt(((vectors - center) ** 2).sum(1))
    if len(ids) > PAGE:
        # routing objects are spread over the distances from the center
        chosen = np.argsort(to_parent, kind="stable")[np.linspace(0, len(ids) - 1, min(PAGE, 4 * len(ids) // PAGE + 2)).astype(int)]
        objects = np.unique(vectors[chosen], axis=0)
        square = (objects ** 2).sum(1)
        nearest = (square[None] - 2 * vectors @ objects.T).argmin(1)
        groups = [np.flatnonzero(nearest == k) for k in range(len(objects))]
        if sum(len(g) > 0 for g in groups) > 1:
            used = [k for k, g in enumerate(groups) if len(g)]
            pages = [build_tree(vectors[groups[k]], ids[groups[k]], objects[k]) for k in used]
            return Page(objects[used], np.sqrt(((objects[used] - center) ** 2).sum(1)),
                        np.array([p.norms.max() for p in pages]),
                        np.array([np.sqrt(((vectors[groups[k]] - objects[k]) ** 2).sum(1)).max() for k in used]), pages)
    order = np.argsort(ids, kind="stable")
    return Page(vectors[order], to_parent[order], norms[order], None, ids[order])


def search_tree(root: Page, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The best rows for each query as numbers score * len(ids) - row, of which larger ones are better.

    ids holds the rows' ids in ascending order, so that equal scores are ranked by
    id. Rows with the query's own id are left out; _NONE stands for no row.
    """
    square = (queries ** 2).sum(1)
    best = np.full((len(queries), count), _NONE)
    least = np.full(len(queries), -np.inf)  # the score to beat

    def bound(norms: np.ndarray, far: np.ndarray, who: np.ndarray) -> np.ndarray:
        """What an entry can score at best if it is at least so far away; rounding never hides one."""
        return (square[who, None] + norms - np.maximum(far, 0) ** 2) / 2 * (1 + 1e-12) + 1e-6

    pages, first_child = [root], {}
    distance = [np.sqrt(square)]  # of the queries from each page's object; the root's is the origin
    top = np.full((len(queries), 1), np.inf)  # what each open page can hold at best
    while True:
        at = top.argmax(1)
        going = np.flatnonzero((top.max(1) >= least) & (top.max(1) > -np.inf))
        if not len(going):
            return best
        for number in np.unique(at[going]):
            page, who = pages[number], going[at[going] == number]
            top[who, number] = -np.inf
            # stored distances rule out entries, and queries for which none is left
            radii = 0.0 if page.radii is None else page.radii
            open_ = bound(page.norms, np.abs(distance[number][who, None] - page.to_parent) - radii, who) >= least[who, None]
            who, open_ = who[open_.any(1)], open_[open_.any(1)]
            scores = queries[who] @ page.vectors.T
            if page.radii is None:
                keys = scores.astype(np.int64) * len(ids) - page.below
                keys[~open_ | (ids[page.below] == own[who, None])] = _NONE
                keys = np.partition(np.concatenate([best[who], keys], 1), -count, axis=1)[:, -count:]
                best[who], worst = keys, keys.min(1)
                least[who] = np.where(worst == _NONE, -np.inf, -(-worst // len(ids)))
                continue
            if number not in first_child:
                first_child[number] = len(pages)
                pages += page.below
                distance += [np.zeros(len(queries)) for _ in page.below]
                top = np.concatenate([top, np.full((len(queries), len(page.below)), -np.inf)], 1)
            far = np.sqrt(np.maximum(square[who, None] + (page.vectors ** 2).sum(1) - 2 * scores, 0))
            children = first_child[number] + np.arange(len(page.below))
            top[who[:, None], children] = np.where(open_, bound(page.norms, far - page.radii, who), -np.inf)
            for child, away in zip(children, far.T):
                distance[child][who] = away


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, scale: float = 64.0, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the count rows of highest score for each query row.

    The score is the inner product of the vectors, each component times scale
    and rounded down. Equal scores are ranked by id. Rows with the query's own id are
    no candidates. A vector that is null, or has a null or non-finite
    component, takes no part, nor does a row without an id; of vectors that
    differ in length, the shorter one counts as ending in zeros. Rows that repeat
    an id count once for each different vector.
    """
    vector = F.col(vector_column)
    rows = vectors.where(F.col(id_column).isNotNull() & is_complete(vector)).select(
        F.col(id_column).cast("long").alias("id"), whole_numbers(vector, scale).alias("vector"), is_query.alias("asks")).distinct()
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, blocks = max(1, -(-total // PART_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    data = rows.select("id", "vector", place(parts).alias("part"), every(blocks).alias("block"))
    queries = rows.where("asks").select("id", "vector", place(blocks).alias("block"), every(parts).alias("part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        asking, near, scores = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            width = max(max(t.column("vector").combine_chunks().value_lengths().to_numpy().max() for t in (left, right)), 1)
            ids, own = right.column("id").to_numpy(), left.column("id").to_numpy()
            tree = build_tree(to_matrix(right.column("vector"), width), np.arange(len(ids)), np.zeros(width))
            found = search_tree(tree, to_matrix(left.column("vector"), width), own, ids, count)
            rows, places = np.nonzero(found != _NONE)
            found = found[rows, places]
            scores = -(-found // len(ids))
            asking, near = own[rows], ids[scores * len(ids) - found]
        return pa.table({"query_id": asking, "vec_id": near, "score": scores})

    best = queries.groupBy("part", "block").cogroup(data.groupBy("part", "block")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
