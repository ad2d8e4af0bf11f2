"""Mine hard negatives: vectors that score almost as high as a positive, under another label.

Every anchor is scored against all rows, in tiles of so many anchors by so many rows; a
tile is one matrix product. Each positive of an anchor asks for the best negatives within
a window of scores that ends at the positive's own score. These windows overlap, so the
scores are cut at the windows' upper limits into slots that don't:

1. Tiles keep the best few rows per anchor and slot, and so does every later step.
2. The best of a window are found by going down from its own slot, through the slots
   below it, until there are enough. What lies under the window's lower limit is then cut.

So no row is kept once for each window that it lies in, and an anchor never gathers more
than a few rows from a task, whatever its label's share of the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.llm.storage import stored

#: Rows and anchors per tile: as many tiles as shuffle partitions, within these sizes.
TILE = (1_024, 65_536)
#: Scores held at a time by one task.
_HELD = 1 << 22
_NONE = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max
_KEY = ["dims", "row_tile", "anchor_tile"]


def _matrix(table: pa.Table, dims: int, scale: float) -> np.ndarray:
    """The vectors as whole numbers: floor(scale * x)."""
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values.astype(np.float64)).reshape(len(table), dims)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits stay at its limits."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2**53:
        exact = np.array([[int(x) for x in row] for row in a], object) @ np.array(
            [[int(x) for x in row] for row in b], object).T
        return np.clip(exact, _NONE + 1, _MOST).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def _first(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of each line's ``most`` highest allowed scores; of equal ones the first."""
    width = scores.shape[1]
    if not scores.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if max(int(scores.max()), -int(scores.min())) >= 2**62 // width:
        scores = np.unique(scores, return_inverse=True)[1].reshape(scores.shape)
    order = np.where(allowed, scores * width + np.arange(width - 1, -1, -1), _NONE)
    most = min(most, width)
    columns = np.argpartition(order, width - most, axis=1)[:, width - most:]
    line, place = np.nonzero(np.take_along_axis(order, columns, axis=1) != _NONE)
    return line, columns[line, place]


def _once(table: pa.Table) -> pa.Table:
    """The rows in order of their ids, without those that repeat one."""
    table = table.sort_by([("id", "ascending"), ("label", "ascending"), ("tie", "ascending")])
    ids = table.column("id").to_numpy()
    return table.take(np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)]))


def _tiled(rows: DataFrame, anchors: DataFrame, tiles: tuple[int, int], scale: float, pick: Callable,
           schema: str) -> DataFrame:
    """``pick`` applied to every tile: all anchors meet all rows with vectors of their length."""
    across, down = tiles
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = rows.select("*", own(across).alias("row_tile"), every(down).alias("anchor_tile"))
    right = anchors.select("*", every(across).alias("row_tile"), own(down).alias("anchor_tile"))

    def score(key: tuple, some: pa.Table, asking: pa.Table) -> pa.Table:
        some, asking, dims = _once(some), _once(asking), key[0].as_py()
        matrix, step, found = _matrix(some, dims, scale), max(1, _HELD // max(1, some.num_rows)), []
        for at in range(0, max(1, asking.num_rows), step):
            part = asking.slice(at, step)
            found.append(pick(some, part, _products(_matrix(part, dims, scale), matrix)))
        return pa.concat_tables(found)

    return left.groupBy(*_KEY).cogroup(right.groupBy(*_KEY)).applyInArrow(score, schema)


def _best(found: DataFrame, most: int, *by: str) -> DataFrame:
    """The ``most`` highest scores per group, with their ``place``; each task sends no more."""
    window = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(window)).where(F.col("place") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 5,
                   percent: tuple[int, int] = (80, 100), scale: float = 256.0) -> DataFrame:
    """The best negatives near each of an anchor's best positives.

    ``anchors`` tells which rows of ``vectors`` are anchors. An anchor's positives are its
    highest-scoring other rows with its label; the negatives of a positive are the highest-scoring
    rows with another label whose score is ``percent`` (from, to) of the positive's. Scores are
    inner products of the components as whole numbers, floor(scale * x); equal scores are taken
    in order of the ids.

    Returns one row per negative: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. A positive without any negative
    in its window has no row. Rows with a null id, label or vector, or a component that is null or
    not finite, take no part; vectors of different lengths never meet. Of rows with one id, that
    with the least label and vector takes part. Scores beyond 64 bits count as the largest.
    """
    low, high = percent
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.size(vector).alias("dims"), F.xxhash64(vector).alias("tie"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tuple(max(1, math.ceil(n / min(max(n // parts, TILE[0]), TILE[1]))) for n in sizes)
    rows, asking = rows.drop("asks"), rows.where("asks").drop("asks")
    ids = rows.schema["id"].dataType.simpleString()

    def pairs(name: str, part: pa.Table, some: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return part.column(name).to_numpy()[:, None], some.column(name).to_numpy()

    def named(part: pa.Table, some: pa.Table, line: np.ndarray, column: np.ndarray, scores: np.ndarray, **more) -> pa.Table:
        return pa.table({"anchor": part.column("id").take(pa.array(line)), **more,
                         "id": some.column("id").take(pa.array(column)), "score": pa.array(scores[line, column])})

    def same_label(some: pa.Table, part: pa.Table, scores: np.ndarray) -> pa.Table:
        allowed = np.equal(*pairs("label", part, some)) & np.not_equal(*pairs("id", part, some))
        line, column = _first(scores, allowed.astype(bool), positives)
        return named(part, some, line, column, scores)

    best = stored(_best(_tiled(rows, asking, tiles, scale, same_label, f"anchor {ids}, id {ids}, score long"), positives, "anchor"),
                  "positives")
    limits = best.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("limits"))

    def in_slots(some: pa.Table, part: pa.Table, scores: np.ndarray) -> pa.Table:
        asked = part.column("limits").to_pylist()  # of each anchor's positives, the highest first
        bound = lambda x: min(max(x, _NONE), _MOST)
        upper = np.array([[bound(high * x // 100) for x in y] + [_NONE] * (positives - len(y)) for y in asked],
                         np.int64).reshape(-1, positives)
        lower = np.array([min(bound(-(-low * x // 100)) for x in y) for y in asked], np.int64)
        slot = np.zeros(scores.shape, np.int8)  # how many windows end at or above the score
        for i in range(positives):
            slot += scores <= upper[:, i:i + 1]
        allowed = np.not_equal(*pairs("label", part, some)).astype(bool) & (scores >= lower[:, None])
        found = []
        for i in range(1, positives + 1):
            line, column = _first(scores, allowed & (slot == i), negatives)
            found.append(named(part, some, line, column, scores, slot=pa.array(np.full(len(line), i, np.int32))))
        return pa.concat_tables(found)

    asking = asking.join(limits, "id").select(*[F.col(c).alias(c) for c in [*asking.columns, "limits"]])
    slots = _tiled(rows, asking, tiles, scale, in_slots,
                   f"anchor {ids}, slot int, id {ids}, score long")
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "slot", "score")))
    merged = _best(slots, negatives, "anchor", "slot").groupBy("anchor").agg(ordered.alias("found"))
    wide = "decimal(38,0)"
    window = F.slice(F.filter("found", lambda x: x["slot"] >= F.col("place")), 1, negatives)
    return (best.withColumnsRenamed({"id": "positive_id", "score": "positive_score"}).join(merged, "anchor")
            .select("anchor", "positive_id", "positive_score", F.posexplode(window).alias("at", "x"))
            .where(F.col("positive_score").cast(wide) * low <= F.col("x.score").cast(wide) * 100)
            .select(F.col("anchor").alias("anchor_id"), "positive_id", (F.col("at") + 1).alias("rank"),
                    F.col("x.id").alias("negative_id"), "positive_score", F.col("x.score").alias("negative_score")))
