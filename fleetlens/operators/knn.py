"""Exact k-nearest-neighbour search by cosine similarity, as a block matrix product that skips far blocks.

Vectors are compared within their key (vector length, plus any filter key such as a
label).  A key with more than ``block_size`` vectors is cut into cells around centres, which are
some of its vectors.  By the triangle inequality for angles, two cells with the angle *t*
between their centres and the radii *r* and *s* hold no two vectors closer than *t - r - s* and none
further apart than *t + r + s*.  So a cell needs only those cells that may beat what ``k`` vectors of
some cell are sure to reach.

Cells that lie close together form an area, and a task gets the vectors of two areas.  A key has about
``AREAS`` of them whatever its size, so each vector is sent a fixed number of times; only where an
area would outgrow a task's memory are there more.  In the task each cell is multiplied with the cells
it needs, a few rows at a time.  It emits only its ``k`` best candidates per query, never the
pairs themselves.  A final ranked window per query keeps the overall ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from fleetlens.session import run_dir

RESULT_SCHEMA = "query_id long, doc_id long, score double"
PLACE = "key string, cell int, places array<struct<area: int, sees: array<int>, seen: array<int>>>"
CELL = [StructField("cell", IntegerType()), StructField("angle", DoubleType())]
#: Centres of all keys together, about; they are kept on the driver.
CENTRES = 1024
#: Angles of nearly equal vectors are exact to about 1e-8.
ROUNDING = 1e-6
#: Parts of a large key; each vector is sent to twice as many tasks.
AREAS = 12
#: Components that the vectors of one area have together at most, about.
AREA_NUMBERS = 1 << 23
#: Similarities that a task holds at a time.
TILE = 1 << 20


def usable_vector(c: Column) -> Column:
    """Non-null, non-empty, no null element and not all zeros."""
    return (c.isNotNull() & (F.size(c) > 0)
            & F.forall(c, lambda x: x.isNotNull())
            & F.exists(c, lambda x: x != 0))


def best_of(unit: np.ndarray, ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Query ids, candidate ids and cosines of the ``k`` closest ``others`` of each vector; all have length 1.

    ``other_ids`` ascend.  Products in single precision rule most pairs out; the rest are computed in
    double precision one by one, so equal vectors have equal scores.
    """
    rough, slack = others.astype(np.float32).T, (unit.shape[1] + 4) * 2.0 ** -23
    fold = max(1, min(64, len(others) // (8 * k)))
    sets, step = len(others) // fold, max(1, TILE // len(others))
    held = np.empty((min(step, len(unit)), len(others)), np.float32)
    for start in range(0, len(unit), step):
        q, own = unit[start:start + step], ids[start:start + step]
        cosine = np.matmul(q.astype(np.float32), rough, out=held[:len(q)])
        first = np.searchsorted(other_ids, own)
        n = np.searchsorted(other_ids, own, "right") - first
        cosine[np.repeat(np.arange(len(q)), n), np.arange(n.sum()) - np.repeat(n.cumsum() - n - first, n)] = -np.inf
        # The k-th best of the maxima of disjoint sets is reached by k vectors at least.
        top = cosine[:, :sets * fold].reshape(len(q), fold, sets).max(1)
        least = np.maximum(np.partition(top, -k, axis=1)[:, -k] - slack if sets >= k else -2, -2) * np.ones(len(q), np.float32)
        i, j = np.nonzero(top >= least[:, None])
        i, j = np.repeat(i, fold), (j[:, None] + sets * np.arange(fold)).ravel()
        rest = np.nonzero(cosine[:, sets * fold:] >= least[:, None])
        i, j = np.concatenate([i, rest[0]]), np.concatenate([j, rest[1] + sets * fold])
        good = cosine[i, j] >= least[i]
        i, j = i[good], j[good]
        score = np.concatenate([np.einsum("ij,ij->i", q[i[at:at + 65536]], others[j[at:at + 65536]]) for at in range(0, max(1, len(i)), 65536)])
        order = np.lexsort((j, -score, i))
        order = order[np.arange(len(i)) - np.searchsorted(i[order], i[order]) < k]
        yield own[i[order]], other_ids[j[order]], score[order]


def best_between_areas(k: int, needed: dict[str, np.ndarray]):
    """The ``k`` best candidates of each query; for keys in ``needed`` only cells that need each other are compared."""
    def score(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        vectors = rows["vec"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        cells, asks, near, found = rows["cell"].to_numpy(), rows["query"].to_numpy(), needed.get(key[0].as_py()), []

        def side(chosen: np.ndarray) -> tuple[np.ndarray, ...]:
            at = np.flatnonzero(chosen)
            at = at[np.argsort(ids[at], kind="stable")]
            unit = vectors[at].astype(float)
            with np.errstate(invalid="ignore"):
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            finite = np.isfinite(unit).all(1)
            return unit[finite], ids[at][finite], cells[at][finite]
        (q, own, of), (c, other, place) = side(asks), side(~asks)
        if len(c):
            # Equal vectors tie, so only those with the lowest ids can be results, and one may be the query itself.
            same = np.unique(c.view(np.dtype((np.void, c.itemsize * c.shape[1])))[:, 0], return_inverse=True)[1]
            kept = (pd.Series(other).groupby(same).rank("dense") <= k + 1).to_numpy()
            c, other, place = c[kept], other[kept], place[kept]
        for cell in [None] if near is None else np.unique(of):
            mine, theirs = (slice(None), slice(None)) if near is None else (of == cell, near[cell][place])
            if near is not None and theirs.all():
                theirs = slice(None)
            if len(other[theirs]):
                found.extend(best_of(q[mine], own[mine], c[theirs], other[theirs], k))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(columns, names=["query_id", "doc_id", "score"])
    return score


def centres_of(vectors: DataFrame, sizes: dict[str, int], block_size: int) -> dict[str, np.ndarray]:
    """For each key some of its vectors, scaled to length 1: one for ``block_size`` rows, ``CENTRES`` in all."""
    share = max(block_size, -(-sum(sizes.values()) // CENTRES))
    wanted = vectors.where(F.col("key").isin(*sizes)).withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("id"), "id")))
    limits = F.create_map(*(F.lit(x) for key, n in sizes.items() for x in (key, -(-n // share))))
    made: dict[str, list] = {key: [] for key in sizes}
    for row in wanted.where(F.col("n") <= limits[F.col("key")]).select("key", "vec").collect():
        v = np.array(row["vec"], float)
        made[row["key"]].append(v / np.linalg.norm(v))
    return {key: np.unique(np.array(v), axis=0) for key, v in made.items()}


def closest_centre(centres: dict[str, np.ndarray]):
    """Adds the ``cell`` of each vector and its ``angle`` to the centre; keys without centres have one cell."""
    def run(batches):
        for batch in batches:
            keys = np.array(batch.column("key").to_pylist(), object)
            cell, angle = np.zeros(len(keys), np.int32), np.zeros(len(keys))
            for key in set(keys) & set(centres):
                at = np.flatnonzero(keys == key)
                v = np.array(batch.column("vec").take(pa.array(at)).to_pylist(), float)
                cosine = (v / np.linalg.norm(v, axis=1, keepdims=True)) @ centres[key].T
                cell[at] = cosine.argmax(1)
                angle[at] = np.arccos(np.clip(cosine.max(1), -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(angle)], names=[*batch.schema.names, "cell", "angle"])
    return run


def cells_needed(centres: np.ndarray, radius: np.ndarray, count: np.ndarray, k: int) -> np.ndarray:
    """Which cells (columns) may hold one of the ``k`` closest vectors of a vector of each cell (rows)."""
    between = np.arccos(np.clip(centres @ centres.T, -1, 1))
    spread = radius[:, None] + radius[None, :]
    # A vector isn't its own neighbour, so its own cell must hold one more.
    furthest = np.where(count[None, :] - np.eye(len(count)) >= k, between + spread, np.inf).min(1, keepdims=True)
    return between - spread <= furthest + ROUNDING


def cosine_top_k(vectors: DataFrame, id_col: str, vec_col: str, k: int,
                 match_cols: list[str] | None = None, block_size: int = 2048) -> DataFrame:
    """Per vector, its ``k`` most cosine-similar other vectors of the same length (and match keys).

    Returns (query_id, rank, doc_id, score); ties go to the lower doc id.
    Rows whose match keys are null match nothing.
    """
    spark, match_cols = vectors.sparkSession, match_cols or []
    # The angle to a vector with an infinite component is undefined.
    v = vectors.where(usable_vector(F.col(vec_col)) & F.forall(vec_col, lambda x: F.abs(x) < float("inf")))
    for c in match_cols:
        v = v.where(F.col(c).isNotNull())
    v = v.select(F.to_json(F.struct(F.size(vec_col).alias("size"), F.struct(*match_cols, F.lit(0)))).alias("key"),
                 F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("vec"))
    # Only keys with several blocks are cut, so there are never many of them.
    large = {r["key"]: r["count"] for r in v.groupBy("key").count().where(F.col("count") > block_size).collect()}
    needed, places = {}, []
    if large:
        centres, path = centres_of(v, large, block_size), run_dir(spark, "nearest")
        v.mapInArrow(closest_centre(centres), StructType([*v.schema, *CELL])).write.parquet(path)
        v = spark.read.parquet(path)
        cells = v.where(F.col("key").isin(*large)).groupBy("key", "cell").agg(F.count("*").alias("n"), F.max("angle").alias("radius")).toPandas()
        for key, held in cells.groupby("key"):
            cell, n = held["cell"].to_numpy(), held["n"].to_numpy()
            near = cells_needed(centres[key][cell], held["radius"].to_numpy(), n, k)
            needed[key] = np.zeros((len(centres[key]),) * 2, bool)
            needed[key][np.ix_(cell, cell)] = near
            places.extend((key, int(c), at) for c, at in zip(cell, places_of(centres[key][cell], n, near, block_size), strict=True))
    else:
        v = v.withColumn("cell", F.lit(0))
    # A vector's place is its area, the areas it sees as a query and those it is seen from as a candidate.
    alone = F.array(F.struct(F.lit(0).alias("area"), F.array(F.lit(0)).alias("sees"), F.array(F.lit(0)).alias("seen")))
    placed = v.join(F.broadcast(spark.createDataFrame(places, PLACE)), ["key", "cell"], "left").withColumn("places", F.coalesce("places", alone))
    place = F.col("places")[F.pmod(F.xxhash64("id"), F.size("places")).cast("int")]
    sent = placed.withColumn("place", place).select("key", "id", "vec", "cell", F.explode(F.concat(
        F.transform("place.sees", lambda x: F.struct(F.col("place.area").alias("asking"), x.alias("asked"), F.lit(True).alias("query"))),
        F.transform("place.seen", lambda x: F.struct(x.alias("asking"), F.col("place.area").alias("asked"), F.lit(False).alias("query"))))).alias("to"))
    scored = sent.select("key", "id", "vec", "cell", "to.*").groupBy("key", "asking", "asked").applyInArrow(best_between_areas(k, needed), RESULT_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def places_of(centres: np.ndarray, count: np.ndarray, near: np.ndarray, block_size: int) -> list[list[tuple]]:
    """For each cell its places ``(area, sees, seen)``: one, or several if it is larger than an area.

    Cells around the same of the first centres follow each other and so share areas.
    """
    most = max(1, min(max(block_size, -(-int(count.sum()) // AREAS)), AREA_NUMBERS // centres.shape[1]))
    order = np.argsort((centres @ centres[:AREAS].T).argmax(1), kind="stable")
    start = np.empty(len(count), int)
    start[order] = np.cumsum(count[order]) - count[order]
    areas = [np.unique((s + np.arange(parts) * (n / parts)).astype(int) // most) for s, n, parts in zip(start, count, -(-count // most), strict=True)]
    within = np.zeros((len(count), 1 + max(int(a.max()) for a in areas)), np.float32)
    for cell, at in enumerate(areas):
        within[cell, at] = 1
    meet = within.T @ near.astype(np.float32) @ within > 0
    return [[(int(a), np.flatnonzero(meet[a]).tolist(), np.flatnonzero(meet[:, a]).tolist()) for a in at] for at in areas]
