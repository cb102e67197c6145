"""Exact k-nearest-neighbour voting without pairing every query with every
reference row.

The reference rows are cut into cells of about equal size, along the feature
with the widest range each time. A query is first compared with the rows of its
own cell. After that only cells whose bounding box is no farther away than the
k-th row found so far can hold nearer ones, and the query visits just these. Rows
and queries with equal features are compared once: of equal reference rows only
the k smallest ids can ever be chosen, and equal queries share their neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurewright.functions.columns import col
from featurewright.session import materialize

#: Reference rows in a cell, and random ones that set the cuts between cells.
CELL_ROWS, SAMPLE_ROWS = 1_000, 50_000
#: Sampled rows that a cell needs for its cuts.
CELL_SAMPLE = 16
#: Queries that one task compares with a cell at a time.
QUERY_ROWS = 20_000
#: Distances held at a time.
HELD = 2_000_000
POINT = pa.list_(pa.field("element", pa.float64()))


@dataclass(frozen=True)
class Cells:
    """A binary tree of cuts: rows with ``feature <= cut`` go to the first child."""

    feature: np.ndarray
    cut: np.ndarray
    depth: int

    def place(self, points: np.ndarray) -> np.ndarray:
        """The cell of each row."""
        at = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (points[np.arange(len(points)), self.feature[at]] > self.cut[at])
        return at


def fit_cells(points: np.ndarray, depth: int) -> Cells:
    """Halve the rows ``depth`` times, each time along their widest feature."""
    feature, cut = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
    own = {0: points}
    for node in range(len(cut)):
        rows = own.pop(node)
        if len(rows) and (spread := np.ptp(rows, axis=0)).max() > 0:
            feature[node] = spread.argmax()
            values = rows[:, feature[node]]
            cut[node] = min(np.quantile(values, 0.5, method="lower"), values[values < values.max()].max())
        left = rows[:, feature[node]] <= cut[node]
        own[2 * node + 1], own[2 * node + 2] = rows[left], rows[~left]
    return Cells(feature, cut, depth)


def _matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _placed(rows: DataFrame, cells: Cells) -> DataFrame:
    """``rows`` with their ``cell``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(cells.place(_matrix(batch["point"]))))

    return rows.mapInArrow(run, rows.withColumn("cell", F.lit(0).cast("long")).schema)


def _nearest(reference: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``point, distance, id, vote``: for each ``point, cell`` asked for, the cell's k nearest rows."""
    deal = asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("shares"))
    asked = asked.join(deal, "cell").withColumn("share", F.pmod(F.xxhash64("point"), "shares").cast("int"))
    own = reference.join(deal, "cell").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    types = {name: reference.schema[name].dataType.simpleString() for name in ("id", "vote")}
    schema = f"point array<double>, distance double, id {types['id']}, vote {types['vote']}"
    asked, own = asked.select("cell", "share", "point"), own.select("cell", "share", "point", "id", "vote")
    return asked.groupBy("cell", "share").cogroup(own.groupBy("cell", "share")).applyInArrow(_search(k), schema)


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if asked.num_rows and rows.num_rows:
            wanted, known = _matrix(asked["point"]), _matrix(rows["point"])
            step = max(1, HELD // len(known))
            for first in range(0, len(wanted), step):
                squares = sum((q[:, None] - r) ** 2 for q, r in zip(wanted[first : first + step].T, known.T))
                last = np.partition(squares, min(k, len(known)) - 1, axis=1)[:, min(k, len(known)) - 1]
                query, row = np.nonzero(squares <= last[:, None])
                distance = squares[query, row]
                order = np.lexsort((row, distance, query))
                query, row, distance = query[order], row[order], distance[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append((first + query[best], row[best], distance[best]))
        query, row, distance = (np.concatenate(part) for part in zip(*found))
        near = rows.take(pa.array(row))
        return pa.table({"point": asked["point"].take(pa.array(query)).cast(POINT), "distance": distance, "id": near["id"], "vote": near["vote"]})

    return search


def _other_cells(found: DataFrame, reference: DataFrame, cells: Cells, k: int, width: int) -> DataFrame:
    """``point, cell``: the cells beside its own that may hold rows as near as the k-th one ``found``."""
    sides = [F.array(*[side(F.col("point")[i]) for i in range(width)]) for side in (F.min, F.max)]
    boxes = reference.groupBy("cell").agg(sides[0].alias("low"), sides[1].alias("high")).toPandas()
    names, low, high = boxes["cell"].to_numpy(), np.stack(boxes["low"]), np.stack(boxes["high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, HELD // len(names))
        for batch in batches:
            for part in (batch.slice(first, step) for first in range(0, batch.num_rows, step)):
                points = _matrix(part["point"])
                gaps = sum(np.maximum(np.maximum(lo - p[:, None], p[:, None] - hi), 0) ** 2 for p, lo, hi in zip(points.T, low.T, high.T))
                near = (gaps <= part["reach"].to_numpy()[:, None]) & (names != cells.place(points)[:, None])
                query, cell = np.nonzero(near)
                yield pa.RecordBatch.from_pydict({"point": part["point"].take(pa.array(query)), "cell": pa.array(names[cell])})

    reach = F.when(F.count("distance") >= k, F.max("distance")).otherwise(float("inf"))
    return found.groupBy("point").agg(reach.alias("reach")).mapInArrow(run, "point array<double>, cell long")


def knn_vote(
    reference: DataFrame,
    queries: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    k: int = 3,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """For each query row: its k nearest reference keys (nearest first, ties by
    smaller key) and the majority label (a tie gives 0). Missing features count as 0."""
    point = F.array(*[F.coalesce(col(f).cast("double"), F.lit(0.0)) for f in features]).alias("point")
    ref = reference.where(col(key).isNotNull()).select(col(key).alias("id"), col(label).alias("vote"), point)
    place = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    ref = materialize(ref.withColumn("place", place).where(F.col("place") <= k).drop("place"))
    own = materialize(queries.select(col(key), point))

    rows = max(ref.count(), 1)
    sampled = min(rows, SAMPLE_ROWS)
    depth = max(0, min(math.ceil(math.log2(rows / cell_rows)), int(math.log2(max(sampled / CELL_SAMPLE, 1)))))
    sample = ref.orderBy(F.xxhash64("id")).limit(sampled if depth else 0).select("point").toArrow()
    cells = fit_cells(_matrix(sample["point"]) if depth else np.empty((0, len(features))), depth)

    asked = _placed(own.select("point").distinct(), cells)
    if depth:
        ref = materialize(_placed(ref, cells))
        # A query whose own cell is empty is still looked for in all others.
        asked = materialize(asked)
        found = materialize(_nearest(ref, asked, k))
        start = asked.select("point").join(found.select("point", "distance"), "point", "left")
        others = materialize(_other_cells(start, ref, cells, k, len(features)))
        found = found.unionByName(_nearest(ref, others, k))
    else:
        found = _nearest(_placed(ref, cells), asked, k)
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("distance", "id", "vote"))), 1, k)
    out = own.join(found.groupBy("point").agg(nearest.alias("near")), "point")
    votes = F.aggregate(F.col("near.vote"), F.lit(0), lambda total, vote: total + vote)
    return out.select(
        col(key),
        F.when(votes * 2 > F.size("near"), 1).otherwise(0).alias(label),
        F.col("near.id").alias("neighbours"),
    )
