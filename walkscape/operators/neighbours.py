"""The exact k-nearest-neighbour graph of points in the plane, found tile by tile.

Points are ranked along a curve that keeps neighbours together, and equal runs of
ranks form tiles.  So a dense city has many small tiles and open country few wide
ones, but each holds the same number of points.

1. Each tile is outlined by a few tight boxes, as a run of the curve may jump.
2. Each tile finds the ``k`` nearest of its own points for every point.  The
   last of them bounds how far away a nearer one can be.
3. A point asks those other tiles that have a box within this distance; for most
   points there are none.
4. The answers are merged where the asking point lies.

A neighbour is kept as the difference of its rank from the point's own: a small
number that needs little room.

Ties go to the smaller id.  Where more than ``k + 1`` points share one place,
only those with the smallest ids can be anyone's neighbours; the others take no
part in the search, and get the first ``k`` as their neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkscape.functions.ranks import with_ranks
from walkscape.session import settle

#: Points in a tile, unless that would make more than ``MOST_TILES`` of them.
TILE_POINTS = 8192
#: Bounds the list of boxes that every task gets (``BOXES`` of 48 bytes for each tile).
MOST_TILES = 4096
BOXES = 16
#: Points whose distances are worked out together.
BLOCK = 64
#: Points that ask one tile in one task; where more do, several tasks get the tile.
MOST_ASKING = 50_000
#: Comparisons of points and boxes that are made at once.
AT_ONCE = 1_000_000


class TooFewPointsError(ValueError):
    pass


def _curve(x: F.Column, y: F.Column) -> F.Column:
    """Interleaved bits of two whole numbers below 2**30 (Morton order)."""

    def spread(value):
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
        return value

    return spread(x).bitwiseOR(F.shiftleft(spread(y), 1))


def tiled(points: DataFrame, k: int) -> tuple[DataFrame, DataFrame, int, int]:
    """Points with their ``rank`` along the curve and their ``tile``; crowded places; numbers of points in a tile and in all.

    ``spare`` marks points that can't be anyone's neighbour.  They lie in crowded places.
    """
    points = settle(points.select("id", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")))
    s = points.agg(F.count("*").alias("n"), F.min("x").alias("x"), F.min("y").alias("y"), F.max("x").alias("x1"), F.max("y").alias("y1")).first()
    if s["n"] <= k:
        raise TooFewPointsError(f"the neighbour graph needs more than {k} points, got {s['n']}")
    scale = ((1 << 30) - 1) / max(s["x1"] - s["x"], s["y1"] - s["y"], 1e-9)
    place = _curve(*[F.floor((F.col(c) - F.lit(s[c])) * F.lit(scale)) for c in ("x", "y")])
    full = settle(points.groupBy("x", "y").count().where(F.col("count") > k + 1).select("x", "y"))
    by_id = Window.partitionBy("x", "y").orderBy("id")
    last = points.join(full, ["x", "y"]).withColumn("r", F.row_number().over(by_id)).where(F.col("r") <= k + 1).where(F.col("r") == k + 1)
    crowded = settle(last.select("x", "y", F.col("id").alias("last")))
    marked = points.join(crowded, ["x", "y"], "left")
    marked = marked.select("id", "x", "y", F.coalesce(F.col("id") > F.col("last"), F.lit(False)).alias("spare"))
    size = max(TILE_POINTS, -(-s["n"] // MOST_TILES))
    ranked = with_ranks(marked, place, F.col("id"), rows=s["n"])
    return ranked.withColumn("tile", F.expr(f"cast(rank div {size} as int)")), crowded, size, s["n"]


def outline(x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """Up to ``BOXES`` boxes (x from, x to, y from, y to, points) that together hold all points and little else.

    The widest box is halved again and again, and each half is drawn close around its points.
    """
    def box(x, y):
        return x.min(), x.max(), y.min(), y.max(), len(x)

    parts = [(box(x, y), x, y)]
    while len(parts) < BOXES:
        widest = max(range(len(parts)), key=lambda i: max(parts[i][0][1] - parts[i][0][0], parts[i][0][3] - parts[i][0][2]))
        (x0, x1, y0, y1, _), x, y = parts[widest]
        first = x <= (x0 + x1) / 2 if x1 - x0 >= y1 - y0 else y <= (y0 + y1) / 2
        if first.all():
            break
        parts[widest : widest + 1] = [(box(x[h], y[h]), x[h], y[h]) for h in (first, ~first)]
    return [p[0] for p in parts]


def blocks(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Positions of the points, parted into blocks of neighbours by halving the wider side."""
    ready, parts = [], [np.arange(len(x))] if len(x) else []
    while parts:
        part = parts.pop()
        if len(part) <= BLOCK:
            ready.append(part)
            continue
        side = x[part] if np.ptp(x[part]) >= np.ptp(y[part]) else y[part]
        order = np.argpartition(side, len(part) // 2)
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return ready


def nearest(points: pd.DataFrame, asked: pd.DataFrame, k: int, limit: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """For each row of ``asked`` its ``k`` nearest other points, within ``limit`` (squared distances) if given.

    Returns positions in ``asked`` and in ``points`` and their squared distances, by asked row, nearest first.
    """
    own = blocks(*(points[c].to_numpy() for c in ("x", "y")))
    place = np.concatenate(own) if own else np.zeros(0, int)
    x, y, ids = (points[c].to_numpy()[place] for c in ("x", "y", "id"))
    sizes = np.array([len(b) for b in own], int)
    firsts = np.cumsum(sizes) - sizes
    boxes = np.array([f.reduceat(v, firsts) for v in (x, y) for f in (np.minimum, np.maximum)]) if own else np.zeros((4, 0))
    ax, ay, a_ids = (asked[c].to_numpy() for c in ("x", "y", "id"))
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for part in blocks(ax, ay):
        qx, qy = ax[part, None], ay[part, None]
        reach = np.full(len(part), np.inf) if limit is None else limit[part]
        least, most = box_distances((qx.min(), qx.max(), qy.min(), qy.max()), boxes)
        # The nearest few blocks bound how far the k-th neighbour can be away.
        order = np.argsort(most)
        some = np.zeros(len(own), bool)
        some[order[: np.searchsorted(np.cumsum(sizes[order]), 4 * k + 1) + 1]] = True
        at = np.flatnonzero(np.repeat(some, sizes))
        if len(at) > k:
            reach = np.minimum(reach, np.partition((qx - x[at]) ** 2 + (qy - y[at]) ** 2, k, axis=1)[:, k])
        at = np.flatnonzero(np.repeat(least <= reach.max(), sizes))
        squared = (qx - x[at]) ** 2 + (qy - y[at]) ** 2
        row, column = np.nonzero(squared <= reach[:, None])
        others = a_ids[part[row]] != ids[at[column]]
        row, column = row[others], column[others]
        squared, column = squared[row, column], at[column]
        order = np.lexsort((ids[column], squared, row))
        row = row[order]
        top = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((part[row[top]], place[column[order[top]]], squared[order[top]]))
    row, column, squared = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(row, kind="stable")
    return row[order], column[order], squared[order]


def lists(rows: np.ndarray, count: int, values: np.ndarray) -> list[np.ndarray]:
    """The values of each of ``count`` rows; ``rows`` rises and tells whose each value is."""
    return np.split(values, np.searchsorted(rows, np.arange(1, count))) if count else []


def box_distances(box: tuple, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between places in ``box`` and in each of ``boxes`` (x from, x to, y from, y to).

    Both are a little wide, to be safe from rounding.
    """
    x0, x1, y0, y1 = box
    least = np.maximum(0, np.maximum(boxes[0] - x1, x0 - boxes[1])) ** 2 + np.maximum(0, np.maximum(boxes[2] - y1, y0 - boxes[3])) ** 2
    most = np.maximum(x1 - boxes[0], boxes[1] - x0) ** 2 + np.maximum(y1 - boxes[2], boxes[3] - y0) ** 2
    return least * (1 - 1e-9), most * (1 + 1e-9)


def neighbour_offsets(points: DataFrame, k: int) -> tuple[DataFrame, DataFrame, int]:
    """Each point's ``k`` nearest others, the points with their ranks, and the number of points in a tile.

    The first has ``tile``, ``id``, ``rank`` and ``dst_rank_offsets``: the neighbours' ranks less the point's, nearest first.
    """
    ranked, crowded, size, n = tiled(points, k)
    able, count = ranked.where("not spare").drop("spare"), n // size + 1
    # A tile is little data but much work, so the number of tasks is given, not left to data size.
    by_tile = able.repartition(count, "tile").groupBy("tile")
    rows = by_tile.applyInPandas(
        lambda own: pd.DataFrame(outline(own["x"].to_numpy(), own["y"].to_numpy()), columns=["x0", "x1", "y0", "y1", "n"]).assign(
            tile=own["tile"].iloc[0]), "tile int, x0 double, x1 double, y0 double, y1 double, n long").toPandas().sort_values("tile")
    tiles, boxes = rows["tile"].to_numpy(), rows[["x0", "x1", "y0", "y1"]].to_numpy().T
    whole = rows.groupby("tile").agg({"x0": "min", "x1": "max", "y0": "min", "y1": "max", "n": "sum"})
    full = whole[whole["n"] > k][["x0", "x1", "y0", "y1"]].to_numpy().T

    def search(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("rank", ignore_index=True)
        x, y, rank = (own[c].to_numpy() for c in ("x", "y", "rank"))
        row, column, squared = nearest(own, own, k)
        ends = np.searchsorted(row, np.arange(len(own)), "right")
        complete = np.bincount(row, minlength=len(own)) == k
        last = np.full(len(own), np.inf)
        last[complete] = squared[ends[complete] - 1]
        asks = [()] * len(own)
        for part in blocks(x, y):
            box = x[part].min(), x[part].max(), y[part].min(), y[part].max()
            if full.size:
                last[part] = np.minimum(last[part], box_distances(box, full)[1].min())
            near = np.flatnonzero((box_distances(box, boxes)[0] <= last[part].max()) & (tiles != own["tile"].iloc[0]))
            step = max(1, AT_ONCE // max(1, len(near)))
            for some in (part[i : i + step] for i in range(0, len(part) if len(near) else 0, step)):
                least = box_distances((x[some, None], x[some, None], y[some, None], y[some, None]), boxes[:, None, near])[0]
                for i, reached in zip(some, least <= last[some, None], strict=True):
                    if reached.any():
                        asks[i] = np.unique(tiles[near[reached]])
        return own[["tile", "id", "rank", "x", "y"]].assign(limit=last, asks=asks, offsets=lists(row, len(own), rank[column] - rank[row]))

    local = settle(by_tile.applyInPandas(
        search, "tile int, id long, rank long, x double, y double, limit double, asks array<int>, offsets array<long>"))
    asked = local.select("id", "rank", "x", "y", "limit", F.col("tile").alias("home"), F.explode("asks").alias("tile"))
    crowds = settle(asked.groupBy("tile").agg(F.ceil(F.count("*") / MOST_ASKING).cast("int").alias("parts")))
    # Points that lie close together ask in the same task.
    asked = asked.join(F.broadcast(crowds), "tile").withColumn("part", F.expr("cast(pmod(xxhash64(rank div 1024), parts) as int)"))
    answering = able.join(F.broadcast(crowds), "tile").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))

    def answer(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        row, column, squared = nearest(own, asked, k, asked["limit"].to_numpy())
        rank = asked["rank"].to_numpy()[row]
        return pd.DataFrame({"home": asked["home"].to_numpy()[row], "rank": rank, "squared": squared,
                             "dst": own["id"].to_numpy()[column], "dst_rank": own["rank"].to_numpy()[column]})

    answers = asked.drop("parts").repartition(count, "tile", "part").groupBy("tile", "part").cogroup(
        answering.drop("parts").repartition(count, "tile", "part").groupBy("tile", "part")).applyInPandas(
        answer, "home int, rank long, squared double, dst long, dst_rank long")

    def merge(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("rank", ignore_index=True)
        ids, rank, x, y = (own[c].to_numpy() for c in ("id", "rank", "x", "y"))
        offsets = own["offsets"].to_numpy(copy=True)
        asking = np.unique(np.searchsorted(rank, answers["rank"].to_numpy()))
        if len(asking):
            row = np.repeat(asking, [len(o) for o in offsets[asking]])
            column = np.searchsorted(rank, rank[row] + np.concatenate(offsets[asking]).astype(np.int64))
            row, squared, dst, dst_rank = map(np.concatenate, zip(
                (row, (x[row] - x[column]) ** 2 + (y[row] - y[column]) ** 2, ids[column], rank[column]),
                (np.searchsorted(rank, answers["rank"].to_numpy()), *(answers[c].to_numpy() for c in ("squared", "dst", "dst_rank"))), strict=True))
            order = np.lexsort((dst, squared, row))
            row, dst_rank = row[order], dst_rank[order]
            top = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, dst_rank = row[top], dst_rank[top]
            merged = np.split(dst_rank - rank[row], np.searchsorted(row, asking[1:]))
            for i, o in zip(asking, merged, strict=True):
                offsets[i] = o
        return own[["tile", "id", "rank"]].assign(dst_rank_offsets=offsets)

    found = local.select("tile", "id", "rank", "x", "y", "offsets").groupBy("tile").cogroup(answers.groupBy("home")).applyInPandas(
        merge, "tile int, id long, rank long, dst_rank_offsets array<long>")
    if not crowded.isEmpty():
        # Points beyond the first k + 1 at one place have the first k as neighbours.
        place = able.join(crowded, ["x", "y"]).groupBy("x", "y").agg(
            F.slice(F.sort_array(F.collect_list(F.struct("id", "rank"))), 1, k)["rank"].alias("near"))
        spare = ranked.where("spare").join(place, ["x", "y"]).select(
            "tile", "id", "rank", F.expr("transform(near, r -> r - rank)").alias("dst_rank_offsets"))
        found = found.unionByName(spare.repartition("tile"))
    return found, ranked.select("id", "rank", "x", "y"), size
