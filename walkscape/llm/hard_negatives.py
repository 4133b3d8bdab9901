"""Hard negatives for contrastive training, found with one-bit vector codes.

A hard negative of an anchor is a row of another label that scores nearly as
high as one of the anchor's positives.  Two searches find them, each of all
anchors against all rows, block by block:

1. the best rows of the anchor's own label, its positives;
2. for each positive, the best rows of other labels whose score lies within a
   given share of the positive's score.

Scores are integer inner products.  Few of them are worked out.  Every row
stores the signs of its rotated vector (one bit a component), its length, and
the cosine ``c`` between the vector and that sign code.  Bit counts give the
code's product with the anchor.  What the code leaves out is orthogonal to it
and ``sqrt(1 - c**2)`` long, so the Cauchy-Schwarz inequality bounds its share.
The true score lies within this interval for certain: rows whose interval can't
reach the result are left out, and all others are scored in full.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkscape.llm.common import file_system, settle
from walkscape.session import balance, checkpoint_root

#: Components in a block of rows, which bounds what a task holds at a time.
BLOCK_VALUES = 1 << 16
#: Anchors compared at a time, so that what is worked out for a block of rows stays in a core's cache.
ANCHORS_AT_ONCE = 64
#: Bits that each component of an anchor is rounded to before bits are counted.
PLANES = 6
_BLOCK = "ids binary, labels binary, vectors binary, codes binary, norms binary, aligned binary, low binary, high binary"
_FOUND = "anchor_id long, slot int, row_id long, score long"


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
         floor_percent: int = 50, ceiling_percent: int = 95, scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``rows`` has ``vec_id``, ``embedding`` (an array of numbers) and an integer
    ``label``; ``anchors`` is a condition on ``vec_id``.  A component ``x``
    counts as ``floor(scale * x)``; a score is the inner product of these
    integers and must fit into 64 bits.  An anchor's positives are its first
    ``positives`` other rows of the same label.  Per positive, the first
    ``negatives`` rows of other labels are returned that score between
    ``floor_percent`` and ``ceiling_percent`` of the positive's score.  Higher
    scores come first, and smaller ids on ties.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id or label, a
    null vector, or a null or non-finite component take no part.  Of rows with
    the same id, the one with the least label, then the least vector, counts.
    Components that shorter vectors lack are zero.  An anchor without positives,
    or a positive without negatives in range, gives no row; an empty table gives
    an empty result.
    """
    table = settle(_usable(rows, scale))
    width = table.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = settle(balance(table))
    asked = table.where(anchors)
    wanted = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))
    near = _search(blocks, _packed(_dealt(asked.withColumn("ranges", wanted), width), width), width, positives, True)
    near = settle(near.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"),
                              F.col("rank").alias("slot")))
    # Exact bounds in integers: 100 * negative lies between these multiples of the positive's score.
    reach = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("slot", "positive_score"))),
        lambda p: F.struct((p["positive_score"] * floor_percent).alias("low"),
                           (p["positive_score"] * ceiling_percent).alias("high"))).alias("ranges"))
    ranged = asked.join(reach, "vec_id")
    far = _search(blocks, _packed(_dealt(ranged, width), width), width, negatives, False)
    return far.withColumn("slot", F.col("slot") + 1).join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    """One row of scaled integers for each id that can take part."""
    values = F.col("embedding").cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * scale))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & values.isNotNull() & ~odd)
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row")
    return kept.groupBy("vec_id").agg(first).select("vec_id", "row.label", "row.vector")


def _dealt(anchors: DataFrame, width: int) -> DataFrame:
    """Spread anchors over as many tasks as they fill blocks."""
    return anchors.repartition(max(1, -(-anchors.count() * width // BLOCK_VALUES)))


@lru_cache(maxsize=4)
def _rotation(width: int) -> np.ndarray:
    """An orthogonal matrix with as many columns as ``width`` rounded up to a power of two.

    It is a Hadamard matrix with random signs, so every worker makes the same one to the last bit.
    At least 64 columns fill whole machine words with signs.
    """
    full = np.ones((1, 1))
    while len(full) < max(width, 64):
        full = np.block([[full, full], [full, -full]])
    signs = np.random.default_rng(7).choice([-1.0, 1.0], len(full))
    return (full * signs[:, None])[:width] / np.sqrt(len(full))


def _packed(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of rows: ids, labels, vectors and one-bit codes as binary arrays."""
    size = max(1, BLOCK_VALUES // width)
    rows = rows.select("vec_id", "label", "vector", F.col("ranges.low").alias("low"), F.col("ranges.high").alias("high"))

    def pack(batches):
        for batch in batches:
            for start in range(0, len(batch), size):
                yield pd.DataFrame([_block(batch.iloc[start : start + size], width)])

    return rows.mapInPandas(pack, _BLOCK)


def _block(part: pd.DataFrame, width: int) -> dict[str, bytes]:
    """A block of rows as binary arrays; rows that aren't anchors have no ranges."""
    vectors = np.zeros((len(part), width), np.int64)
    for row, vector in zip(vectors, part["vector"], strict=True):
        row[: len(vector)] = vector
    turned = vectors @ _rotation(width)
    norms = np.sqrt((turned**2).sum(axis=1))
    aligned = np.abs(turned).sum(axis=1) / np.maximum(norms, 1e-300) / np.sqrt(turned.shape[1])
    arrays = {"ids": part["vec_id"].to_numpy(np.int64), "labels": part["label"].to_numpy(np.int64), "vectors": vectors,
              "codes": np.packbits(turned > 0, axis=1), "norms": norms, "aligned": np.minimum(aligned, 1.0)}
    if "low" in part:
        # Each row has as many ranges as the longest list; the others hold nothing (low > high).
        slots = max(map(len, part["low"]))
        low, high = np.ones((len(part), slots), np.int64), np.zeros((len(part), slots), np.int64)
        for i, (a, b) in enumerate(zip(part["low"], part["high"], strict=True)):
            low[i, : len(a)], high[i, : len(b)] = a, b
        arrays |= {"low": low, "high": high}
    return {name: array.tobytes() for name, array in arrays.items()}


def score_bounds(vectors: np.ndarray, codes: np.ndarray, norms: np.ndarray, aligned: np.ndarray) -> tuple:
    """Least and greatest possible score of every anchor (rows) with every coded row (columns)."""
    turned = vectors @ _rotation(vectors.shape[1])
    bits = turned.shape[1]
    least = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - least, 1e-300) / ((1 << PLANES) - 1)
    levels = np.rint((turned - least) / step).astype(np.uint8)
    rounded = least + step * levels
    lost = np.sqrt(((turned - rounded) ** 2).sum(axis=1, keepdims=True))
    words = np.ascontiguousarray(codes).view(np.uint64)
    ones = np.bitwise_count(words).sum(axis=1, dtype=np.int64)
    counts = np.zeros((len(vectors), len(codes)), np.int32)
    for plane in range(PLANES):
        masks = np.packbits(levels >> plane & 1, axis=1).view(np.uint64)
        for mask, word in zip(masks.T, words.T, strict=True):
            counts += np.bitwise_count(mask[:, None] & word).astype(np.int32) << plane
    along = (2 * (least * ones + step * counts) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(bits)
    length = np.sqrt((turned**2).sum(axis=1, keepdims=True))
    across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - lost, 0) ** 2, 0))
    slack = aligned * lost + np.sqrt(1 - aligned**2) * across + 1e-9 * length
    return norms * (aligned * along - slack), norms * (aligned * along + slack)


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Per line the k-th largest value, or the least if there are fewer."""
    place = max(values.shape[1] - k, 0)
    return np.partition(values, place, axis=1)[:, place : place + 1]


def _exact_scores(anchors: np.ndarray, vectors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Integer inner products of the ``wanted`` pairs of anchors (rows) and vectors (columns); zero elsewhere."""
    greatest = int(np.abs(anchors).max()) * int(np.abs(vectors).max()) * vectors.shape[1]
    kind = np.float64 if greatest < 1 << 53 else np.int64  # floats hold such whole numbers exactly, and multiply faster
    vectors = vectors.astype(kind)
    scores = np.zeros(wanted.shape, np.int64)
    for line, anchor, chosen in zip(scores, anchors.astype(kind), wanted, strict=True):
        line[chosen] = vectors[chosen] @ anchor
    return scores


def _search(rows: DataFrame, asked: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each range of each anchor: ``anchor_id``, ``slot``, ``row_id``, ``score``, ``rank``.

    Blocks of anchors lie in the shared checkpoint folder.  Each task takes them one
    after another for its rows, so what it holds doesn't depend on their number.
    """
    folder = f"{checkpoint_root(rows.sparkSession).rstrip('/')}/anchors-{uuid.uuid4().hex}"
    asked.select("ids", "labels", "vectors", "low", "high").write.parquet(folder)
    size = max(1, BLOCK_VALUES // width)

    def best(ids, labels, vectors, codes, norms, aligned, asked_ids, asked_labels, asked_vectors, low, high):
        ids, labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        vectors = np.frombuffer(vectors, np.int64).reshape(-1, width)
        codes = np.frombuffer(codes, np.uint8).reshape(len(ids), -1)
        anchor_ids, anchor_labels = np.frombuffer(asked_ids, np.int64), np.frombuffer(asked_labels, np.int64)
        anchors = np.frombuffer(asked_vectors, np.int64).reshape(-1, width)
        low = np.frombuffer(low, np.int64).reshape(len(anchors), -1)
        high = np.frombuffer(high, np.int64).reshape(len(anchors), -1)
        norms, aligned = np.frombuffer(norms), np.frombuffer(aligned)
        found = []
        for start in range(0, len(anchors), ANCHORS_AT_ONCE):
            part = slice(start, start + ANCHORS_AT_ONCE)
            floor, ceiling = score_bounds(anchors[part], codes, norms, aligned)
            may = ((anchor_labels[part, None] == labels) == same_label) & (anchor_ids[part, None] != ids)
            if same_label:
                may &= ceiling >= _kth_largest(np.where(may, floor, -np.inf), k)
            else:
                reached = np.zeros_like(may)
                for a, b in zip(low[part].T[:, :, None], high[part].T[:, :, None], strict=True):
                    reached |= (100 * ceiling >= a) & (100 * floor <= b) & (a <= b)
                may &= reached
            scores = _exact_scores(anchors[part], vectors, may)
            for slot in range(low.shape[1]):
                fits = may
                if not same_label:
                    fits = may & (100 * scores >= low[part, slot, None]) & (100 * scores <= high[part, slot, None])
                fits = fits & (scores >= _kth_largest(np.where(fits, scores, np.iinfo(np.int64).min), k))
                anchor, row = np.nonzero(fits)
                score = scores[anchor, row]
                order = np.lexsort((ids[row], -score, anchor))
                anchor, row, score = anchor[order], row[order], score[order]
                top = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < k
                found += zip(anchor_ids[part][anchor[top]].tolist(), [slot] * int(top.sum()), ids[row[top]].tolist(),
                             score[top].tolist())
        return found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        names = [f.path for f in system.get_file_info(FileSelector(root)) if f.path.endswith(".parquet")]
        for batch in batches:
            blocks = [_block(batch.iloc[start : start + size], width) for start in range(0, len(batch), size)]
            for name in names:
                for part in pq.ParquetFile(system.open_input_file(name)).iter_batches(1):
                    for anchors in part.to_pylist():
                        for block in blocks:
                            found = best(**block, asked_ids=anchors["ids"], asked_labels=anchors["labels"],
                                         asked_vectors=anchors["vectors"], low=anchors["low"], high=anchors["high"])
                            yield pd.DataFrame(found, columns=["anchor_id", "slot", "row_id", "score"])

    found = rows.select("vec_id", "label", "vector").mapInPandas(run, _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
