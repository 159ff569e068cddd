"""Distances between the edges of geometries, for whole batches of pairs at once.

A geometry's edges are one array of doubles, four for each edge: x and y of
its start, then of its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pairs of edges compared at once; a pair of geometries is not divided.
EDGE_PAIRS = 1 << 18


def edge_numbers(edges: Column) -> Column:
    """Edges, as structs of two points, in one array of doubles."""
    return F.flatten(F.transform(edges, lambda e: F.array(e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"])))


def _to_segment(px, py, ax, ay, bx, by):
    """Squared distance of points to segments."""
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / np.where(len2 == 0, 1.0, len2), 0.0, 1.0)
    ex, ey = px - (ax + t * dx), py - (ay + t * dy)
    return ex * ex + ey * ey


def _side(px, py, ax, ay, bx, by):
    """(side of the line through a segment, whether on the segment itself) of points."""
    side = np.sign((bx - ax) * (py - ay) - (by - ay) * (px - ax))
    boxed = ((px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx))
             & (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by)))
    return side, (side == 0) & boxed


def _distances(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Squared distances of segments, given as rows of four numbers; 0 where they touch or cross."""
    s, t = (s[:, :2].T, s[:, 2:].T), (t[:, :2].T, t[:, 2:].T)
    ends = [(*s[0], *t[0], *t[1]), (*s[1], *t[0], *t[1]), (*t[0], *s[0], *s[1]), (*t[1], *s[0], *s[1])]
    least = np.fmin.reduce([_to_segment(*e) for e in ends])
    (a, on_a), (b, on_b), (c, on_c), (d, on_d) = (_side(*e) for e in ends)
    meet = ((a * b < 0) & (c * d < 0)) | on_a | on_b | on_c | on_d
    return np.where(meet, 0.0, np.where(np.isnan(least), np.inf, least))


def least_distances(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Least distance of any two edges for each pair; (edges, starts) on both sides, infinite without edges."""
    (a, a_at), (b, b_at) = left, right
    n_b = np.diff(b_at)
    sizes = np.diff(a_at) * n_b
    out = np.full(len(sizes), np.inf)
    held = np.flatnonzero(sizes)
    for part in np.split(held, np.flatnonzero(np.diff(np.cumsum(sizes[held]) // EDGE_PAIRS)) + 1):
        if len(part):
            starts = np.cumsum(sizes[part]) - sizes[part]
            pair = np.repeat(part, sizes[part])
            i, j = np.divmod(np.arange(len(pair)) - np.repeat(starts, sizes[part]), n_b[pair])
            out[part] = np.minimum.reduceat(_distances(a[a_at[pair] + i], b[b_at[pair] + j]), starts)
    return np.sqrt(out)


def _rows(numbers: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Edges as rows of four numbers, and where each geometry's edges start."""
    starts = np.concatenate([[0], np.cumsum(numbers.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    return numbers.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4), starts.astype(np.int64) // 4


def _edge_distances(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for left, right in pairs:
        yield pa.array(least_distances(_rows(left), _rows(right)))


def edge_distance(left: Column, right: Column) -> Column:
    """Least distance between the edges of two geometries, 0 where they touch or cross."""
    return F.arrow_udf(_edge_distances, "double")(left, right)
