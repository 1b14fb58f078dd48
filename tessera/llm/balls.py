"""Ball trees over the parts of a block of vectors, for exact assignment to codebook entries.

A tree is built middle-out (Moore, "The anchors hierarchy", UAI 2000): anchors split the
points into about half the square root of their number, groups with many points are split the
same way, and near groups are joined upwards.  Each ball keeps its points' sum and number.
From the root down, a ball hands its children only those entries that can still be nearest
to one of its points; once one entry is left, it owns the ball whole, without a look at its points.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np

LEAF_POINTS = 256


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _anchor_groups(points: np.ndarray) -> np.ndarray:
    """Each point's anchor.  The point farthest from its own becomes the next anchor and takes all points nearer to it."""
    anchors, owner, apart = points[:1], np.zeros(len(points), np.int64), _lengths(points - points[0])
    while len(anchors) < len(points) ** 0.5 / 2:
        new = points[apart.argmax()]
        if not apart.max():
            break
        # A point less than half as far from its anchor as the new one is can't be nearer to the new one.
        check = np.flatnonzero(2 * apart > _lengths(anchors - new)[owner])
        distance = _lengths(points[check] - new)
        nearer = distance < apart[check]
        owner[check[nearer]], apart[check[nearer]] = len(anchors), distance[nearer]
        anchors = np.vstack([anchors, new])
    return owner


def _join_upwards(groups: list, points: np.ndarray):
    """Join the two groups with the smallest common ball until one pair (left, right) holds all."""
    rows = [_rows(g) for g in groups]
    centre = np.array([points[r].mean(axis=0) for r in rows])
    radius = np.array([_lengths(points[r] - c).max() for r, c in zip(rows, centre)])
    gaps = _lengths(centre[:, None] - centre)
    common = np.maximum(np.maximum(radius[:, None], radius), (gaps + radius[:, None] + radius) / 2)
    np.fill_diagonal(common, np.inf)
    for _ in range(len(groups) - 1):
        i, j = divmod(int(common.argmin()), len(groups))
        gap, size = _lengths(centre[j] - centre[i]), common[i, j]
        if size > max(radius[i], radius[j]):
            centre[i] += (centre[j] - centre[i]) * ((size - radius[i]) / gap)
        elif radius[j] > radius[i]:
            centre[i] = centre[j]
        groups[i], radius[i] = (groups[i], groups[j]), size
        common[j], common[:, j] = np.inf, np.inf
        row = np.maximum(np.maximum(radius, size), (_lengths(centre - centre[i]) + radius + size) / 2)
        row[np.isinf(common[i])] = np.inf
        common[i], common[:, i] = row, row
    return groups[i] if len(groups) > 1 else groups[0]


def _rows(tree) -> np.ndarray:
    """The rows of all leaves, in order."""
    parts, open_nodes = [], [tree]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node, tuple):
            open_nodes += [node[1], node[0]]
        else:
            parts.append(node)
    return np.concatenate(parts)


def _grow(points: np.ndarray, rows: np.ndarray):
    """A tree over some rows: an array of them, or a pair of trees."""
    if len(rows) <= LEAF_POINTS:
        return rows
    owner = _anchor_groups(points[rows])
    if not owner.any():  # all are equal
        return rows
    order = np.argsort(owner, kind="stable")
    groups = np.split(rows[order], np.flatnonzero(np.diff(owner[order])) + 1)
    return _join_upwards([_grow(points, g) for g in groups], points)


@dataclass
class Balls:
    """One tree for each part.  Balls are numbered over all parts; a leaf has no children (-1)."""

    points: np.ndarray  # (part, place, position): each part's points in the order of its tree
    order: np.ndarray  # (part, place): the row that stands there
    roots: np.ndarray
    part: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    radius: np.ndarray
    total: np.ndarray

    @classmethod
    def build(cls, parts: np.ndarray) -> Balls:
        """Trees over ``parts``, an array (part, row, position) of whole numbers."""
        order, roots, balls = [], [], []
        for number, points in enumerate(parts):
            tree = _grow(points, np.arange(len(points)))
            order.append(_rows(tree))
            placed, roots_at = points[order[-1]], len(balls)
            roots.append(roots_at)
            balls.append([number, 0, len(points), -1, -1])
            open_nodes = [(tree, roots_at)]
            while open_nodes:
                node, at = open_nodes.pop()
                start, end = balls[at][1:3]
                if isinstance(node, tuple):
                    middle = start + len(_rows(node[0]))
                    balls[at][3:5] = len(balls), len(balls) + 1
                    open_nodes += [(node[0], len(balls)), (node[1], len(balls) + 1)]
                    balls += [[number, start, middle, -1, -1], [number, middle, end, -1, -1]]
                own = placed[start:end]
                total = own.sum(axis=0)
                balls[at] += [_lengths(own - total / len(own)).max(), total]
        part, start, end, left, right, radius, total = (np.array(c) for c in zip(*balls))
        order = np.array(order)
        return cls(np.take_along_axis(parts, order[:, :, None], axis=1), order, np.array(roots), part, start, end, left, right, radius, total)

    def to_bytes(self) -> bytes:
        """All arrays, whole numbers in the smallest type that holds them."""
        def small(values: np.ndarray) -> np.ndarray:
            if values is self.radius:
                return values
            most = int(np.abs(values).max(initial=0))
            return values.astype(np.min_scalar_type(-most - 1))

        out = io.BytesIO()
        np.savez(out, **{f.name: small(getattr(self, f.name)) for f in fields(self)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Balls:
        stored = np.load(io.BytesIO(data))
        return cls(**{f.name: stored[f.name].astype(float if f.name in ("points", "radius", "total") else np.int64) for f in fields(cls)})

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest of ``entries``, an array (part, entry, position), to every point; ties go to the first.

        Returns (entry by part and place, sum of each entry's points, their number).
        """
        chosen = np.zeros(self.order.shape, np.int64)
        sums, counts = np.zeros(entries.shape), np.zeros(entries.shape[:2])
        nodes, candidates = self.roots, np.ones(entries.shape[:2], bool)
        while len(nodes):
            own, each = entries[self.part[nodes]], np.arange(len(nodes))
            centre = self.total[nodes] / (self.end - self.start)[nodes][:, None]
            apart = ((own - centre[:, None]) ** 2).sum(axis=2)
            best = np.where(candidates, apart, np.inf).argmin(axis=1)
            # By this much at least, every point of the ball is farther from an entry than from the best one.
            margin = apart - apart[each, best][:, None] - 2 * self.radius[nodes][:, None] * _lengths(own - own[each, best][:, None])
            candidates = candidates & (margin <= 1e-9 * (1 + apart))
            whole = candidates.sum(axis=1) == 1
            np.add.at(sums, (self.part[nodes[whole]], best[whole]), self.total[nodes[whole]])
            np.add.at(counts, (self.part[nodes[whole]], best[whole]), (self.end - self.start)[nodes[whole]])
            for node, entry in zip(nodes[whole], best[whole]):
                chosen[self.part[node], self.start[node]:self.end[node]] = entry
            inner = ~whole & (self.left[nodes] >= 0)
            self._assign_points(nodes[~whole & ~inner], candidates[~whole & ~inner], entries, chosen, sums, counts)
            nodes = np.concatenate([self.left[nodes[inner]], self.right[nodes[inner]]])
            candidates = np.concatenate([candidates[inner]] * 2)
        return chosen, sums, counts

    def _assign_points(self, leaves, candidates, entries, chosen, sums, counts) -> None:
        """Compare the points of some leaves with the entries left to each leaf."""
        for part in np.unique(self.part[leaves]):
            here = self.part[leaves] == part
            start, size = self.start[leaves[here]], (self.end - self.start)[leaves[here]]
            places = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            points, book = self.points[part][places], entries[part]
            scores = (book * book).sum(axis=1) - 2 * points @ book.T  # the squared distance, less the point's own square
            scores[~np.repeat(candidates[here], size, axis=0)] = np.inf
            nearest = scores.argmin(axis=1)
            chosen[part, places] = nearest
            counts[part] += np.bincount(nearest, minlength=len(book))
            for position in range(points.shape[1]):
                sums[part, :, position] += np.bincount(nearest, points[:, position], len(book))
