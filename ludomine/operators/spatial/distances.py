"""Distances between two blocks of points inside a task.

The fast matrix forms lose a few digits, so they come with a bound on their error, the slack. Callers
use them to shortlist pairs and recompute exactly whatever lies within the slack of a decision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ludomine.operators.distributed.batches import chunk_slices

MANHATTAN, EUCLIDEAN = 1, 2
STRIP_CELLS = 2**16
BLOCK_SIDE = 256
DISTANCE_DECIMALS = 11


def norms(differences: np.ndarray, p: int = EUCLIDEAN) -> np.ndarray:
    """The length of each row."""
    if p == MANHATTAN:
        return np.abs(differences).sum(axis=1)
    return np.sqrt((differences * differences).sum(axis=1))


def exact_distances(a: np.ndarray, b: np.ndarray, p: int = EUCLIDEAN) -> np.ndarray:
    """The distances between matching rows, less the last digits, so that ties are ties in floating point too."""
    return norms(a - b, p).round(DISTANCE_DECIMALS)


def approx_distance_batches(
    probes: np.ndarray, members: np.ndarray, p: int = EUCLIDEAN
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For strips of probes: their rows, their distances to all members to the power p, and each one's slack."""
    origin = members.mean(axis=0)
    probes = probes - origin
    members = members - origin
    probe_sizes = norms(probes, p) ** p
    member_sizes = norms(members, p) ** p
    precision = np.float32 if p == MANHATTAN else np.float64
    slack = (
        4
        * (probes.shape[1] + 4)
        * np.finfo(precision).eps
        * (probe_sizes + member_sizes.max())
    )

    if p == MANHATTAN:
        # |a - b| is a + b - 2 min(a, b), and a feature on which all members agree counts once for each probe.
        varies = (members != members[0]).any(axis=0)
        own = probes @ varies + np.abs(probes - members[0]) @ ~varies
        left = np.column_stack([own, 2 * probes[:, varies]]).astype(precision)
        compare = _manhattan_distances
        right = np.ascontiguousarray(
            np.vstack([members @ varies, 2 * members.T[varies]]), precision
        )
    else:
        left = np.column_stack([probes, probe_sizes, np.ones(len(probes))])
        right = np.vstack([-2 * members.T, np.ones(len(members)), member_sizes])
        compare = np.matmul
    for rows in chunk_slices(len(probes), max(STRIP_CELLS // len(members), 32)):
        yield rows, compare(left[rows], right), slack[rows]


def _manhattan_distances(probes: np.ndarray, member_columns: np.ndarray) -> np.ndarray:
    distances = probes[:, :1] + member_columns[0]
    smaller = np.empty_like(distances)
    for probe_values, member_values in zip(probes.T[1:], member_columns[1:]):
        distances -= np.minimum(probe_values[:, None], member_values, out=smaller)
    return distances


def indices_within_limits(
    values: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The rows and columns of the entries that do not exceed their row's limit."""
    return np.divmod(np.flatnonzero(values <= limits[:, None]), values.shape[1])


def euclidean_distances(
    probes: np.ndarray, members: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """For strips of probes: their rows and their distances to all members, exactly 0 for equal points."""
    for rows, squares, slack in approx_distance_batches(probes, members):
        # The root magnifies errors near zero, so squares within six digits of the slack are redone.
        probe, member = indices_within_limits(squares, 1e6 * slack)
        squares[probe, member] = norms(probes[rows][probe] - members[member]) ** 2
        yield rows, np.sqrt(squares, out=squares)


def euclidean_blocks(
    probes: np.ndarray, members: np.ndarray, upper_only: bool = False
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """`euclidean_distances` in square blocks, with their rows and columns, which stay within the processor's cache.

    `upper_only` leaves out the blocks below the diagonal, for points that are compared with themselves.
    """
    origin = members.mean(axis=0)
    probes, members = probes - origin, members - origin
    probe_sizes, member_sizes = (
        np.einsum("ij,ij->i", points, points) for points in (probes, members)
    )
    slack = (
        4
        * (probes.shape[1] + 4)
        * np.finfo(float).eps
        * (probe_sizes + member_sizes.max())
    )
    left = np.column_stack([probes, probe_sizes, np.ones(len(probes))])
    right = np.column_stack([-2 * members, np.ones(len(members)), member_sizes])
    blocks = [
        (columns, right[columns].T.copy())
        for columns in chunk_slices(len(members), BLOCK_SIDE)
    ]
    for number, rows in enumerate(chunk_slices(len(probes), BLOCK_SIDE)):
        limits = 1e6 * slack[rows]
        highest_limit = limits.max()
        for columns, block in blocks[number if upper_only else 0 :]:
            squares = left[rows] @ block
            if squares.min() <= highest_limit:
                probe, member = indices_within_limits(squares, limits)
                squares[probe, member] = (
                    norms(probes[rows][probe] - members[columns][member]) ** 2
                )
            yield rows, columns, np.sqrt(squares, out=squares)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centre, the lowest on ties."""
    nearest = np.empty(len(points), dtype=np.int32)
    for rows, squares, slack in approx_distance_batches(points, centres):
        nearest[rows] = (squares <= (squares.min(axis=1) + slack)[:, None]).argmax(
            axis=1
        )
    return nearest
