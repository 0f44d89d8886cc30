"""Build a packing plan from a histogram of piece sizes.

Follows Krell et al., "Efficient sequence packing without cross-contamination" (2021). Sizes are whole units
from 1 to the sequence capacity. Planning cost depends only on that capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maps a layout (the piece sizes that share one sequence) to the number of sequences that use it.
Layouts = Counter[tuple[int, ...]]


class PlacementRun(NamedTuple):
    """The placement of pieces of one size with ranks from ``first_rank`` to ``end_rank`` (exclusive).

    In the concatenation of all sequences, the first piece is at ``position`` and the rest follow every ``stride`` units.
    """

    size: int
    first_rank: int
    end_rank: int
    position: int
    stride: int


def enumerate_exact_fills(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield every non-increasing tuple of at most ``depth`` sizes, each up to ``max_size``, summing to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
            yield from (
                (size, *rest)
                for rest in enumerate_exact_fills(capacity - size, depth - 1, size)
            )


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ vector`` on one thread. At these sizes, multithreading is far slower on a busy machine."""
    return np.einsum("ij,j->i", matrix, vector)


class _ActiveSet:
    """The active columns of a least-squares problem, with an incrementally updated inverse of their Gram matrix."""

    def __init__(self, columns: np.ndarray, target: np.ndarray) -> None:
        self._columns, self._target = columns, target
        self.used = np.empty(0, int)
        self._inverse = np.empty((0, 0))

    def add(self, column_index: int) -> None:
        active_columns = self._columns[self.used]
        column = self._columns[column_index]
        projection_coeffs = _matvec(self._inverse, _matvec(active_columns, column))
        border = np.append(projection_coeffs, -1) / np.linalg.norm(
            column - _matvec(active_columns.T, projection_coeffs)
        )
        self.used, self._inverse = np.append(self.used, column_index), np.pad(
            self._inverse, (0, 1)
        ) + np.outer(border, border)

    def remove(self, active_index: int) -> None:
        pivot = self._inverse[active_index]
        keep_mask = np.arange(len(self.used)) != active_index
        self._inverse = (self._inverse - np.outer(pivot, pivot / pivot[active_index]))[
            keep_mask
        ][:, keep_mask]
        self.used = self.used[keep_mask]

    def solve(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unconstrained least-squares coefficients of the active columns, and the residual.

        One step of iterative refinement corrects rounding errors.
        """
        active_columns = self._columns[self.used]
        coeffs = 0
        residual = self._target
        for _ in range(2):
            coeffs = coeffs + _matvec(self._inverse, _matvec(active_columns, residual))
            residual = self._target - _matvec(active_columns.T, coeffs)
        return coeffs, residual


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    Unlike gradient methods, this gives a sparse x (no more non-zero entries than rows), which is robust to rounding.
    """
    columns = np.ascontiguousarray(matrix.T)
    active = _ActiveSet(columns, target)
    solution = np.zeros(len(columns))
    residual = target
    tolerance = 1e-9 * np.abs(_matvec(columns, target)).max()
    while (
        gradient := np.where(solution > 0, 0, _matvec(columns, residual))
    ).max() > tolerance:
        active.add(gradient.argmax())
        coeffs, (new_coeffs, new_residual) = solution[active.used], active.solve()
        while len(blocking := np.flatnonzero(new_coeffs <= 0)):
            steps = coeffs[blocking] / np.maximum(
                coeffs[blocking] - new_coeffs[blocking], np.finfo(float).tiny
            )
            coeffs = np.delete(
                coeffs + steps.min() * (new_coeffs - coeffs), blocking[steps.argmin()]
            ).clip(0)
            active.remove(blocking[steps.argmin()])
            new_coeffs, new_residual = active.solve()
        if not new_residual @ new_residual < residual @ residual:
            break
        solution = np.bincount(active.used, new_coeffs, len(columns))
        residual = new_residual
    return solution


def _least_squares_layouts(
    histogram: np.ndarray, depth: int
) -> tuple[Layouts, np.ndarray]:
    """Return exact-fill layouts with counts from the least-squares fit, and the histogram of unplaced pieces."""
    capacity = len(histogram) - 1
    fills = list(enumerate_exact_fills(capacity, depth, capacity - 1))
    layouts, unplaced = Layouts({(capacity,): int(histogram[capacity])}), np.append(
        histogram[:capacity], 0
    )
    if not fills:
        return layouts, unplaced
    matrix = np.column_stack(
        [np.bincount(fill, minlength=capacity + 1) for fill in fills]
    )
    # Weight residuals by token count: leftover short pieces are easy to place, but long ones are not.
    weights = np.arange(capacity + 1) / capacity
    repeats = np.rint(
        non_negative_least_squares(matrix * weights[:, None], unplaced * weights)
    ).astype(np.int64)
    for fill_index in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        required = matrix[:, fill_index]
        n_sequences = int(
            min(
                repeats[fill_index],
                *(unplaced[size] // required[size] for size in fills[fill_index]),
            )
        )
        layouts[fills[fill_index]] = n_sequences
        unplaced -= n_sequences * required
    return layouts, unplaced


def _best_fit_layouts(histogram: np.ndarray) -> Layouts:
    """Run best-fit decreasing bin packing, updating all sequences with the same layout at once."""
    capacity = len(histogram) - 1
    layouts = Layouts({(): int(histogram.sum())})
    for size in np.flatnonzero(histogram)[::-1].tolist():
        n_unplaced = int(histogram[size])
        while n_unplaced:
            best_layout = max(
                (layout for layout in +layouts if sum(layout) + size <= capacity),
                key=sum,
            )
            pieces_per_sequence = min((capacity - sum(best_layout)) // size, n_unplaced)
            n_sequences = min(layouts[best_layout], n_unplaced // pieces_per_sequence)
            layouts[best_layout] -= n_sequences
            layouts[best_layout + (size,) * pieces_per_sequence] += n_sequences
            n_unplaced -= n_sequences * pieces_per_sequence
    del layouts[()]
    return layouts


def plan_runs(
    histogram: np.ndarray, depth: int, max_padding: float
) -> list[PlacementRun]:
    """Assign a position to every piece. ``histogram[size]`` is the piece count, and the last index is the capacity.

    Best-fit layouts whose padding fraction exceeds ``max_padding`` are discarded. Their pieces are concatenated at
    the end, so they may span two sequences.
    """
    capacity = len(histogram) - 1
    exact_layouts, unplaced = _least_squares_layouts(histogram, depth)
    runs = []
    placed_counts = [0] * len(histogram)
    position = 0
    for layout, repeats in (exact_layouts + _best_fit_layouts(unplaced)).items():
        if sum(layout) < (1 - max_padding) * capacity:
            continue
        for slot, size in enumerate(layout):
            runs.append(
                PlacementRun(
                    size,
                    placed_counts[size],
                    placed_counts[size] + repeats,
                    position + sum(layout[:slot]),
                    capacity,
                )
            )
            placed_counts[size] += repeats
        position += repeats * capacity
    for size in np.flatnonzero(histogram > placed_counts)[::-1].tolist():
        runs.append(
            PlacementRun(
                size, placed_counts[size], int(histogram[size]), position, size
            )
        )
        position += (int(histogram[size]) - placed_counts[size]) * size
    return runs
