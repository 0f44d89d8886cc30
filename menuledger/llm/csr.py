"""Binary matrices in compressed sparse row (CSR) format, with sparse matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from menuledger.llm.packed import run_offsets
from menuledger.llm.tasks import sizes_to_offsets, split_by_size

MAX_TERMS_PER_CHUNK = 1 << 17


class SparseEntries(NamedTuple):
    """Non-zero entries of a matrix product, sorted by row and then by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class CsrMatrix(NamedTuple):
    """A binary CSR matrix with ``width`` columns. Row i is non-zero at ``columns[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, bounds: np.ndarray) -> CsrMatrix:
        """Build a matrix whose row i covers columns ``[bounds[i], bounds[i + 1])``. The first bound must be 0."""
        return cls(bounds, np.arange(bounds[-1]), int(bounds[-1]))

    def transposed(self) -> CsrMatrix:
        """Return the transpose of this matrix."""
        num_rows = len(self.offsets) - 1
        rows = np.repeat(np.arange(num_rows), np.diff(self.offsets))
        offsets = sizes_to_offsets(np.bincount(self.columns, minlength=self.width))
        return CsrMatrix(
            offsets, rows[np.argsort(self.columns, kind="stable")], num_rows
        )

    def term_offsets(self, other: CsrMatrix) -> np.ndarray:
        """Return prefix sums of the number of terms per row in the product with ``other``, ending with the total."""
        return sizes_to_offsets(np.diff(other.offsets)[self.columns])[self.offsets]

    def times(
        self, other: CsrMatrix, terms_at_once: int = MAX_TERMS_PER_CHUNK
    ) -> Iterator[SparseEntries]:
        """Multiply by ``other`` row by row (Gustavson, 1978), summing the rows of ``other`` that each row selects.

        Rows are processed in chunks of about ``terms_at_once`` terms. Terms are accumulated with a merge sort, which
        takes a single pass when they are already sorted, as they are for consecutive tokens in a text.
        """
        terms_per_row = np.diff(self.term_offsets(other))
        for start_row, end_row in split_by_size(terms_per_row, terms_at_once):
            selected_rows = self.columns[
                self.offsets[start_row] : self.offsets[end_row]
            ]
            starts = other.offsets[selected_rows]
            sizes = other.offsets[selected_rows + 1] - starts
            output_offsets = sizes_to_offsets(sizes)
            columns = other.columns[
                np.repeat(starts - output_offsets[:-1], sizes)
                + np.arange(output_offsets[-1])
            ]
            flat_indices = np.sort(
                np.repeat(
                    np.arange(start_row, end_row) * other.width,
                    terms_per_row[start_row:end_row],
                )
                + columns,
                kind="stable",
            )
            bounds = run_offsets(flat_indices)
            yield SparseEntries(
                *np.divmod(flat_indices[bounds[:-1]], max(other.width, 1)),
                np.diff(bounds),
            )
