"""Single-task solver for the discrete Laplace equation: each cell is the mean of its neighbours."""

import numpy as np

_DAMPING = 0.8

# A piecewise constant coarse-grid correction underestimates the error, so it is scaled up.
_OVERCORRECTION = 1.7

# If no cell's fraction of unknown neighbours exceeds this, smoothing needs no coarser grid.
_DIAGONAL_DOMINANCE_THRESHOLD = 0.6


class Laplacian:
    """Linear operator computing ``diagonal * value - (weighted sum of neighbours)`` for each cell.

    Systems are solved by conjugate gradients with a multigrid preconditioner over 2x2 blocks,
    which keeps the iteration count nearly independent of the gap width. It is fastest when the
    cells are sorted by position.
    """

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        diagonal: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> None:
        """``weights`` are indexed by side and cell, as in ``find_neighbour_indices``; the default is 1."""
        self._diagonal = diagonal.astype(float)
        self._beside = find_neighbour_indices(x, y)
        self._weights = (
            (self._beside >= 0).astype(np.uint8) if weights is None else weights
        )
        self._coarser = None
        if np.any(self._weights.sum(axis=0) > _DIAGONAL_DOMINANCE_THRESHOLD * diagonal):
            self._coarsen((x - x.min()) >> 1, (y - y.min()) >> 1)

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        result = self._diagonal * values
        term = np.empty_like(values)
        for neighbour_indices, weights in zip(self._beside, self._weights):
            values.take(neighbour_indices, out=term, mode="clip")
            term *= weights
            result -= term
        return result

    def solve(self, rhs: np.ndarray, tolerance: float) -> np.ndarray:
        """Solve ``self @ values = rhs`` until no absolute residual exceeds ``tolerance``."""
        values = np.zeros(len(rhs))
        residual = rhs.astype(float)
        direction, rho = np.zeros(len(rhs)), 1.0
        while np.abs(residual).max(initial=0) > tolerance:
            preconditioned = self._cycle(residual)
            rho, prev_rho = (residual * preconditioned).sum(), rho
            direction = preconditioned + rho / prev_rho * direction
            matvec = self @ direction
            step_size = rho / (direction * matvec).sum()
            values += step_size * direction
            residual -= step_size * matvec
        return values

    def sensitivity(self) -> float:
        """Return an upper bound on the ratio of maximum solution error to maximum residual.

        The inverse is non-negative, so solving for an all-ones right-hand side bounds its norm.
        """
        return 2 * self.solve(np.ones(len(self._diagonal)), 0.5).max(initial=1)

    def _coarsen(self, x: np.ndarray, y: np.ndarray) -> None:
        _, first_indices, self._block = np.unique(
            x << 32 | y, return_index=True, return_inverse=True
        )
        intra_block_weights = self._weights * (self._block[self._beside] == self._block)
        diagonal = np.bincount(
            self._block, self._diagonal - intra_block_weights.sum(axis=0)
        )
        weights = np.array(
            [
                np.bincount(self._block, side)
                for side in self._weights - intra_block_weights
            ]
        )
        self._coarser = Laplacian(x[first_indices], y[first_indices], diagonal, weights)

    def _cycle(self, rhs: np.ndarray) -> np.ndarray:
        values = _DAMPING * rhs / self._diagonal
        if self._coarser is not None:
            coarse_correction = self._coarser._cycle(
                np.bincount(self._block, rhs - self @ values)
            )
            values += _OVERCORRECTION * coarse_correction.take(self._block)
        return values + _DAMPING * (rhs - self @ values) / self._diagonal


def find_neighbour_indices(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a ``(4, n)`` array of neighbour indices by side and cell, with -1 for no neighbour."""
    neighbour_indices = np.full((4, len(x)), -1)
    for (successors, predecessors), along, across in (
        (neighbour_indices[:2], x, y),
        (neighbour_indices[2:], y, x),
    ):
        order = np.lexsort((along, across))
        is_adjacent = (np.diff(along[order]) == 1) & (np.diff(across[order]) == 0)
        src = order[:-1][is_adjacent]
        dst = order[1:][is_adjacent]
        successors[src], predecessors[dst] = dst, src
    return neighbour_indices
