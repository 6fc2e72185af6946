"""Linear algebra for design matrices with one high-cardinality factor.

Each row has exactly one level of the factor, so the Gram matrix of its indicators is diagonal. The few remaining
terms add a dense border. All operations eliminate the diagonal block first and are linear in the number of levels.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

RANK_TOLERANCE = 1e-11
_BISECTION_STEPS = 50
_NEARLY_ZERO = np.finfo(float).tiny ** 0.25


def has_full_rank(gram: np.ndarray, scale: np.ndarray | None = None) -> bool:
    """Check whether a dense Gram matrix has full rank, independent of column scale."""
    scale = np.diag(gram) if scale is None else scale
    if not np.all(scale > 0):
        return False
    return bool(
        np.all(
            np.linalg.eigvalsh(gram / np.sqrt(np.outer(scale, scale))) > RANK_TOLERANCE
        )
    )


@dataclass(frozen=True)
class Bordered:
    """A symmetric matrix that is diagonal except for its leading rows and columns.

    `packed` stores the leading columns followed by the full diagonal, so packed matrices can be summed elementwise.
    """

    packed: np.ndarray

    @classmethod
    def part_of(cls, matrix: np.ndarray, width: int) -> "Bordered":
        return cls(np.column_stack([matrix[:, :width], np.diag(matrix)]))

    @property
    def width(self) -> int:
        return self.packed.shape[1] - 1

    @property
    def corner(self) -> np.ndarray:
        return self.packed[: self.width, :-1]

    @property
    def border(self) -> np.ndarray:
        return self.packed[self.width :, :-1]

    @property
    def diagonal(self) -> np.ndarray:
        return self.packed[:, -1]

    @cached_property
    def _pivots(self) -> np.ndarray:
        return np.maximum(self.packed[self.width :, -1:], _NEARLY_ZERO)

    @cached_property
    def _reduced(self) -> np.ndarray:
        """The Schur complement of the diagonal block."""
        return self.corner - self.border.T @ (self.border / self._pivots)

    def __matmul__(self, columns: np.ndarray) -> np.ndarray:
        head = columns[: self.width]
        tail = columns[self.width :]
        tail_products = [self.border.T @ tail, self.packed[self.width :, -1:] * tail]
        return self.packed[:, :-1] @ head + np.concatenate(tail_products)

    def plus_diagonal(self, values: np.ndarray | float) -> "Bordered":
        packed = self.packed.copy()
        packed[:, -1] += values
        np.fill_diagonal(packed[: self.width, :-1], packed[: self.width, -1])
        return Bordered(packed)

    def with_first(self, diagonal_entry: float, cross_terms: np.ndarray) -> "Bordered":
        """Return the matrix with a row and column prepended for a new term."""
        first_row = np.concatenate(
            [[diagonal_entry], cross_terms[: self.width], [diagonal_entry]]
        )
        return Bordered(
            np.vstack([first_row, np.column_stack([cross_terms, self.packed])])
        )

    def solve(
        self, rhs: np.ndarray, solve_dense: Callable = np.linalg.solve
    ) -> np.ndarray:
        """Solve the linear system for a vector or matrix right-hand side."""
        head, tail = np.split(rhs.reshape(len(rhs), -1), [self.width])
        head = solve_dense(self._reduced, head - self.border.T @ (tail / self._pivots))
        return np.concatenate(
            [head, (tail - self.border @ head) / self._pivots]
        ).reshape(rhs.shape)

    def _inverse_factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return e, U and V such that the inverse is diag(e) + U V'. V equals the inverse's leading columns."""
        u = np.concatenate([np.eye(self.width), -self.border / self._pivots])
        return (
            np.append(np.zeros(self.width), 1 / self._pivots),
            u,
            u @ np.linalg.inv(self._reduced),
        )

    def inverse_part(self) -> "Bordered":
        """Return the border and diagonal of the inverse, the only entries a design row's quadratic form needs."""
        e, u, v = self._inverse_factors()
        return Bordered(np.column_stack([v, e + (u * v).sum(axis=1)]))

    def sandwich_part(self, meat: "Bordered") -> "Bordered":
        """Return the border and diagonal of inverse @ meat @ inverse."""
        e, u, v = self._inverse_factors()
        meat_v = meat @ v
        low_rank_terms = (2 * e[:, None] * meat_v + u @ (v.T @ meat_v)) * u
        return Bordered(
            np.column_stack(
                [self.solve(meat_v), e**2 * meat.diagonal + low_rank_terms.sum(axis=1)]
            )
        )

    def has_full_rank(self) -> bool:
        return bool(np.all(self.diagonal > 0)) and has_full_rank(
            self._reduced, self.diagonal[: self.width]
        )

    def _is_positive_definite(self) -> bool:
        return (
            bool(np.all(self.diagonal > 0)) and np.linalg.eigvalsh(self._reduced)[0] > 0
        )

    def condition_number(self) -> float | None:
        """Return the condition number of the design matrix underlying this Gram matrix, or None if singular."""
        if not self.has_full_rank():
            return None

        def bisect(is_below: Callable[[float], bool], low: float, high: float) -> float:
            for _ in range(_BISECTION_STEPS):
                middle = np.sqrt(low * high)
                low, high = (middle, high) if is_below(middle) else (low, middle)
            return low

        negated = Bordered(-self.packed)
        bounds = (RANK_TOLERANCE**2 * self.diagonal.min(), self.diagonal.sum())
        min_eigenvalue = bisect(
            lambda shift: self.plus_diagonal(-shift)._is_positive_definite(), *bounds
        )
        max_eigenvalue = bisect(
            lambda shift: not negated.plus_diagonal(shift)._is_positive_definite(),
            *bounds
        )
        return float(np.sqrt(max_eigenvalue / min_eigenvalue))


@dataclass(frozen=True)
class EncodedRows:
    """Design matrix rows: `dense` columns plus `codes` for a factor with `levels` levels. Level 0 is the reference."""

    dense: np.ndarray
    codes: np.ndarray
    levels: int

    def __matmul__(self, coefficients: np.ndarray) -> np.ndarray:
        dense_coefficients, level_coefficients = np.split(
            coefficients, [self.dense.shape[1]]
        )
        return (
            self.dense @ dense_coefficients
            + np.append(0, level_coefficients)[self.codes]
        )

    def _per_level(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.codes, weights, self.levels)[1:]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted column sums X'w."""
        return np.append(weights @ self.dense, self._per_level(weights))

    def gram(self, weights: np.ndarray) -> Bordered:
        """Compute the weighted Gram matrix X'WX."""
        weighted = self.dense.T * weights
        corner = Bordered.part_of(weighted @ self.dense, len(weighted))
        return Bordered(
            np.vstack(
                [
                    corner.packed,
                    np.column_stack([*map(self._per_level, [*weighted, weights])]),
                ]
            )
        )

    def quadratic(self, matrix: Bordered) -> np.ndarray:
        """Compute the quadratic form x' matrix x for each row x."""
        level_rows = np.pad(matrix.packed[matrix.width :], ((1, 0), (0, 0)))[self.codes]
        return (
            np.einsum(
                "ij,ij->i",
                self.dense @ matrix.corner + 2 * level_rows[:, :-1],
                self.dense,
            )
            + level_rows[:, -1]
        )
