"""Largest eigenpairs of a symmetric matrix known only by its products with vectors.

Jacobi-Davidson: the best approximations come from a small subspace
(Rayleigh-Ritz). Each is improved by a correction equation, projected off the
approximation itself and off the pairs found so far, which inner MINRES steps
solve roughly. Pairs whose residual has reached double precision are locked.
The corrections of all wanted pairs, and of as many that follow them, are solved
side by side, so that one product with a block of vectors serves them all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

INNER_STEPS = 2
INNER_GAIN = 0.05  # the inner steps end once every residual has fallen to this share
PRECISION = 64 * np.finfo(float).eps
Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int = INNER_STEPS, gain: float = INNER_GAIN) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``right``.

    ``product`` applies every column's own matrix to that column.
    """
    size = np.linalg.norm(right, axis=0)
    left = np.where(size > 0, size, 1.0)  # residual still to be removed
    start, x = left.copy(), np.zeros_like(right)
    v, v_old = right / left, np.zeros_like(right)
    w, w_old = np.zeros_like(right), np.zeros_like(right)
    beta = np.zeros_like(left)
    cos, cos_old, sin, sin_old = np.ones_like(left), np.ones_like(left), np.zeros_like(left), np.zeros_like(left)
    for _ in range(steps):
        # Lanczos: the next direction is orthogonal to the last two.
        new = product(v) - beta * v_old
        alpha = (v * new).sum(0)
        new -= alpha * v
        beta_new = np.linalg.norm(new, axis=0)
        # Two rotations are known from before; a third removes the new entry below the diagonal.
        above = sin_old * beta
        beside = cos * cos_old * beta + sin * alpha
        corner = cos * alpha - sin * cos_old * beta
        turned = np.hypot(corner, beta_new)
        turned = np.where(turned > 0, turned, np.inf)  # solved: nothing is added any more
        cos_old, sin_old = cos, sin
        cos, sin = corner / turned, beta_new / turned
        w, w_old = (v - beside * w - above * w_old) / turned, w
        x += cos * left * w
        left = -sin * left
        v, v_old = new / np.where(beta_new > 0, beta_new, np.inf), v
        beta = beta_new
        if np.all(np.abs(left) <= gain * start):
            break
    return x


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """The part of ``new`` that is orthogonal to all columns of ``known``, as orthonormal columns."""
    for _ in range(2):  # the second pass removes what rounding left
        for basis in known:
            new = new - basis @ (basis.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 1e-12] / size[size > 1e-12]
        if new.shape[1]:
            axes, scale, _ = np.linalg.svd(new, full_matrices=False)
            new = axes[:, scale > 1e-8 * scale[0]]
    return new


def largest_eigenpairs(product: Product, size: int, count: int, seed: int = 1, most_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix, which has ``size`` rows and no negative
    eigenvalues, with the columns of a block. Raises an error if the residuals
    do not reach double precision.
    """
    count = min(count, size)
    basis = _orthonormal(np.random.default_rng(seed).normal(size=(size, min(size, 3 * count))))
    image = product(basis)
    locked, values = np.zeros((size, 0)), []
    for _ in range(most_rounds):
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = image - basis * theta
        residual -= locked @ (locked.T @ residual)
        top = max([*values, *theta[:1], 0.0])
        whole = basis.shape[1] + len(values) == size
        good = (np.linalg.norm(residual, axis=0) <= PRECISION * size**0.5 * top) | whole
        while len(values) < count and good[0]:
            locked, values = np.column_stack([locked, basis[:, 0]]), [*values, theta[0]]
            basis, image, residual = basis[:, 1:], image[:, 1:], residual[:, 1:]
            theta, good = theta[1:], np.append(good[1:], False)
        if len(values) == count:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        if basis.shape[1] > 24 * count:
            basis = basis[:, : 6 * count]
            image = product(basis)  # anew, as rounding errors add up in the old one
        improved = np.flatnonzero(~good[: 2 * count])
        near, shift = basis[:, improved], theta[improved]

        def off(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - near * (near * x).sum(0)

        step = minres(lambda x: off(product(x) - shift * x), -off(residual[:, improved]))
        fresh = _orthonormal(step, locked, basis)
        if not fresh.shape[1]:
            fresh = _orthonormal(np.random.default_rng(seed + basis.shape[1]).normal(size=(size, 1)), locked, basis)
        basis, image = np.column_stack([basis, fresh]), np.column_stack([image, product(fresh)])
    raise RuntimeError("the eigenvectors did not reach double precision")
