"""Leading eigenvectors of a symmetric matrix that is known only by its products with vectors (Jacobi-Davidson)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]
SPARE = 4  # vectors looked for beyond the wanted ones, so that close eigenvalues come apart
INNER_STEPS = 6
BASIS = 96  # vectors of the search space before it shrinks to the best ones
TOLERANCE = 32 * np.finfo(float).eps  # of a residual, against the greatest eigenvalue
MOST_ROUNDS = 200


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, for each column by itself, all in the same products.

    The Lanczos vectors make the matrix tridiagonal; rotations turn that into a triangle as it grows.
    """
    norm = np.linalg.norm(right, axis=0)
    now, last, off = right / np.where(norm > 0, norm, 1), np.zeros_like(right), np.zeros_like(norm)
    found, way, way_before, left = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right), norm
    cos, sin, cos_before, sin_before = np.ones_like(norm), np.zeros_like(norm), np.ones_like(norm), np.zeros_like(norm)
    for _ in range(steps):
        image = product(now)
        diagonal = (now * image).sum(0)
        image = image - diagonal * now - off * last
        next_off = np.linalg.norm(image, axis=0)
        corner = cos * diagonal - cos_before * sin * off
        above, top = sin * diagonal + cos_before * cos * off, sin_before * off
        size = np.hypot(corner, next_off)
        size = np.where(size > 0, size, np.inf)
        cos_before, sin_before, cos, sin = cos, sin, corner / size, next_off / size
        way, way_before = (now - top * way_before - above * way) / size, way
        found = found + cos * left * way
        left = -sin * left
        last, now, off = now, image / np.where(next_off > 0, next_off, np.inf), next_off
    return found


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to the orthonormal columns known."""
    basis = np.concatenate(known, axis=1)
    for _ in range(2):
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 0] / size[size > 0]
        new = new - basis @ (basis.T @ new)
        left, kept, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, kept > 1e-8]
    return new


def leading(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues in falling order, and their unit eigenvectors as columns.

    The search space grows by corrections: for each of its best vectors, MINRES solves the residual's
    equation in the space orthogonal to all of them. A vector whose residual is down to rounding is
    locked, and the search goes on beside it. Ends when all wanted ones are locked.
    """
    wanted = min(wanted, size)
    random = np.random.default_rng(0)
    locked, values = np.empty((size, 0)), np.empty(0)
    basis = _orthonormal(random.standard_normal((size, min(size, wanted + SPARE))), locked)
    images, scale = product(basis), 0.0
    for _ in range(MOST_ROUNDS):
        ritz, turn = np.linalg.eigh(basis.T @ images)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        scale = max(scale, ritz[0], np.finfo(float).tiny)
        count = min(len(ritz), wanted - len(values) + SPARE)
        best, best_images = basis @ turn[:, :count], images @ turn[:, :count]
        residual = best_images - best * ritz[:count]
        done = np.linalg.norm(residual, axis=0) <= TOLERANCE * scale
        ready = int(np.argmin(np.append(done, False)))  # those before the first that isn't done
        if ready:
            locked, values = np.concatenate([locked, best[:, :ready]], axis=1), np.append(values, ritz[:ready])
            basis, images = basis @ turn[:, ready:], images @ turn[:, ready:]
            if len(values) >= wanted or not basis.shape[1]:
                return values[:wanted], locked[:, :wanted]
            best, residual, ritz, count = best[:, ready:], residual[:, ready:], ritz[ready:], count - ready
        if basis.shape[1] > BASIS:
            basis, images = best, product(best)
        beside = np.concatenate([locked, best], axis=1)
        aside = lambda x: x - beside @ (beside.T @ x)
        correction = minres(lambda x: aside(product(aside(x)) - ritz[:count] * x), -aside(residual), INNER_STEPS)
        new = _orthonormal(np.concatenate([correction, residual], axis=1), locked, basis)
        if not new.shape[1]:
            new = _orthonormal(random.standard_normal((size, 1)), locked, basis)
        if new.shape[1]:
            basis, images = np.concatenate([basis, new], axis=1), np.concatenate([images, product(new)], axis=1)
    raise ArithmeticError("the eigenvectors have not converged")
