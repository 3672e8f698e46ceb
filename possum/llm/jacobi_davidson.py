"""The largest eigenvalues of a symmetric matrix that is known only by its products.

Jacobi-Davidson: a small search space gives approximate pairs (Rayleigh-Ritz); for each
pair that is not yet exact, a few MINRES steps on the projected correction equation give
the direction in which to widen the space; exact pairs are locked and projected out. All
pairs advance together, so one product with a narrow matrix serves all of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

INNER_STEPS = 4
MAX_ROUNDS = 100
EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(new: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the spaces ``against``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        for basis in against:
            new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """After ``steps`` MINRES steps, the solutions of one symmetric system per column."""
    norm = lambda x: np.linalg.norm(x, axis=0)
    safe = lambda x: np.where(np.abs(x) > np.finfo(float).tiny, x, np.inf)
    solution, y, before = np.zeros_like(right), right, np.zeros_like(right)
    previous, last = np.zeros_like(right), np.zeros_like(right)
    size = rest = norm(right)
    old_size, cosine, sine = np.full_like(size, np.inf), -np.ones_like(size), np.zeros_like(size)
    bar, epsilon = np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        v = y / safe(size)
        now = y
        y = product(v) - before * (size / old_size)
        alpha = (v * y).sum(0)
        y = y - now * (alpha / safe(size))
        before, old_size, size = now, safe(size), norm(y)
        delta, gamma = cosine * bar + sine * alpha, sine * bar - cosine * alpha
        older, epsilon, bar = epsilon, sine * size, -cosine * size
        length = safe(np.hypot(gamma, size))
        cosine, sine = gamma / length, size / length
        previous, last = last, (v - older * previous - delta * last) / length
        solution = solution + cosine * rest * last
        rest = sine * rest
    return solution


def largest_pairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns, of
    the positive semidefinite matrix of ``size`` rows that ``product`` multiplies with.

    Pairs count as exact when their residual is rounding error: below ``size`` times the
    machine's precision, relative to the largest eigenvalue."""
    wanted = min(wanted, size)
    values, locked = np.zeros(0), np.zeros((size, 0))
    space = orthonormal(np.random.default_rng(0).standard_normal((size, min(size, wanted + 4))))
    image = product(space)
    for _ in range(MAX_ROUNDS):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        open_pairs = max(wanted - len(values), int((ritz > values.min(initial=np.inf)).sum()))
        residual = image[:, :open_pairs] - space[:, :open_pairs] * ritz[:open_pairs]
        residual -= locked @ (locked.T @ residual)
        limit = size * EPS * max(ritz[:1].max(initial=0), values.max(initial=0))
        exact = np.linalg.norm(residual, axis=0) <= limit
        done = np.concatenate([exact, np.zeros(len(ritz) - len(exact), bool)])
        values, locked = np.concatenate([values, ritz[done]]), np.hstack([locked, space[:, done]])
        if exact.all():
            order = np.argsort(-values)[:wanted]
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, ~done], image[:, ~done], ritz[~done], residual[:, ~exact]
        current = space[:, : residual.shape[1]]
        shift = ritz[: residual.shape[1]]

        def project(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - current @ (current.T @ x)

        step = minres(lambda x: project(product(project(x)) - shift * project(x)), -project(residual), INNER_STEPS)
        if space.shape[1] > 6 * wanted:
            space, image = space[:, : 2 * wanted], image[:, : 2 * wanted]
        new = orthonormal(step, locked, space)
        if not new.shape[1]:  # nothing new in these directions: make the products of the space afresh
            space = orthonormal(space, locked)
            image = product(space)
        else:
            space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"no exact eigenvectors after {MAX_ROUNDS} rounds")
