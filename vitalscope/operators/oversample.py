"""Synthetic cases for the rows that a fit holds in blocks, as ``resample`` makes them for tables."""

from __future__ import annotations

import numpy as np

from .blocks import Block

NEIGHBOURS, SEED = 5, 42


def _nearest(points: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` nearest of ``among`` for each point, the point itself left out; ties go to the first."""
    away = (points**2).sum(1)[:, None] - 2 * points @ among.T + (among**2).sum(1)
    away[np.isclose(away, 0, atol=1e-9) & (np.cumsum(np.isclose(away, 0, atol=1e-9), 1) == 1)] = np.inf
    return np.argsort(away, 1, kind="stable")[:, :k]


def add_cases(b: Block, learns: np.ndarray, adaptive: bool = False, k: int = NEIGHBOURS, seed: int = SEED) -> None:
    """Add synthetic cases to the block until the rows marked by ``learns`` are balanced.

    A synthetic case lies between a case and one of its nearest cases.  All cases get the
    same number of them, or with ``adaptive`` more where more of the nearest rows are
    controls.  A large table is balanced block by block.  Fewer than two cases can't be interpolated.
    """
    z, case = b["z"], learns & (b["y"] == 1)
    own = np.flatnonzero(case)
    wanted = int(learns.sum() - 2 * len(own))
    if wanted <= 0 or len(own) < 2:
        return
    rng = np.random.default_rng([seed, len(z), len(own)])
    share = np.full(len(own), 1 / len(own))
    if adaptive:
        others = np.flatnonzero(learns)
        controls = (b["y"][others][_nearest(z[own], z[others], k)] == 0).mean(1)
        if not controls.sum():
            return
        share = controls / controls.sum()
    times = np.rint(share * wanted).astype(int) if adaptive else wanted // len(own) + (rng.permutation(len(own)) < wanted % len(own))
    near = _nearest(z[own], z[own], min(k, len(own) - 1))
    start = np.repeat(np.arange(len(own)), times)
    end = near[start, rng.integers(near.shape[1], size=len(start))]
    made = z[own[start]] + rng.random((len(start), 1)) * (z[own[end]] - z[own[start]])
    for name, values in list(b.items()):
        b[name] = np.concatenate([values, made if name == "z" else values[own[start]]])
    # Keys decide which rows a tree samples, so each synthetic row gets one of its own.
    b["key"] = b["key"].copy()
    b["key"][len(z):, 1] = -1 - np.arange(len(start))
