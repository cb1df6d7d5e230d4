"""Missing-data treatment as a fitted object: learned on some rows, applied to any.

Features within the missing-rate limits are kept and standardised.  Their missing
cells are filled one feature after another from the current values of the others; every
step is remembered, so that new rows are filled by the same steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from .blocks import Block, Held, Spread
from .missing import CONTROL_THRESHOLD, EXPERIMENTAL_THRESHOLD

#: Rounds over all features with missing cells; weight of the squared coefficients against the mean squared error.
ROUNDS, RIDGE = 10, 0.3


@dataclass
class Preparation:
    """``steps``: feature, coefficients of all features and constant, in standard units."""

    features: list[str]
    kept: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    steps: list[tuple[int, np.ndarray, float]]

    def standardised(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Kept features in standard units with missing cells at 0, and which cells are missing."""
        z = (x[:, self.kept] - self.mean) / self.scale
        missing = np.isnan(z)
        return np.where(missing, 0.0, z), missing

    def _fill(self, z: np.ndarray, missing: np.ndarray, steps: Sequence[tuple[int, np.ndarray, float]]) -> None:
        """Fill ``z`` step by step; features that are missing in the same rows, one after another, share one copy of these rows."""
        rows, part, last = np.empty(0, np.int64), z[:0], None
        for j, weights, constant in steps:
            if last is None or not np.array_equal(missing[:, j], missing[:, last]):
                z[rows] = part
                rows = np.flatnonzero(missing[:, j])
                part = z[rows]
            last = j
            if len(rows):  # no measurement is negative
                part[:, j] = np.maximum(part @ weights + constant, -self.mean[j] / self.scale[j])
        z[rows] = part

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Filled rows in standard units."""
        z, missing = self.standardised(x)
        self._fill(z, np.asfortranarray(missing), self.steps)
        return z

    def in_own_units(self, x: np.ndarray, z: np.ndarray) -> np.ndarray:
        """Values of the kept features: as measured, or where they were missing as filled in ``z``."""
        known = x[:, self.kept]
        return np.where(np.isnan(known), np.maximum(z * self.scale + self.mean, 0.0), known)

    @property
    def kept_features(self) -> list[str]:
        return [self.features[i] for i in self.kept]


def kept_features(rows: Held | Spread, control_limit: float = CONTROL_THRESHOLD, case_limit: float = EXPERIMENTAL_THRESHOLD) -> np.ndarray:
    """Features whose missing share is within the limit of both groups, in percent."""
    lacking = rows.total(lambda b: np.stack([np.append(np.isnan(b["x"][b["y"] == g]).sum(0), (b["y"] == g).sum()) for g in (0, 1)]))
    limits = np.array([[control_limit], [case_limit]])
    return np.flatnonzero((100 * lacking[:, :-1] <= limits * lacking[:, -1:]).all(0))


def prepare(rows: Held | Spread, features: Sequence[str], control_limit: float = CONTROL_THRESHOLD, case_limit: float = EXPERIMENTAL_THRESHOLD,
            rounds: int = ROUNDS, ridge: float = RIDGE) -> Preparation:
    """Learn the treatment on ``rows`` and leave their filled values in ``z``.

    Each round takes the features with missing cells, those with the fewest first, then
    by name.  A feature is predicted linearly from all others over the rows where it was observed.
    A feature without any observed value is filled with 0.
    """
    kept = kept_features(rows, control_limit, case_limit)
    seen = lambda b: ~np.isnan(b["x"][:, kept])
    count, total = rows.total(lambda b: np.stack([seen(b).sum(0), np.nansum(b["x"][:, kept], 0)]))
    mean = np.where(count > 0, total / np.maximum(count, 1), 0.0)
    spread = rows.total(lambda b: np.nansum((b["x"][:, kept] - mean)**2, 0))
    scale = np.sqrt(spread / np.maximum(count, 1))
    # A column of one value may keep a spread of rounding errors.
    scale[scale <= 1e-12 * np.maximum(np.abs(mean), 1e-300)] = 1.0
    out = Preparation(list(features), kept, mean, scale, [])

    def start(b: Block) -> None:
        b["z"], b["missing"] = out.standardised(b["x"])

    n = rows.total(lambda b: np.array([len(b["y"])]))[0]
    rows.apply(start)
    targets = [j for j in sorted(range(len(kept)), key=lambda j: (-count[j], features[kept[j]])) if 0 < count[j] < n]
    groups = _missing_together(rows, targets)
    for _ in range(rounds):
        for group in groups:
            def moments(b: Block, j: int = group[0]) -> np.ndarray:
                z = b["z"][~b["missing"][:, j]]
                one = np.column_stack([np.ones(len(z)), z])
                return one.T @ one

            m = rows.total(moments)
            centre = m[0, 1:] / m[0, 0]
            moment = m[1:, 1:] / m[0, 0] - np.outer(centre, centre)
            steps = []
            for j in group:
                covariance, target = moment.copy(), moment[j].copy()
                target[j] = 0.0
                covariance[j] = covariance[:, j] = 0.0
                covariance[np.diag_indices_from(covariance)] += ridge
                weights = np.linalg.solve(covariance, target)
                steps.append((j, weights, float(centre[j] - weights @ centre)))
            out.steps.extend(steps)

            def fill(b: Block, steps: list = steps) -> None:
                out._fill(b["z"], b["missing"], steps)

            rows.apply(fill)
    return out


def _missing_together(rows: Held | Spread, targets: Sequence[int]) -> list[list[int]]:
    """``targets`` in their order, cut where the rows with missing cells change.

    Filling one feature of a group leaves the rows where the others were observed as they
    are, so a group needs its sums over these rows only once.
    """
    if not targets:
        return []
    def both(b: Block) -> np.ndarray:
        missing = b["missing"][:, targets]
        return np.stack([missing.sum(0), np.append(0, (missing[:, 1:] & missing[:, :-1]).sum(0))])

    lacking, shared = rows.total(both)
    groups = [[targets[0]]]
    for i in range(1, len(targets)):
        if lacking[i] == lacking[i - 1] == shared[i]:
            groups[-1].append(targets[i])
        else:
            groups.append([targets[i]])
    return groups
