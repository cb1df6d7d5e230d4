"""Boosted trees from gradient histograms.

Features are cut into bins once.  A tree grows from sums over all rows: per level one
histogram of gradients for all open leaves.  Which leaf to split first is decided
on these histograms, so trees that grow leaf by leaf need no more passes
than those that grow level by level.  ``rows`` is anything with ``total`` and ``apply``
(see ``blocks``), with standardised features ``z`` and labels ``y`` in its blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import factorial

import numpy as np

from .blocks import Block, Held, Spread

#: Bins of a feature; cells from which their bounds are chosen; trees without a lower loss before a fit stops.
BINS, CELLS, PATIENCE = 32, 4096, 30
#: Cells that are counted at once, so that they stay in the processor's cache.
COUNTED = 1 << 14


@dataclass(frozen=True)
class Settings:
    """``leaves`` bounds a tree that grows leaf by leaf (0: all splits down to ``depth``).

    ``case_weight``: what a case weighs, as a multiple of controls / cases; None: as much as a control.
    ``gamma`` and ``alpha`` above 0 choose the focal loss.
    """

    trees: int = 300
    depth: int = 4
    rate: float = 0.05
    row_share: float = 0.8
    column_share: float = 0.8
    leaves: int = 0
    min_rows: int = 1
    min_hessian: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    case_weight: float | None = 1.0
    gamma: float = 0.0
    alpha: float = 0.0
    seed: int = 42


#: The two boosted models of the study: level by level, and leaf by leaf with at least 20 rows a leaf.
MODEL_A = Settings(min_hessian=1.0)
MODEL_B = Settings(leaves=31, min_rows=20, min_hessian=1e-3, l1=0.1)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def derivatives(margin: np.ndarray, y: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the loss by the margin."""
    p = sigmoid(margin)
    if not s.gamma and not s.alpha:
        return p - y, p * (1 - p)
    # Focal loss -a (1 - q)^g log q, where q is the probability of the row's own class.
    sign, a = np.where(y == 1, 1.0, -1.0), np.where(y == 1, s.alpha, 1 - s.alpha)
    q = np.clip(np.where(y == 1, p, 1 - p), 1e-12, 1 - 1e-12)
    r, log = 1 - q, np.log(q)
    first = a * r**s.gamma * (s.gamma * q * log - r)
    second = a * q * r**s.gamma * (r * (1 + 2 * s.gamma) - s.gamma * log * (s.gamma * q - r))
    return sign * first, np.maximum(second, 1e-9)


def log_loss(margin: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, np.where(y == 1, -margin, margin))


@dataclass
class Tree:
    """Nodes as arrays; ``feature`` is -1 in a leaf, a row goes left if its value is at most ``bound``."""

    feature: np.ndarray
    bound: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray

    def leaf(self, z: np.ndarray) -> np.ndarray:
        at, every = np.zeros(len(z), np.int64), np.arange(len(z))
        while (inner := self.feature[at] >= 0).any():
            go_left = z[every, np.maximum(self.feature[at], 0)] <= self.bound[at]
            at = np.where(inner, np.where(go_left, self.left[at], self.right[at]), at)
        return at

    def reached(self, leaf: np.ndarray) -> np.ndarray:
        """Rows in each node, from the leaves they end in; children come after their parent."""
        count = np.bincount(leaf, minlength=len(self.feature)).astype(float)
        for i in range(len(count) - 1, -1, -1):
            if self.feature[i] >= 0:
                count[i] = count[self.left[i]] + count[self.right[i]]
        return count


@dataclass
class Boosted:
    """A fitted model: log-odds of a case are ``base`` plus the values of the leaves."""

    base: float
    trees: list[Tree]
    losses: list[float]

    def margin(self, z: np.ndarray) -> np.ndarray:
        return self.base + sum((t.value[t.leaf(z)] for t in self.trees), np.zeros(len(z)))

    def gains(self, n_features: int) -> np.ndarray:
        """Total gain of the splits on each feature."""
        out = np.zeros(n_features)
        for t in self.trees:
            inner = t.feature >= 0
            np.add.at(out, t.feature[inner], t.gain[inner])
        return out


def bin_bounds(rows: Held | Spread, bins: int = BINS) -> np.ndarray:
    """Upper bounds of all bins but the last, per feature, that share the rows out evenly."""
    def cells(b: Block) -> np.ndarray:
        cell = lambda z: ((z / (1 + np.abs(z)) + 1) * (CELLS / 2)).astype(np.int64).clip(0, CELLS - 1)
        return np.array([np.bincount(cell(z), minlength=CELLS) for z in b["z"].T]).reshape(-1, CELLS)

    below = np.cumsum(rows.total(cells), 1)
    u = np.arange(1, CELLS + 1) * (2 / CELLS) - 1
    with np.errstate(divide="ignore"):
        upper = u / (1 - np.abs(u))
    cuts = [np.searchsorted(b, b[-1] * np.arange(1, bins) / bins) for b in below]
    return np.stack([upper[np.minimum(c, CELLS - 2)] for c in cuts]) if len(cuts) else np.empty((0, bins - 1))


def _draw(key: np.ndarray, salt: int) -> np.ndarray:
    """A number in [0, 1) for each row, from its key."""
    h = (key[:, 0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (key[:, 1].astype(np.uint64) + np.uint64(salt * 0x632BE59BD9B4E019 % 2**64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def _shrunk(g: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - l1, 0) if l1 else g


def _best_splits(hist: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, column and bin of the best split of each node; ``hist``: (sum, node, column, bin), with or without numbers of rows."""
    g, h, *n = hist[:, :, 0].sum(2)[:, :, None, None]
    gl, hl, *nl = np.cumsum(hist[..., :-1], 3)
    hr = h - hl
    allowed = np.minimum(hl, hr) >= s.min_hessian
    if n:
        allowed &= (nl[0] >= s.min_rows) & (nl[0] <= n[0] - s.min_rows)
    score = lambda g, h: _shrunk(g, s.l1)**2 / (h + s.l2)
    flat = np.where(allowed, score(gl, hl) + score(g - gl, hr), -np.inf).reshape(len(gl), -1)
    best = flat.argmax(1)
    return flat[np.arange(len(flat)), best] - score(g, h).ravel(), best // gl.shape[2], best % gl.shape[2]


def _leaf_by_leaf(nodes: list[dict], leaves: int) -> None:
    """Undo the splits that growing leaf by leaf, highest gain first, would not reach."""
    open_, kept = [(-nodes[0]["gain"], 0)] if nodes[0]["feature"] >= 0 else [], set()
    while open_ and len(kept) + 1 < leaves:
        _, i = heapq.heappop(open_)
        kept.add(i)
        for child in (nodes[i]["left"], nodes[i]["right"]):
            if nodes[child]["feature"] >= 0:
                heapq.heappush(open_, (-nodes[child]["gain"], child))
    for i, node in enumerate(nodes):
        if i not in kept:
            node["feature"] = -1


def _histogram(cells: np.ndarray, columns: np.ndarray, rows: np.ndarray, node: np.ndarray, count: int, values: Sequence[np.ndarray | None]) -> np.ndarray:
    """Sums of each of ``values`` (None: the number) over ``rows``, by node, column and bin; ``cells`` has a row per feature."""
    out = np.empty((len(values), count, len(columns), BINS))
    many = min(len(columns), max(1, COUNTED // max(1, len(rows))))
    start = node * BINS + np.arange(many)[:, None] * (count * BINS)
    repeated = [v if v is None else np.tile(v, many) for v in values]
    for first in range(0, len(columns), many):
        some = columns[first:first + many]
        place = cells[some].take(rows, 1).astype(np.int64)
        place += start[:len(some)]
        place = place.ravel()
        for total, v in zip(out, repeated):
            sums = np.bincount(place, v if v is None else v[:len(place)], len(some) * count * BINS)
            total[:, first:first + many] = sums.reshape(len(some), count, BINS).swapaxes(0, 1)
    return out


def _grow(rows: Held | Spread, s: Settings, columns: np.ndarray, bounds: np.ndarray) -> Tree:
    """One tree on the gradients ``g`` and ``h``; rows outside the sample have node -1."""
    nodes: list[dict] = [{"feature": -1}]
    level = [0]
    counted = s.min_rows > 1 or s.min_hessian < 1e-6  # else a side with enough second derivatives has a row
    for depth in range(s.depth + 1):
        first, count, last = level[0], len(level), depth == s.depth

        def sums(b: Block, first: int = first, count: int = count, last: bool = last) -> np.ndarray:
            here = np.flatnonzero(b["node"] >= first)
            node, values = b["node"][here] - first, [b["g"][here], b["h"][here]]
            if last:
                return np.stack([np.bincount(node, v, count) for v in values])
            return _histogram(b["cell"], columns, here, node, count, [*values, None] if counted else values)

        hist = rows.total(sums)
        g, h = (hist if last else hist[:, :, 0].sum(2))[:2]
        for i, value in zip(level, -s.rate * _shrunk(g, s.l1) / (h + s.l2)):
            nodes[i]["value"] = float(value)
        if last:
            break
        gain, column, cut = _best_splits(hist, s)
        split = np.flatnonzero(gain > max(s.min_gain, 1e-12))
        if not len(split):
            break
        feature, left = np.full(count, -1), np.zeros(count, np.int64)
        for k, i in enumerate(split.tolist()):
            feature[i], left[i] = columns[column[i]], len(nodes)
            nodes[level[i]] |= {"feature": int(feature[i]), "cut": int(cut[i]), "gain": float(gain[i]), "left": len(nodes), "right": len(nodes) + 1}
            nodes += [{"feature": -1}, {"feature": -1}]

        def move(b: Block, first: int = first, feature: np.ndarray = feature, left: np.ndarray = left, cut: np.ndarray = cut) -> None:
            here = np.flatnonzero(b["node"] >= first)
            node = b["node"][here] - first
            right = b["cell"][np.maximum(feature[node], 0), here] > cut[node]
            b["node"][here] = np.where(feature[node] >= 0, left[node] + right, -1)

        rows.apply(move)
        level = list(range(int(left[split[0]]), len(nodes)))
    if s.leaves:
        _leaf_by_leaf(nodes, s.leaves)
    # Nodes that are left over lose their place.
    order, queue = [], [0]
    while queue:
        i = queue.pop(0)
        order.append(i)
        if nodes[i]["feature"] >= 0:
            queue += [nodes[i]["left"], nodes[i]["right"]]
    place, kept = {i: k for k, i in enumerate(order)}, [nodes[i] for i in order]
    inner = [n["feature"] >= 0 for n in kept]
    child = lambda side: np.array([place[n[side]] if i else 0 for n, i in zip(kept, inner)])
    return Tree(np.array([n["feature"] for n in kept]), np.array([bounds[n["feature"], n["cut"]] if i else 0.0 for n, i in zip(kept, inner)]),
                child("left"), child("right"), np.array([0.0 if i else n["value"] for n, i in zip(kept, inner)]),
                np.array([n["gain"] if i else 0.0 for n, i in zip(kept, inner)]), np.zeros(len(kept)))


def fit_boosted(rows: Held | Spread, s: Settings, valid: Callable[[Block], np.ndarray] | None = None, patience: int = PATIENCE) -> Boosted:
    """Fit on all rows, or on those that ``valid`` doesn't mark.

    The marked rows choose the number of trees: the fit stops ``patience`` trees after
    their lowest mean log loss, and the later trees go.  Without a case or a
    control there is nothing to learn, and the model is its base value.
    """
    learns = (lambda b: ~valid(b)) if valid else (lambda b: np.ones(len(b["y"]), bool))
    cases, n, width = rows.total(lambda b: np.array([b["y"][learns(b)].sum(), learns(b).sum(), b["z"].shape[1] * (len(b["y"]) > 0)]))
    weight = 1.0 if s.case_weight is None or not 0 < cases < n else s.case_weight * (n - cases) / cases
    base = float(np.log((cases * weight + 0.5) / (n - cases + 0.5)))
    n_features = int(rows.total(lambda b: np.array([b["z"].shape[1], 1]))[0] / rows.total(lambda b: np.array([1]))[0])
    model = Boosted(base, [], [])
    if not 0 < cases < n or not n_features:
        return model
    bounds = bin_bounds(rows)

    def start(b: Block) -> None:
        b["cell"] = np.stack([np.searchsorted(c, z).astype(np.uint8) for c, z in zip(bounds, b["z"].T)])
        b["margin"] = np.full(len(b["y"]), base)

    rows.apply(start)
    for k in range(s.trees):
        rng = np.random.default_rng([s.seed, k])
        columns = np.sort(rng.choice(n_features, max(1, round(s.column_share * n_features)), replace=False))

        def gradients(b: Block, k: int = k) -> None:
            g, h = derivatives(b["margin"], b["y"], s)
            w = np.where(b["y"] == 1, weight, 1.0)
            b["g"], b["h"] = g * w, h * w
            b["node"] = np.where(learns(b) & (_draw(b["key"], s.seed * 100_003 + k) < s.row_share), 0, -1)

        rows.apply(gradients)
        tree = _grow(rows, s, columns, bounds)

        def add(b: Block, tree: Tree = tree) -> None:
            b["leaf"] = tree.leaf(b["z"])
            b["margin"] = b["margin"] + tree.value[b["leaf"]]

        def measure(b: Block, tree: Tree = tree) -> np.ndarray:
            marked = ~learns(b)
            return np.array([log_loss(b["margin"][marked], b["y"][marked]).sum(), marked.sum(), *tree.reached(b["leaf"][~marked])])

        rows.apply(add)
        loss, marked, *cover = rows.total(measure)
        tree.cover = np.array(cover)
        model.trees.append(tree)
        if marked:
            model.losses.append(loss / marked)
            if len(model.losses) - 1 - int(np.argmin(model.losses)) >= patience:
                break
    if model.losses:
        model.trees = model.trees[:int(np.argmin(model.losses)) + 1]
    return model


def shapley_values(model: Boosted, z: np.ndarray) -> tuple[np.ndarray, float]:
    """Exact Shapley values of every row and feature for the log-odds, and the worth of knowing nothing.

    With some features unknown a tree is worth its expected output: at a split on an
    unknown feature both sides count by their share of the training rows.  A leaf adds a product over the
    features on its path, so its Shapley values depend only on which of them let the row through;
    they are worked out once for every such set.
    """
    out, nothing = np.zeros(z.shape), model.base
    for t in model.trees:
        paths: list[tuple[int, dict[int, tuple[float, np.ndarray]]]] = [(0, {})]
        while paths:
            node, path = paths.pop()
            if t.feature[node] >= 0:
                f, right = int(t.feature[node]), z[:, t.feature[node]] > t.bound[node]
                share, passes = path.get(f, (1.0, np.ones(len(z), bool)))
                for child, way in ((t.left[node], ~right), (t.right[node], right)):
                    if t.cover[node] > 0:
                        paths.append((int(child), path | {f: (share * t.cover[child] / t.cover[node], passes & way)}))
                continue
            d = len(path)
            shares = np.array([share for share, _ in path.values()])
            nothing += t.value[node] * float(np.prod(shares))
            if not d:
                continue
            known = (np.arange(1 << d)[:, None] >> np.arange(d)) & 1  # which features let the row through
            worth = np.zeros((1 << d, d))
            for i in range(d):
                sizes = np.zeros((1 << d, d))  # by the number of other features known: their products added up
                sizes[:, 0] = 1
                for j in range(d):
                    if j != i:
                        sizes[:, 1:] = sizes[:, 1:] * shares[j] + sizes[:, :-1] * known[:, j:j + 1]
                        sizes[:, 0] *= shares[j]
                worth[:, i] = sizes @ [factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)] * (known[:, i] - shares[i])
            passed = sum(passes.astype(np.int64) << k for k, (_, passes) in enumerate(path.values()))
            out[:, list(path)] += t.value[node] * worth[passed]
    return out, nothing
