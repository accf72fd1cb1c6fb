"""Gradient-boosted regression trees for many short series, one model per series.

A per-office monthly series has a few dozen rows, and there are as many series as
offices. Spark groups the rows by series and hands each group to this small NumPy
learner through ``applyInPandas``, so all series train in parallel across executors;
no group ever holds more than one series' months.

The learner is squared-loss boosting of depth-limited trees with shrinkage, row
subsampling without replacement and per-tree column subsampling, seeded per series.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd


def _best_split(x: np.ndarray, r: np.ndarray, cols: np.ndarray):
    """Best (gain, feature, threshold) over candidate columns for residuals ``r``."""
    best = (0.0, -1, 0.0)
    total, n = r.sum(), len(r)
    for j in cols:
        order = np.argsort(x[:, j], kind="stable")
        xs, rs = x[order, j], r[order]
        left_sum = np.cumsum(rs)[:-1]
        left_n = np.arange(1, n)
        valid = xs[1:] > xs[:-1]
        if not valid.any():
            continue
        right_sum = total - left_sum
        gain = left_sum**2 / left_n + right_sum**2 / (n - left_n) - total**2 / n
        gain = np.where(valid, gain, -np.inf)
        k = int(np.argmax(gain))
        if gain[k] > best[0] + 1e-12:
            best = (float(gain[k]), int(j), float((xs[k] + xs[k + 1]) / 2.0))
    return best


def _grow(x, r, cols, depth):
    """A regression tree as nested tuples: ('leaf', value) or ('split', j, t, left, right)."""
    if depth == 0 or len(r) < 2:
        return ("leaf", float(r.mean()) if len(r) else 0.0)
    gain, j, t = _best_split(x, r, cols)
    if j < 0:
        return ("leaf", float(r.mean()))
    mask = x[:, j] <= t
    return (
        "split", j, t,
        _grow(x[mask], r[mask], cols, depth - 1),
        _grow(x[~mask], r[~mask], cols, depth - 1),
    )


def _predict_tree(tree, x: np.ndarray) -> np.ndarray:
    if tree[0] == "leaf":
        return np.full(len(x), tree[1])
    _, j, t, left, right = tree
    out = np.empty(len(x))
    mask = x[:, j] <= t
    out[mask] = _predict_tree(left, x[mask])
    out[~mask] = _predict_tree(right, x[~mask])
    return out


def fit_boosted(
    x_train: np.ndarray,
    y_train: np.ndarray,
    rounds: int = 200,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    row_share: float = 0.8,
    column_share: float = 0.8,
    seed: int = 42,
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit boosted trees on the training rows; the result predicts any rows."""
    rng = np.random.default_rng(seed)
    n, d = x_train.shape
    base = float(y_train.mean())
    fit = np.full(n, base)
    n_rows = max(1, int(round(row_share * n)))
    n_cols = max(1, int(round(column_share * d)))
    trees = []
    for _ in range(rounds):
        rows = rng.choice(n, size=n_rows, replace=False)
        cols = np.sort(rng.choice(d, size=n_cols, replace=False))
        trees.append(_grow(x_train[rows], (y_train - fit)[rows], cols, max_depth))
        fit += learning_rate * _predict_tree(trees[-1], x_train)

    def predict(x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), base)
        for tree in trees:
            out += learning_rate * _predict_tree(tree, x)
        return out

    return predict


def backtest_series(
    key: str,
    month: str,
    target: str,
    features: tuple[str, ...],
    rounds: int = 200,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    row_share: float = 0.8,
    column_share: float = 0.8,
    seed: int = 42,
):
    """A pandas function for ``applyInPandas``: one series in, its test predictions out.

    The group holds one series with a ``split`` column; the 'train' rows fit the model
    and each 'test' row gets ``actual`` and ``predicted`` (rounded half-even to whole
    units). A series with fewer than two rows yields nothing.
    """
    out_columns = [key, month, "actual", "predicted"]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(month)
        train = group[group["split"] == "train"]
        test = group[group["split"] == "test"]
        if train.empty or test.empty:
            return group.head(0).assign(actual=0.0, predicted=0.0)[out_columns].astype(
                {key: object, month: object}
            )
        predict = fit_boosted(
            train[list(features)].to_numpy(dtype=float),
            train[target].to_numpy(dtype=float),
            rounds=rounds,
            learning_rate=learning_rate,
            max_depth=max_depth,
            row_share=row_share,
            column_share=column_share,
            seed=seed,
        )
        return pd.DataFrame(
            {
                key: test[key].to_numpy(),
                month: test[month].to_numpy(),
                "actual": test[target].to_numpy(dtype=float),
                "predicted": np.rint(predict(test[list(features)].to_numpy(dtype=float))),
            }
        )

    return run
