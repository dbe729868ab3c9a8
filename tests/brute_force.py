"""Brute-force reference implementations of KNN imputation and logistic regression, on key-indexed pandas DataFrames."""

from __future__ import annotations

import numpy as np
import pandas as pd


def nearest(
    points: np.ndarray,
    keys: np.ndarray,
    query_point: np.ndarray,
    eligible_mask: np.ndarray,
    k: int,
):
    """Return the indices and distances of the ``k`` nearest eligible rows, using an exhaustive search."""
    squared_diffs = (points - query_point) ** 2
    shared_dims = (~np.isnan(squared_diffs)).sum(axis=1)
    candidates = np.flatnonzero(eligible_mask & (shared_dims > 0))
    distances = np.sqrt(
        points.shape[1]
        / shared_dims[candidates]
        * np.nansum(squared_diffs[candidates], axis=1)
    )
    top_k = np.lexsort((keys[candidates], distances.round(9)))[:k]
    return candidates[top_k], distances[top_k]


def knn_fills(
    df: pd.DataFrame, feature: str, k: int = 5, candidate_keys: pd.Series | None = None
) -> pd.DataFrame:
    """Return the donors, distances and fill for each missing value, optionally searching only ``candidate_keys``."""
    categories = {
        name: sorted(df[name].dropna().unique())
        for name in df
        if df[name].dtype == object
    }
    encoded = df.assign(
        **{
            name: df[name].map({c: i for i, c in enumerate(cs)})
            for name, cs in categories.items()
        }
    )
    points = (
        (encoded - encoded.mean()) / encoded.std(ddof=0).where(encoded.nunique() > 1, 1)
    ).to_numpy(float)
    targets = encoded[feature].to_numpy(float)
    keys = df.index.to_numpy()
    results = {}
    mean = encoded[feature].mean()
    for row in np.flatnonzero(np.isnan(targets)):
        candidates = (
            np.arange(len(keys))
            if candidate_keys is None
            else np.searchsorted(keys, candidate_keys[keys[row]])
        )
        top_k, distances = nearest(
            points[candidates],
            keys[candidates],
            points[row],
            ~np.isnan(targets[candidates]),
            k,
        )
        donors, fill = candidates[top_k], mean
        if len(donors):
            fill = np.average(
                targets[donors],
                weights=distances == 0 if 0 in distances else 1 / distances,
            )
        if feature in categories:
            fill = (
                None if np.isnan(fill) else categories[feature][round(round(fill, 11))]
            )
        results[keys[row]] = (list(keys[donors]), distances, fill)
    return pd.DataFrame.from_dict(
        results, orient="index", columns=["donors", "distances", "fill"]
    )


def design_matrix(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Impute, standardize and one-hot encode ``df`` using training statistics, and prepend an intercept column."""
    columns = [np.ones(len(df))]
    for name, values in train_df.dropna(axis=1, how="all").items():
        if values.dtype == object:
            imputed = df[name].fillna(values.mode()[0])
            columns += [
                imputed == category for category in sorted(values.dropna().unique())
            ]
        else:
            imputed = values.fillna(values.median())
            scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
            columns.append((df[name].fillna(values.median()) - imputed.mean()) / scale)
    return np.column_stack(columns).astype(float)


def predict_balanced_logistic(
    train_df: pd.DataFrame, labels: np.ndarray, test_df: pd.DataFrame | None = None
) -> np.ndarray:
    """Fit with dense Newton steps and return predicted probabilities for ``test_df`` (default: the training rows)."""
    design = design_matrix(train_df, train_df)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ coefficients
        )
    return (
        probs
        if test_df is None
        else 1 / (1 + np.exp(-design_matrix(train_df, test_df) @ coefficients))
    )
