"""Single-node reference implementations of logic that SQL cannot express, for small inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from swipelake.operators.features import MODEL_FEATURES
from swipelake.queries import sql_parts as sql
from tests.comparison import connect

FEATURES = list(MODEL_FEATURES)


def load(
    data_dir: str, source: str = "card_transactions", by: str = "trans_id"
) -> pd.DataFrame:
    """Load a table with features computed by DuckDB, sorted and indexed by ``by``."""
    with connect(data_dir) as connection:
        df = (
            connection.sql(f"SELECT * FROM {sql.with_features_and_bands(source)}")
            .df()
            .set_index(by)
            .sort_index()
        )
    df = df.astype(dict.fromkeys([*FEATURES, "is_fraud"], float))
    return df.assign(
        month=df.ts.dt.strftime("%Y-%m"),
        fraud=df.is_fraud == 1,
        labelled=df.is_fraud.isin([0, 1]),
        complete=np.isfinite(df[FEATURES]).all(axis=1),
    )


def logistic_scores(
    train: pd.DataFrame, test: pd.DataFrame, penalty: float = 0.005
) -> pd.Series:
    """Fit an L2-regularised logistic regression with Newton's method and score ``test``."""
    train = train[train.complete & train.labelled]
    mean = train[FEATURES].mean()
    std = train[FEATURES].std().replace(0, np.inf)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(df)), (df[FEATURES] - mean) / std])

    x_train = build_design_matrix(train)
    weights = np.zeros(len(FEATURES) + 1)
    ridge = np.diag([0.0] + [2 * penalty] * len(FEATURES))
    for _ in range(300):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (probs - train.fraud) / len(train) + ridge @ weights
        hessian = (x_train.T * probs * (1 - probs)) @ x_train / len(train) + ridge
        weights -= 0.2 * np.linalg.solve(hessian, gradient)
    scorable = test[test.complete]
    margins = np.clip(build_design_matrix(scorable) @ weights, -700, 700)
    return pd.Series(1 / (1 + np.exp(-margins)), scorable.index).reindex(test.index)


def roc_auc(scores: pd.Series, df: pd.DataFrame) -> float:
    """Compute ROC AUC by comparing all fraud/non-fraud score pairs, counting ties as half."""
    positives = scores[df.is_fraud == 1].to_numpy()
    negatives = scores[df.is_fraud == 0].to_numpy()
    return (positives[:, None] > negatives).mean() + (
        positives[:, None] == negatives
    ).mean() / 2


def average_precision(scores: pd.Series, df: pd.DataFrame) -> float:
    """Compute average precision, using each fraudulent row's score as a threshold."""
    return np.mean(
        [df.fraud[scores >= threshold].mean() for threshold in scores[df.fraud]]
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each centroid, ordered by cluster label."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_inertia(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest k-means inertia (sum of squared distances) across random restarts."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(200):
        centroids = rng.choice(points, n_clusters, replace=False)
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for _ in range(25):
            distances = squared_distances(points, distances.argmin(axis=1))
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


def compute_pagerank(
    df: pd.DataFrame, damping: float = 0.85
) -> dict[tuple[str, str], tuple]:
    """Return each node's degree and personalised PageRank, using the full transition matrix."""
    df = df.dropna(subset=["cc_num", "merchant"])
    cards = [("card", str(cc_num)) for cc_num in df.cc_num]
    merchants = [("merchant", name) for name in df.merchant]
    index = {node: i for i, node in enumerate(sorted({*cards, *merchants}))}
    adjacency = np.zeros((len(index), len(index)))
    restart = np.zeros(len(index))
    for card, merchant, is_fraud in zip(cards, merchants, df.fraud):
        adjacency[index[card], index[merchant]] = adjacency[
            index[merchant], index[card]
        ] = 1
        restart[index[card]] = max(restart[index[card]], is_fraud)
    degrees = adjacency.sum(axis=0)
    system = np.eye(len(index)) - damping * adjacency / degrees
    ranks = np.linalg.solve(system, (1 - damping) * restart / restart.sum())
    return {node: (int(degrees[i]), float(ranks[i])) for node, i in index.items()}
