"""Brute-force reference implementations used to verify the distributed ones."""

import numpy as np
import pandas as pd


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    pos_scores = scores[labels == 1, None]
    neg_scores = scores[labels == 0]
    return float(np.mean((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2))


def sigmoid(log_odds):
    return (1 + np.tanh(np.asarray(log_odds) / 2)) / 2


def impute_and_scale(train_df: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    train_df, df = train_df.astype(float), df.astype(float)
    medians = pd.Series(
        {name: c.median() if c.count() else 0.0 for name, c in train_df.items()}
    )
    imputed_df = train_df.fillna(medians)
    stddevs = imputed_df.std(ddof=0).where(imputed_df.nunique() > 1, 1)
    return (df.fillna(medians) - imputed_df.mean()) / stddevs


def balanced_weights(labels) -> np.ndarray:
    labels = np.asarray(labels)
    return np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))


def logistic_objective(x, labels, weights, intercept: float, alpha: float) -> float:
    margin = x @ weights + intercept
    losses = np.logaddexp(0, margin) - labels * margin
    return float(
        np.mean(balanced_weights(labels) * losses) + alpha * np.abs(weights).sum()
    )


def fit_logistic(x, labels, alpha: float) -> tuple[np.ndarray, float]:
    """Fit L1 logistic regression by proximal gradient descent; return the weights and intercept."""
    sample_weights = balanced_weights(labels) / len(labels)
    weights = np.zeros(x.shape[1])
    intercept = 0.0
    step_size = 0.5
    for _ in range(5000):
        error = sample_weights * (sigmoid(x @ weights + intercept) - labels)
        weights = weights - step_size * x.T @ error
        intercept = intercept - step_size * error.sum()
        weights = np.sign(weights) * (np.abs(weights) - step_size * alpha).clip(0)
    return weights, intercept


def min_logistic_objective(x, labels, alpha: float) -> float:
    return logistic_objective(x, labels, *fit_logistic(x, labels, alpha), alpha)


def calibration_gradient(labels, scores, probabilities) -> np.ndarray:
    """Return the cross-entropy gradient against Platt's smoothed targets, zero only at the optimum."""
    labels = np.asarray(labels)
    num_pos = (labels == 1).sum()
    num_neg = (labels == 0).sum()
    error = probabilities - np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
    )
    return np.array([np.mean(error * scores), np.mean(error)])


def find_leaf(tree: np.ndarray, row) -> int:
    node = 0
    while tree[node]["feature"] >= 0:
        branch = (
            "low" if row[tree[node]["feature"]] <= tree[node]["threshold"] else "high"
        )
        node = tree[node][branch]
    return node
