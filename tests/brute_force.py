"""Reference implementations in plain Python and NumPy. These are not designed to scale."""

import csv
import hashlib
import io
import math
import re

import numpy as np
import pyarrow.parquet as pq

DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
WHITESPACE = " \t\n\v\f\r"


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_csv_rows(text: str | None) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text or "", newline="")) if row]


def number(text: str) -> float | None:
    text = text.strip(WHITESPACE)
    return (
        float(text)
        if DECIMAL_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def is_valid_vector(vector, width: int) -> bool:
    finite_values = [
        value for value in vector or () if value is not None and math.isfinite(value)
    ]
    return vector is not None and len(vector) == len(finite_values) == width


def is_in_test_split(key) -> bool:
    return hashlib.md5(f"42:{key}".encode()).hexdigest()[0] in "0123"


def tokenize_text(text: str | None) -> list[str]:
    if not text:
        return [""]
    stripped = text.lower().rstrip(WHITESPACE)
    return re.split(f"[{WHITESPACE}]", stripped) if stripped else []


def load_design_matrix(data_dir: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the row IDs, features and labels of the valid design rows, sorted by row ID."""
    rows = sorted(
        read_table_rows(data_dir, "design_rows"), key=lambda row: row["row_id"]
    )
    rows = [
        row
        for row in rows
        if is_valid_vector(row["features"], 55) and is_valid_vector([row["label"]], 1)
    ]
    row_ids, features, labels = zip(*(row.values() for row in rows))
    return list(row_ids), np.array(features), np.array(labels)


def ridge(
    features: np.ndarray, labels: np.ndarray, reg_param: float = 0.0
) -> np.ndarray:
    num_features = features.shape[1]
    augmented_features = np.vstack(
        [features, math.sqrt(reg_param) * np.eye(num_features)]
    )
    return np.linalg.lstsq(
        augmented_features, np.append(labels, np.zeros(num_features))
    )[0]


def descend(
    features, labels, weights, *, loss, penalty, rate, steps, batch_size
) -> np.ndarray:
    weights = np.array(weights, dtype=float)
    batch_starts = range(0, len(labels), batch_size)
    for step in range(steps):
        batch = slice(
            batch_starts[step % len(batch_starts)],
            batch_starts[step % len(batch_starts)] + batch_size,
        )
        residuals = features[batch] @ weights - labels[batch]
        loss_grads = 2 * residuals if loss == "MSE" else np.sign(residuals)
        penalty_grad = {"none": 0, "l1": np.sign(weights), "l2": 2 * weights}[penalty]
        weights = weights - rate * (
            loss_grads @ features[batch] / len(loss_grads) + penalty_grad
        )
    return weights


def estimate_min_mae(features: np.ndarray, labels: np.ndarray) -> float:
    """Approximate the minimum mean absolute error using iteratively reweighted least squares."""
    sqrt_weights = np.ones(len(labels))
    for _ in range(200):
        errors = np.abs(
            features @ ridge(features * sqrt_weights[:, None], labels * sqrt_weights)
            - labels
        )
        sqrt_weights = np.maximum(errors, 1e-7) ** -0.5
    return errors.mean()


def auc(scores, labels) -> float | None:
    scores = np.array(scores)
    labels = np.array(labels)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((signs.mean() + 1) / 2) if signs.size else None
