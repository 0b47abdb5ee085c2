"""Simple, unoptimized reference implementations for verifying the library's results."""

import csv
import hashlib
import io
import json
import re
from pathlib import Path

import numpy as np

from tonewatch.model.forest import LEAF, Forest


def auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of (toxic, normal) pairs ranked correctly; ties count 0.5."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean((np.sign(score_diffs) + 1) / 2))


def text_digest(text: str) -> int:
    """Return the hash that determines a text's train/test split and fold."""
    return int(hashlib.md5(f"42:{text}".encode()).hexdigest()[:8], 16)


def is_training_text(text: str) -> bool:
    """Return whether a text belongs to the training split."""
    return text_digest(text) % 10_000 < 8000


def extract_words(text: str, stop_words) -> list[str]:
    """Split lowercased text on ASCII whitespace, dropping empty tokens and stop words."""
    return [
        word
        for word in re.split("[ \t-\r]", text.lower())
        if word and word not in stop_words
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_body(body: str | None) -> tuple[str, str | None]:
    """Parse a JSON request body into (status, text)."""
    try:
        value = json.loads(body or "", parse_constant=_reject_json_constant)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return "not_an_object", None
    return (
        ("ok", value["text"])
        if isinstance(value.get("text"), str)
        else ("bad_text", None)
    )


def parse_csv_records(text: str) -> list[tuple]:
    """Parse CSV text into (content, label, status) records with the standard library reader."""
    rows = [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]
    records = []
    for fields in rows[1:]:
        if len(fields) != 2:
            records.append((None, None, "bad_shape"))
            continue
        content = fields[0] or None
        label = {"0": 0, "1": 1}.get(fields[1])
        errors = {"missing_content": not content, "missing_label": not fields[1]}
        errors["bad_label"] = label is None
        records.append((content, label, next(filter(errors.get, errors), "ok")))
    return records


def read_csv_folder(folder: Path) -> list[tuple]:
    """Read (content, label) records from the CSV files in a folder, in filename order."""
    texts = [path.read_bytes().decode() for path in sorted(folder.glob("*.csv"))]
    assert all(text.startswith("Content,Label\n") for text in texts)
    return [record[:2] for text in texts for record in parse_csv_records(text)]


def path(forest: Forest, root: int, features: np.ndarray) -> list[int]:
    """Return the decision path of a dense feature vector through one tree."""
    nodes = [root]
    while (slot := forest.slot[node := nodes[-1]]) != LEAF:
        goes_left = features[slot] <= forest.threshold[node]
        nodes.append(forest.left[node] if goes_left else forest.right[node])
    return nodes


def fit_logistic_regression(
    x: np.ndarray, targets: np.ndarray, reg_param: float = 0
) -> tuple[np.ndarray, float]:
    """Return the fitted coefficients (unpenalized intercept last) and the minimized objective."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1] - 1, reg_param), 0)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        gradient = x.T @ (probs - targets) / len(x) + penalty * weights
        hessian = (x.T * probs * (1 - probs)) @ x / len(x) + np.diag(penalty)
        weights -= np.linalg.solve(hessian, gradient)
    margins = x @ weights
    loss = np.mean(np.logaddexp(0, margins) - targets * margins)
    return weights, float(loss + penalty @ weights**2 / 2)
