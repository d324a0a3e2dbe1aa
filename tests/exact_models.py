"""Brute-force, single-machine reference implementations of the models and metrics, used to verify Spark results."""

import numpy as np
import pyarrow.parquet as pq

from tallyhouse.census.records import CATEGORY_COLUMNS, NUMERIC_COLUMNS


def read_records(path):
    """Read census or intake records as dicts, trimming spaces from string values."""
    return [
        {
            name: value.strip(" ") if isinstance(value, str) else value
            for name, value in record.items()
        }
        for record in pq.read_table(path).to_pylist()
    ]


def is_complete(record):
    return all(record[name] is not None for name in NUMERIC_COLUMNS)


def filter_usable(records):
    return [
        record
        for record in records
        if is_complete(record) and record["income"] is not None
    ]


def get_labels(records):
    return np.array([record["income"] == ">50K" for record in records], dtype=float)


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


class ExactLogistic:
    """Logistic regression on scaled features, minimising L2-regularised mean log loss with Newton's method."""

    def __init__(self, matrix, labels, penalty=0.01):
        self.std = np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0, ddof=1), 0)
        design = self._design(matrix)
        penalties = np.append(np.full(matrix.shape[1], penalty), 0)
        self.weights = np.zeros(design.shape[1])
        for _ in range(25):
            probs = sigmoid(design @ self.weights)
            gradient = (
                design.T @ (probs - labels) / len(labels) + penalties * self.weights
            )
            hessian = (design.T * (probs * (1 - probs))) @ design / len(
                labels
            ) + np.diag(penalties)
            self.weights -= np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-10

    def _design(self, matrix):
        scaled = np.divide(
            matrix, self.std, out=np.zeros_like(matrix), where=self.std > 0
        )
        return np.column_stack([scaled, np.ones(len(matrix))])

    def probabilities(self, matrix):
        return sigmoid(self._design(matrix) @ self.weights)


class ExactIncomeModel:
    """``ExactLogistic`` fitted on the one-hot encoded categories and numeric features of census records."""

    def __init__(self, records, penalty=0.01):
        categories = {
            (name, record[name])
            for record in records
            for name in CATEGORY_COLUMNS
            if record[name] is not None
        }
        self.features = [
            *sorted(categories),
            *((name, None) for name in NUMERIC_COLUMNS),
        ]
        self.fit = ExactLogistic(self._matrix(records), get_labels(records), penalty)

    def _matrix(self, records):
        feature_rows = [
            [
                row[name] if value is None else row[name] == value
                for name, value in self.features
            ]
            for row in records
        ]
        return np.array(feature_rows, dtype=float)

    def probabilities(self, records):
        return self.fit.probabilities(self._matrix(records))

    def unknown(self, record):
        return sum(
            (name, record[name]) not in self.features for name in CATEGORY_COLUMNS
        )


def roc_auc(scores, labels):
    """Compute ROC AUC as the fraction of all positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def pr_auc(scores, labels):
    """Compute the area under the precision-recall curve by evaluating every threshold."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    labels_by_threshold = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    recall = [0, *(subset.sum() / labels.sum() for subset in labels_by_threshold)]
    precision = [
        labels_by_threshold[0].mean(),
        *(subset.mean() for subset in labels_by_threshold),
    ]
    return np.trapezoid(precision, recall)
