"""Naive reference implementations for verifying job logic that cannot be expressed in SQL."""

import json
import math
import re

import numpy as np
import pandas as pd

from riskloom.schema import CATEGORICAL_FEATURES, FEATURES, CONTINUOUS_FEATURES

INVALID = object()


def parse_json(payload):
    """Parse strict JSON, returning None if the payload is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(payload, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None


def as_number(value):
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    ):
        value = float(value)
    if isinstance(value, (bool, float)) and math.isfinite(value):
        return float(value)
    return None if value is None else INVALID


def records(payload):
    """Yield the 1-based position and feature values of each record in the payload."""
    body = parse_json(payload)
    for position, element in enumerate(
        body if isinstance(body, list) else [body], start=1
    ):
        if isinstance(element, dict):
            values = [as_number(element.get(name)) for name in FEATURES]
            yield position, *[None if value is INVALID else value for value in values]


def validate(payload) -> tuple[str, str | None, dict | None]:
    """Validate a payload and return (outcome, first failing field, accepted record)."""
    body = parse_json(payload)
    if not isinstance(body, dict):
        return "not_object", None, None
    if missing_fields := [name for name in FEATURES if name not in body]:
        return "missing_field", missing_fields[0], None
    record = {name: as_number(body[name]) for name in FEATURES}
    if invalid_fields := [name for name in FEATURES if record[name] is INVALID]:
        return "bad_value", invalid_fields[0], None
    return "accepted", None, record


def saved_model_probability(model, record: dict) -> float:
    def impute(term):
        return (
            term["fill"] if record[term["feature"]] is None else record[term["feature"]]
        )

    margin = model.intercept
    for term in model.measure_terms:
        margin += term["weight"] * (impute(term) - term["mean"]) / term["std"]
    for term in model.code_terms:
        margin += sum(
            level["weight"] for level in term["levels"] if level["code"] == impute(term)
        )
    return float(sigmoid(margin))


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def design_matrix(train_df: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    """Impute, scale and one-hot encode ``df`` using ``train_df`` statistics, and add an intercept."""
    columns = {"intercept": pd.Series(1.0, df.index)}
    for name in CONTINUOUS_FEATURES:
        if train_df[name].notna().any():
            median = train_df[name].median()
            imputed = train_df[name].fillna(median)
            std = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
            columns[name] = (df[name].fillna(median) - imputed.mean()) / std
    for name in CATEGORICAL_FEATURES:
        for level in sorted(train_df[name].dropna().unique()):
            is_level = df[name].fillna(train_df[name].mode().min()) == level
            columns[f"{name}_{level + 0:g}"] = is_level.astype(float)
    return pd.DataFrame(columns)


def logistic_objective(matrix: pd.DataFrame, labels, weights: pd.Series) -> float:
    margins = matrix @ weights
    loss = np.logaddexp(0, margins) - labels * margins
    return loss.sum() + (weights.drop("intercept") ** 2).sum() / 2


def fit_logistic_weights(matrix: pd.DataFrame, labels) -> pd.Series:
    """Fit weights by minimizing the L2-regularized log loss with Newton's method."""
    x = matrix.to_numpy()
    weights = np.zeros(matrix.shape[1])
    penalty = np.diag(matrix.columns != "intercept").astype(float)
    for _ in range(25):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - np.asarray(labels, float)) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, gradient)
    return pd.Series(weights, matrix.columns)


def logistic_scores(train_df: pd.DataFrame, df: pd.DataFrame) -> pd.Series:
    weights = fit_logistic_weights(
        design_matrix(train_df, train_df), train_df.target > 0
    )
    return sigmoid(design_matrix(train_df, df) @ weights)


def roc_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    if labels.all() or not labels.any():
        return None
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
