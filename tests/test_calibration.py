"""Calibrated probabilities against pooling of adjacent violators written out."""

from __future__ import annotations

import numpy as np
import pytest
from contentscope.plans.models import calibrated_decline_probability

from table_checks import data_root


def pooled(rates: list[tuple[float, int, int]]) -> tuple[list[float], list[float]]:
    """Corner points of the best non-decreasing fit to (score, positives, rows) in order of score."""
    blocks: list[list[float]] = []
    for score, positives, n in rates:
        blocks.append([positives, n, score, score])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            positives, n, _, last = blocks.pop()
            blocks[-1][:2] = blocks[-1][0] + positives, blocks[-1][1] + n
            blocks[-1][3] = last
    return [x for b in blocks for x in b[2:]], [b[0] / b[1] for b in blocks for _ in b[2:]]


def test_each_fold_is_calibrated_on_the_others(spark):
    pages = calibrated_decline_probability(spark, data_root("sf0.001")).toPandas()
    assert list(pages.columns) == ["content_id", "client_id", "is_declining_label", "fold", "probability", "calibrated_probability"]
    for fold, own in pages.groupby("fold"):
        others = pages[pages.fold != fold].groupby("probability").is_declining_label.agg(["sum", "count"])
        scores, rates = pooled(list(others.itertuples()))
        assert own.calibrated_probability.to_numpy() == pytest.approx(np.interp(own.probability, scores, rates), abs=1e-12)
