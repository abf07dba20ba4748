"""Which features the ordinal models give a weight."""

from __future__ import annotations

import numpy as np

from contentlens.llm.ordinal import fit_grades


def _model(rated: int):
    """A tenth of the texts has the higher grade; 1 in 100 of those, and no other text, holds word 7."""
    grades = (np.arange(rated) % 10 == 0).astype(float)
    rare = np.flatnonzero(grades)[::100]
    noise = np.random.default_rng(5).integers(100, 300, rated)  # one word of no meaning in every text
    rows = np.concatenate([rare, np.arange(rated)])
    features = np.concatenate([np.full(len(rare), 7), noise])
    return fit_grades(rows, features, np.ones(len(rows)), grades, density=False)


def test_a_rare_word_that_tells_grades_apart_gets_a_weight():
    weights = _model(8000).weights
    assert weights[7] > 1
    assert len(weights) <= 2, "words of no meaning stay out"


def test_one_text_does_not_prove_a_word():
    assert 7 not in _model(1000).weights
