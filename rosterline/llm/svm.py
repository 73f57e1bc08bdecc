"""Character n-gram features and a linear support vector machine, for use inside tasks."""

from __future__ import annotations

import numpy as np

_FEATURE_BITS = 13
NUM_FEATURES = 1 << _FEATURE_BITS

_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PENALTY = 4.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.02


def features(text: str) -> np.ndarray:
    """A unit vector of the square roots of how often each hashed run of one to three characters occurs.

    Case is ignored, and digits and most ASCII punctuation count as a space between words.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_in_word = codes >= ord("a")
    codes = np.where(is_in_word, codes, ord(" "))[
        is_in_word | np.append(True, is_in_word[:-1])
    ]
    counts = np.zeros(NUM_FEATURES, np.int64)
    grams = np.ones(len(codes) + 1, np.uint32)
    for skipped in range(_MAX_NGRAM_LENGTH):
        grams = (grams[:-1] + codes[skipped:]) * _HASH_MULTIPLIER
        counts += np.bincount(grams >> (32 - _FEATURE_BITS), minlength=NUM_FEATURES)
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def fit(examples: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The weights that separate rows of sign +1 from those of sign -1 with the least regularised hinge loss.

    This is dual coordinate descent (Hsieh and others, 2008), for a bounded number of sweeps. There is no bias
    term, so that a text unlike either side gets a margin near 0.
    """
    weights = np.zeros(examples.shape[1], np.float32)
    duals = [0.0] * len(signs)
    random = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for row in random.permutation(len(signs)).tolist():
            sign = int(signs[row])
            dual = min(
                max(duals[row] + 1 - sign * float(examples[row] @ weights), 0.0),
                _PENALTY,
            )
            if step := dual - duals[row]:
                weights += step * sign * examples[row]
                duals[row], largest_step = dual, max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return weights
