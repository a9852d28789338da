"""NumPy routines for identifying the languages of a single text. Runs on Spark executors."""

import math
from collections.abc import Iterator

import numpy as np

ORDERS = 4
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# A text is modelled as a bag of segments, each assumed to be monolingual.
SEGMENT_CHARS = 32
_CHUNK_CHARS = 1024 * SEGMENT_CHARS
_ODD = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_MAX_STEPS = 200


def ngram_buckets(text: str, folding: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-gram hash buckets of each chunk, indexed by n-gram order and end position."""
    padded = f"{' ' * (ORDERS - 1)}{text} "
    for start in range(0, len(text) + 1, _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + ORDERS - 1]
        codes = folding.take(np.frombuffer(chunk.encode("utf-32-le"), np.uint32))
        hashes = np.empty((ORDERS, len(codes) - ORDERS + 1), np.uint32)
        state = np.uint32(0)
        for order in range(ORDERS):
            state = hashes[order] = (
                state ^ codes[ORDERS - 1 - order : len(codes) - order]
            ) * _ODD
        # Runs of digits and symbols are language-neutral, so keep only their first character.
        in_word = (codes[ORDERS - 1 :] != _SPACE) | (codes[ORDERS - 2 : -1] != _SPACE)
        yield hashes.compress(in_word, axis=1) >> np.uint32(32 - BUCKET_BITS)


def segment_scores(text: str, folding: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of each segment in each language.

    Every character appears in n-grams of all orders, so the orders are averaged rather than summed.
    """
    chunk_scores = []
    for buckets in ngram_buckets(text, folding):
        char_scores = sum(
            log_probs.take(order_buckets, axis=0) for order_buckets in buckets
        )
        chunk_scores.append(
            np.add.reduceat(char_scores, np.arange(0, len(char_scores), SEGMENT_CHARS))
        )
    return np.concatenate(chunk_scores, dtype=np.float64) / ORDERS


def fit_shares(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit language shares by expectation-maximisation; return them and their log-likelihood."""
    n_segments, n_languages = likelihoods.shape
    shares = np.full(n_languages, 1 / n_languages)
    for _ in range(_MAX_STEPS):
        prev = shares
        shares = shares * ((1 / (likelihoods @ shares)) @ likelihoods) / n_segments
        if np.abs(shares - prev).max() < 1e-4:
            break
    return shares, float(np.log(likelihoods @ shares).sum())


def select_languages(scores: np.ndarray, penalty: float) -> list[tuple[int, float]]:
    """Return a text's ``(language index, share)`` pairs in descending order of share.

    Uses greedy forward selection, trying languages in order of their share in the full mixture. A
    language is added if it raises the log-likelihood by more than ``penalty`` plus the Bayesian
    information criterion (BIC) penalty.
    """
    likelihoods = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -100))
    full_shares, max_loglik = fit_shares(likelihoods)
    primary, *candidates = np.argsort(-full_shares, kind="stable").tolist()
    min_gain = penalty + math.log(len(scores)) / 2
    selected = [primary]
    shares = [1.0]
    loglik = float(np.log(likelihoods[:, primary]).sum())
    for language in candidates:
        if max_loglik - loglik <= min_gain:
            break
        new_shares, new_loglik = fit_shares(likelihoods[:, [*selected, language]])
        if new_loglik - loglik > min_gain:
            selected = [*selected, language]
            shares = new_shares.tolist()
            loglik = new_loglik
    return sorted(zip(selected, shares), key=lambda pair: (-pair[1], pair[0]))


def selection_confidence(scores: np.ndarray, selected: list[int]) -> float:
    """Return the posterior probability that the text's single best language is in ``selected``."""
    total_scores = scores.sum(axis=0)
    odds = np.exp(total_scores - total_scores.max())
    return float(odds[selected].sum() / odds.sum())
