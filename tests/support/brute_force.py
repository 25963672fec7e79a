"""Naive Python reference implementation of the text model, for results SQL cannot express."""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np


def tokenize_clean_doc(clean_doc: str) -> list[str]:
    """Split a cleaned document into words."""
    return re.findall("[a-z]+", clean_doc)


def tokenize_review(title: str | None, text: str | None) -> list[str]:
    """Lowercase a raw review, strip HTML tags and split it into words."""
    return tokenize_clean_doc(
        re.sub("<[^>]+>", " ", f"{title or ''} {text or ''}".lower())
    )


def is_valid_review(title: str | None, text: str | None) -> bool:
    """Return whether a review is valid for scoring."""
    has_valid_length = (
        bool(text and text.strip()) and len(text) <= 5000 and len(title or "") <= 500
    )
    return has_valid_length and bool(tokenize_review(title, text))


def count_terms(words: Sequence[str], pairs: bool) -> Counter:
    """Count unigrams, plus bigrams if ``pairs`` is set, ignoring single-character words."""
    tokens = [word for word in words if len(word) > 1]
    return Counter(
        tokens + ([" ".join(bigram) for bigram in pairwise(tokens)] if pairs else [])
    )


def fit_idf(
    documents: Sequence[Sequence[str]], pairs: bool, cap: int
) -> dict[str, float]:
    """Return smoothed IDF for the ``cap`` most frequent terms found in at least two documents."""
    term_freq, doc_freq = Counter(), Counter()
    for words in documents:
        counts = count_terms(words, pairs)
        term_freq.update(counts)
        doc_freq.update(counts.keys())
    ranked = sorted(
        (term for term in term_freq if doc_freq[term] > 1),
        key=lambda t: (-term_freq[t], t),
    )
    return {
        term: 1 + math.log((1 + len(documents)) / (1 + doc_freq[term]))
        for term in ranked[:cap]
    }


def design_matrix(
    documents: Sequence[Sequence[str]], idf: Mapping[str, float]
) -> np.ndarray:
    """Build a dense TF-IDF matrix with L2-normalised rows and columns in ``idf`` order."""
    term_index = {term: index for index, term in enumerate(idf)}
    matrix = np.zeros((len(documents), len(idf)))
    for row, words in zip(matrix, documents):
        for term, count in count_terms(words, pairs=True).items():
            if term in idf:
                row[term_index[term]] = (1 + math.log(count)) * idf[term]
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that give both classes the same total weight."""
    return len(labels) / (2 * np.bincount(labels)[labels])


def predict_probabilities(
    matrix: np.ndarray, coef: np.ndarray, intercept: float
) -> np.ndarray:
    """Return the probability of class 1 for each row."""
    return 1 / (1 + np.exp(-(matrix @ coef + intercept)))


def objective(matrix, labels, weights, coef, intercept) -> float:
    """Return the weighted log-loss plus half the squared L2 norm of the coefficients."""
    margins = matrix @ coef + intercept
    return coef @ coef / 2 + weights @ (np.logaddexp(0, margins) - labels * margins)


def fit_exact_logistic(matrix, labels, weights) -> tuple[np.ndarray, float]:
    """Minimise ``objective`` using Newton's method with one dual variable per row."""
    n_samples = len(labels)
    gram = matrix @ matrix.T
    dual, intercept = np.zeros(n_samples), 0.0
    for _ in range(12):
        margins = gram @ dual + intercept
        probs = 1 / (1 + np.exp(-margins))
        variance = probs * (1 - probs)
        ones = np.ones((n_samples, 1))
        system = np.block(
            [[gram + np.diag(1 / (weights * variance)), ones], [ones.T, 0]]
        )
        solution = np.linalg.solve(
            system, np.append(margins + (labels - probs) / variance, 0)
        )
        dual, intercept = solution[:-1], solution[-1]
    return matrix.T @ dual, intercept


def logistic_scores(
    train, labels, test, pairs: bool, cap: int, c=1.0, balanced=True
) -> np.ndarray:
    """Fit vocabulary and model on the training documents, and score the test documents."""
    labels = np.asarray(labels)
    idf = fit_idf(train, pairs, cap)
    weights = c * (balanced_weights(labels) if balanced else np.ones(len(labels)))
    coef, intercept = fit_exact_logistic(design_matrix(train, idf), labels, weights)
    return predict_probabilities(design_matrix(test, idf), coef, intercept)


def pairwise_concordance(
    scores: Sequence[float], is_positive: Sequence[bool]
) -> np.ndarray:
    """Compare each positive-negative pair: 1 if the positive scores higher, 0.5 if tied, else 0."""
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, dtype=bool)
    return (
        np.sign(scores[is_positive][:, None] - scores[~is_positive][None, :]) + 1
    ) / 2


def roc_auc(scores: Sequence[float], is_positive: Sequence[bool]) -> float:
    """Compute ROC AUC as the mean pairwise concordance."""
    return float(pairwise_concordance(scores, is_positive).mean())
