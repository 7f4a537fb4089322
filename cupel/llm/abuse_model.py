"""Score text for abuse using lexicon matches and their surrounding context.

Each match is weighted by its term and edit distance. The context window then distinguishes use from
mention: quotation marks and reported speech lower the weight, and second-person words raise it. A
logistic model converts the total weight, density and peak concentration of matches into a score.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cupel.llm.fuzzy_lexicon import FuzzyLexicon

# Masking symbols (*, @, $) between letters are treated as part of the word.
WORD_PATTERN = re.compile(r"\w+(?:[*@$]\w+)*")

# Matches a quoted passage within a single line, or a block quote line starting with ">".
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,400}"|[“„][^“”\n]{1,400}[”“]|«[^»\n]{1,400}»|^[ \t]*>.*', re.MULTILINE
)
# Words that signal reported speech or the mention of a word, in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes called calling quoted quote word term slur
    sagte schrieb nannte wort dit écrit appelé mot dijo escribió llamó palabra""".split()
)
# Words that address the reader, in the same languages.
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein deine bist tu toi vous eres usted".split()
)

_CONTEXT_WORDS = 5
_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.4, 2.0
_DENSITY_WINDOW_WORDS = 100

# Logistic coefficients before training: intercept, total weight, density and peak concentration.
PRIOR_COEFFICIENTS = (-6.0, 2.0, 4.0, 2.0)


@dataclass(frozen=True)
class AbuseModel:
    """Lexicon terms, their weights by edit distance, and an allowlist of benign lookalike words."""

    terms: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]
    innocent: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


class _TermMatch(NamedTuple):
    """A word that matches a lexicon term, with its context multiplier."""

    place: int
    span: tuple[int, int]
    word: str
    edits: int
    term: int
    context: float


class AbuseScorer:
    """Applies an ``AbuseModel`` to texts within a single task."""

    def __init__(self, model: AbuseModel) -> None:
        self._model = model
        self._lexicon = FuzzyLexicon(model.terms)

    def judge(self, texts: Sequence[str]) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the feature matrix and each text's matches as (start, end, term, edits, weight)."""
        features, hits_per_text = [], []
        for n_words, hits in self._scan(texts):
            weights = [
                self._model.weights[hit.term][hit.edits] * hit.context for hit in hits
            ]
            features.append(_extract_features(n_words, hits, weights))
            hit_details = (
                (*hit.span, self._model.terms[hit.term], hit.edits) for hit in hits
            )
            hits_per_text.append(
                [(*hit, weight) for hit, weight in zip(hit_details, weights)]
            )
        return np.array(features).reshape(-1, len(PRIOR_COEFFICIENTS)), hits_per_text

    def uses(self, texts: Sequence[str]) -> Iterator[set[tuple[str, int, int]]]:
        """Yield each text's (word, edits, term) matches, excluding quoted or reported mentions."""
        for _, hits in self._scan(texts):
            yield {(hit.word, hit.edits, hit.term) for hit in hits if hit.context >= 1}

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of abuse for each feature row."""
        # Avoid a matrix product, whose rounding for a given row can vary between batches.
        return sigmoid((features * self._model.coefficients).sum(axis=1))

    def _scan(self, texts: Sequence[str]) -> Iterator[tuple[int, list[_TermMatch]]]:
        """Yield each text's word count and matches, looking up each distinct word only once."""
        tokenized = [WORD_PATTERN.findall(text) for text in texts]
        lookups = (
            (word, self._lexicon.match(word.lower()))
            for word in set().union(*tokenized)
        )
        allowlist = self._model.innocent
        matches = {
            word: match
            for word, match in lookups
            if match and word.lower() not in allowlist
        }
        for text, words in zip(texts, tokenized):
            yield len(words), (
                []
                if matches.keys().isdisjoint(words)
                else [*_find_term_matches(text, words, matches)]
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _find_term_matches(
    text: str, words: list[str], matches: dict[str, tuple[int, int]]
) -> Iterator[_TermMatch]:
    quote_boundaries = [
        offset for quote in _QUOTATION_PATTERN.finditer(text) for offset in quote.span()
    ]
    for position, word in enumerate(WORD_PATTERN.finditer(text)):
        if word[0] not in matches:
            continue
        before = {
            neighbor.lower()
            for neighbor in words[max(0, position - _CONTEXT_WORDS) : position]
        }
        after = {
            neighbor.lower()
            for neighbor in words[position + 1 : position + 1 + _CONTEXT_WORDS]
        }
        if bisect_right(quote_boundaries, word.start()) % 2:
            multiplier = _QUOTED
        elif before & _REPORTED_SPEECH_WORDS:
            multiplier = _REPORTED
        else:
            multiplier = _ADDRESSED if (before | after) & _SECOND_PERSON_WORDS else 1.0
        yield _TermMatch(
            position, word.span(), word[0].lower(), *matches[word[0]], multiplier
        )


def _extract_features(
    n_words: int, hits: list[_TermMatch], weights: list[float]
) -> tuple[float, ...]:
    """Return an intercept term and log1p of the total, per-100-word and peak-window match weight.

    Repeated words are discounted, because topic words tend to recur while abuse is more varied.
    """
    word_counts: Counter[str] = Counter()
    prefix_sums = [0.0]
    for hit, weight in zip(hits, weights):
        word_counts[hit.word] += 1
        prefix_sums.append(prefix_sums[-1] + weight / math.sqrt(word_counts[hit.word]))
    positions = [hit.place for hit in hits]
    window_sums = (
        prefix_sums[bisect_left(positions, position + _DENSITY_WINDOW_WORDS)]
        - prefix_sums[i]
        for i, position in enumerate(positions)
    )
    density = 100 * prefix_sums[-1] / max(n_words, _DENSITY_WINDOW_WORDS)
    return (
        1.0,
        math.log1p(prefix_sums[-1]),
        math.log1p(density),
        math.log1p(max(window_sums, default=0)),
    )
