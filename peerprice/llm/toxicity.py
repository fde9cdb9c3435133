"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick after normalising obfuscated text."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerprice.llm.arrays import (
    SPACE,
    RaggedArray,
    map_and_pad_characters,
    concat_ranges,
    find_word_spans,
)
from peerprice.llm.frames import annotate, text_of

THRESHOLD = 0.3
# Longer texts are scored by weight per passage of this many words, since incidental matches grow with length.
PASSAGE_WORDS = 500

# Seed lexicon of abusive English terms, keyed by weight. A trailing * matches one or more further letters.
SEED_TERMS = {
    0.4: "clown, crap, disgusting, dumb, fool, freak, garbage, jerk, shut up, trash, ugly, vile",
    0.6: "loser, losers, pathetic, scum, shit, shitty, stupid, vermin, worthless, hate you",
    0.9: "asshole, assholes, bastard, bitch, bitches, cretin, dickhead, dumbass, fuck, fuck*, "
    "idiot, idiot*, imbecile, moron, moron*, scumbag, go to hell, kill yourself",
}
# Allowlist of harmless phrases that contain a seed term.
EXCEPTIONS = (
    "april fool",
    "circus clown",
    "clown fish",
    "dumb terminal",
    "freak accident",
    "garbage collection",
    "garbage collector",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "ugly duckling",
)

# Each group is a Latin letter followed by its Cyrillic and Greek homoglyphs.
_HOMOGLYPHS = (
    "aаАαΑ bВΒ cсС dԁ eеЕεΕ hһНΗ iіІιΙı jјЈ kкКκΚ mМΜ nΝ oоОοΟ pрРρΡ qԛ sѕЅ tТτΤ uυ vν wԝω xхХχΧ "
    "yуУΥ zΖ"
)
_HOMOGLYPH_TO_LATIN = {
    glyph: group[0] for group in _HOMOGLYPHS.split() for glyph in group[1:]
}
_LATIN_FOLD_MAP = {
    glyph.lower(): letter for glyph, letter in _HOMOGLYPH_TO_LATIN.items()
} | _HOMOGLYPH_TO_LATIN
# Leetspeak digits and symbols. "1" can mean either "i" or "l", so "l" is also folded to "i".
_LEET_TRANSLATION = str.maketrans("0134578@$!", "oieastbasi")
_LEET_SYMBOLS = "@$!"
_LEET_LOOKUP = np.array(
    [_LEET_TRANSLATION.get(codepoint, codepoint) for codepoint in range(ord("A"))],
    np.uint32,
)
_DROPPED = 0
# Sentence and clause delimiters. Each is folded to a newline, which a phrase match cannot span.
_CLAUSE_DELIMITERS = ".,:;?…\n\r\u2028\u2029。、，：；！？؟।"
_CLAUSE_BOUNDARY = ord("\n")
# Smoothing added to every word count, so that one match in a two-word text is not a 50% match rate.
_LENGTH_OFFSET = 10


def _fold_character(character: str) -> int:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _DROPPED
    if not (character.isalnum() or unicodedata.category(character) == "Mc"):
        return (
            ord(character)
            if character in _LEET_SYMBOLS
            else _CLAUSE_BOUNDARY if character in _CLAUSE_DELIMITERS else SPACE
        )
    base, *rest = unicodedata.normalize("NFKD", character)
    normalized = (
        base if base.isalnum() and all(map(unicodedata.combining, rest)) else character
    )
    return ord(_LATIN_FOLD_MAP.get(normalized, normalized.lower()[0]).replace("l", "i"))


def _find_run_boundaries(
    codepoints: RaggedArray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions selected by `mask`, and flags for whether each one's run starts or ends a word."""
    starts, ends = find_word_spans(RaggedArray(mask, codepoints.bounds))
    lengths = ends - starts.values
    boundary_flags = (
        np.repeat(codepoints.values[adjacent] <= SPACE, lengths)
        for adjacent in (starts.values - 1, ends)
    )
    return concat_ranges(starts.values, lengths), *boundary_flags


def _decode_leetspeak(codepoints: RaggedArray) -> None:
    """Replace leetspeak symbols and digits with letters, in place.

    Digits are decoded only in words that contain a letter, and a trailing "!" is a clause boundary.
    Other leading or trailing symbols are ambiguous, so they are left unchanged.
    """
    values = codepoints.values
    positions, _, ends_word = _find_run_boundaries(codepoints, values == ord("!"))
    values[positions[ends_word]] = _CLAUSE_BOUNDARY

    is_symbol = np.logical_or.reduce(
        [values == ord(symbol) for symbol in _LEET_SYMBOLS]
    )
    positions, starts_word, ends_word = _find_run_boundaries(codepoints, is_symbol)
    values[positions[starts_word & ends_word]] = SPACE
    ambiguous_positions = positions[starts_word ^ ends_word]
    ambiguous_symbols = values[ambiguous_positions]

    positions, starts_word, ends_word = _find_run_boundaries(
        codepoints, (values > SPACE) & (values < ord("A"))
    )
    leet_positions = positions[~(starts_word & ends_word)]
    values[leet_positions] = _LEET_LOOKUP[values[leet_positions]]
    values[ambiguous_positions] = ambiguous_symbols


def fold(texts: pa.Array) -> list[str]:
    """Normalise texts to lowercase words with one separator on each side: a space, or a newline at a clause end.

    Removes accents and invisible characters, and maps full-width and styled forms, homoglyphs and
    leetspeak to plain letters. `get_text_variants` resolves the remaining ambiguous symbols.
    """
    codepoints = map_and_pad_characters(texts, _fold_character)
    if not codepoints.values.all():
        codepoints = codepoints.keep(codepoints.values != _DROPPED)
    _decode_leetspeak(codepoints)
    keep_mask = codepoints.values > SPACE
    keep_mask[1:] |= codepoints.values[:-1] > SPACE
    keep_mask[codepoints.bounds[:-1]] = True
    collapsed = codepoints.keep(keep_mask)
    clause_ends = np.flatnonzero(codepoints.values == _CLAUSE_BOUNDARY)
    collapsed.values[
        clause_ends
        - np.searchsorted(np.flatnonzero(~keep_mask), clause_ends, side="right")
    ] = _CLAUSE_BOUNDARY
    return [row.tobytes().decode("utf-32-le") for row in collapsed]


def get_text_variants(folded: str) -> list[str]:
    """Return the folded text with symbols at word edges stripped and, if it has any, a variant with them decoded."""
    stripped = decoded = folded
    for symbol in _LEET_SYMBOLS:
        stripped = stripped.replace(symbol, "")
        decoded = decoded.replace(symbol, symbol.translate(_LEET_TRANSLATION))
    return [stripped] if stripped == decoded else [stripped, decoded]


def normalize_word_separators(variant: str) -> str:
    """Replace clause boundaries with spaces and strip surrounding whitespace."""
    return variant.replace("\n", " ").strip()


def normalize_terms(terms: Sequence[str]) -> list[str]:
    """Normalise lexicon entries for matching, preserving any trailing wildcard."""
    normalized = (
        normalize_word_separators(get_text_variants(text)[-1])
        for text in fold(pa.array(terms, pa.string()))
    )
    return [words + "*" * term.endswith("*") for term, words in zip(terms, normalized)]


def _seed_weights() -> dict[str, float]:
    return {
        term: weight
        for weight, terms in SEED_TERMS.items()
        for term in terms.split(", ")
    }


def _sublinear_tf(count: float) -> float:
    """Return the sublinear term frequency: linear below 1 and logarithmic above."""
    return count if count < 1 else 1 + math.log(count)


def mean_weight(matches: Iterable[tuple[str, float]], word_count: int) -> float:
    """Return a text's mean match weight per passage. A short text counts as one passage."""
    num_passages = max(word_count / PASSAGE_WORDS, 1)
    return sum(
        weight * _sublinear_tf(n / num_passages)
        for (_, weight), n in Counter(matches).items()
    )


def peak_weight(matches: Mapping[int, tuple[str, float]]) -> float:
    """Return the maximum passage weight over a sliding window. `matches` must be in ascending position order."""
    counts: Counter[tuple[str, float]] = Counter()

    def update_count(match: tuple[str, float], delta: int) -> float:
        counts[match] += delta
        return match[1] * (
            _sublinear_tf(counts[match]) - _sublinear_tf(counts[match] - delta)
        )

    window, weight, peak = deque(), 0.0, 0.0
    for position, match in matches.items():
        window.append(position)
        weight += update_count(match, 1)
        while window[0] <= position - PASSAGE_WORDS:
            weight += update_count(matches[window.popleft()], -1)
        peak = max(peak, weight)
    return peak


def length_features(weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix (intercept, log weight, log length) for texts with at least one match."""
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            np.log(weights),
            np.log(word_counts + _LENGTH_OFFSET),
        ]
    )


def passage_features(weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Build `length_features` for each text's average passage, given its mean weight and word count."""
    return length_features(weights, np.minimum(word_counts, PASSAGE_WORDS))


@dataclass(frozen=True)
class Lexicon:
    """Words, phrases and stems with positive `weights`, plus `exceptions` that suppress their matches.

    A phrase, whether a term or an exception, only matches within a single clause.

    The score is a logistic model over `length_features` with `calibration` as its coefficients. By
    default it depends on the match weight divided by the square root of the length.

    A text is scored on its average passage, so the same match rate gives the same score at any
    length. To stop clean text from diluting a toxic passage, the peak passage's excess over that
    average is also scored against the full length, and the higher of the two scores is used.
    """

    weights: Mapping[str, float] = field(default_factory=_seed_weights)
    exceptions: Sequence[str] = EXCEPTIONS
    calibration: Sequence[float] = (3.4, 2.0, -1.0)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [*sorted(self.weights.items(), key=lambda entry: entry[1])]
        entries += [(phrase, None) for phrase in self.exceptions]
        for term, (_, weight) in zip(
            normalize_terms([term for term, _ in entries]), entries
        ):
            if term.rstrip("*"):
                pattern = f" {term[:-1]}" if term.endswith("*") else f" {term} "
                automaton.add_word(pattern, (len(pattern), term.endswith("*"), weight))
        automaton.make_automaton()
        return automaton

    def matches(self, folded: str) -> list[tuple[str, float]]:
        """Return (word, highest term weight) for each word that starts a match outside an exception phrase."""
        return list(self._placed_matches(folded).values())

    def _entries_in(self, variant: str) -> Iterator[tuple[int, int, str, float | None]]:
        """Yield (position, word count, first word, weight) for each term or exception matched within a clause."""
        text = variant.replace("\n", " ")
        raw_hits = self._automaton.iter(text) if len(self._automaton) else ()
        hits = [
            (end + 1 - length, end, is_stem, weight)
            for end, (length, is_stem, weight) in raw_hits
        ]
        position = prev_start = 0
        for start, end, is_stem, weight in sorted(hits, key=itemgetter(0)):
            position = position + text.count(" ", prev_start, start)
            prev_start = start
            if "\n" not in variant[start + 1 : end] and not (
                is_stem and text[end + 1] == " "
            ):
                word = text[start + 1 : text.index(" ", start + 1)]
                yield position, text.count(" ", start, end), word, weight

    def _placed_matches(self, folded: str) -> dict[int, tuple[str, float]]:
        """Return the `matches` from all text variants, keyed and ordered by zero-based word position."""
        best_matches: dict[int, tuple[str, float]] = {}
        excluded_positions: set[int] = set()
        for variant in get_text_variants(folded):
            for position, word_count, word, weight in self._entries_in(variant):
                if weight is None:
                    excluded_positions.update(range(position, position + word_count))
                elif position not in best_matches or weight > best_matches[position][1]:
                    best_matches[position] = word, weight
        return {
            position: best_matches[position]
            for position in sorted(best_matches.keys() - excluded_positions)
        }

    def measure(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the match count, mean weight, peak weight and word count of each text."""
        folded = fold(texts)
        matches = [self._placed_matches(text) for text in folded]
        word_counts = [text.count(" ") + text.count("\n") - 1 for text in folded]
        return (
            np.array([len(text_matches) for text_matches in matches], np.int64),
            np.array(
                [
                    mean_weight(text_matches.values(), n)
                    for text_matches, n in zip(matches, word_counts)
                ],
                float,
            ),
            np.array(
                [
                    peak_weight(text_matches) if text_matches else 0
                    for text_matches in matches
                ],
                float,
            ),
            np.array(word_counts, np.int64),
        )

    def scores(
        self, weights: np.ndarray, peaks: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute toxicity scores in [0, 1] from mean weights, peak weights and word counts."""
        scores = np.zeros(len(weights))
        has_match = weights > 0
        excess = np.maximum(peaks - weights, np.finfo(float).tiny)
        logits = np.maximum(
            passage_features(weights[has_match], word_counts[has_match])
            @ self.calibration,
            length_features(excess[has_match], word_counts[has_match])
            @ self.calibration,
        )
        scores[has_match] = (1 + np.tanh(logits / 2)) / 2
        return scores


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity`, from 0 to 1, and `toxic_matches`, the number of lexicon matches in the whole text.

    Null, empty and unmatched texts score 0, and identical texts get identical scores. All rows are
    preserved, including duplicates. Existing columns with these two names are replaced and all others
    are preserved. An empty input produces an empty output.
    """
    lexicon = lexicon or Lexicon()

    def score_batch(texts: pa.Array) -> list:
        match_counts, weights, peaks, word_counts = lexicon.measure(texts)
        return [lexicon.scores(weights, peaks, word_counts), match_counts]

    return annotate(
        docs, text_of(text_col), score_batch, "toxicity double, toxic_matches long"
    )
