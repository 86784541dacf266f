"""Weighted lexicon matching with Aho-Corasick, on text normalized to undo obfuscation."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick

STEM_MARK = "*"

# Cyrillic, Greek and variant Latin homoglyphs, keyed by the ASCII letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВьЬβΒ",
    "c": "сСς",
    "d": "ԁđĐ",
    "e": "еЕєЄεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏӀłŁ",
    "m": "мМΜ",
    "n": "пПηΝ",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_ASCII = {
    variant: letter for letter, variants in _HOMOGLYPHS.items() for variant in variants
}
# Leetspeak digits and symbols, mapped to the letters they replace.
_LEET_TRANSLATION = str.maketrans("01345789@$!", "oieastbgasi")
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
# A run this long could also be a number or punctuation ("trash2024", "you!!!idiot"). It is wrapped
# in split markers, which never occur in valid text, until the whole word can be resolved.
_AMBIGUOUS_RUN_LENGTH = 3
_SPLIT_MARKER = "\ud800"
# Added to the word count when computing hits per 100 words, so that a single hit in a very short
# text does not dominate the score.
_SMOOTHING_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems ("idiot*"), with exception phrases that suppress matches.

    A text's log-odds of being toxic are `bias` plus each term's weight times its `hit_rate`.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -3.0


class MatchResult(NamedTuple):
    """The toxicity score, word count and per-term hit counts for one text."""

    score: float
    n_words: int
    hits: dict[str, int]


def hit_rate(n_hits: float, n_words: float) -> float:
    """Return hits per 100 words, smoothed for short texts."""
    return 100 * n_hits / (n_words + _SMOOTHING_WORDS)


class TextNormalizer(dict):
    """A text normalizer that acts as a lazily populated `str.translate` table.

    Folds case, strips accents and invisible characters, and maps styled letters and homoglyphs to
    ASCII. Punctuation separates words. The confusable characters 1, I and l all become i.
    """

    def __init__(self):
        super().__init__({ord(_SPLIT_MARKER): _SPLIT_MARKER})

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point))
        base_chars = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Me", "Cf")
        )
        normalized = "".join(
            _HOMOGLYPH_TO_ASCII.get(char, char) if char.isalnum() else " "
            for char in base_chars
        )
        self[code_point] = normalized.casefold().replace("l", "i")
        return self[code_point]

    def words(
        self, text: str | None, is_known: Callable[[str], bool] | None = None
    ) -> list[str]:
        """Normalize a text and split it into words.

        A long run of leetspeak characters is also decoded as letters, unless treating it as a
        separator yields more words that pass `is_known`.
        """
        normalized = _LEET_RUN_PATTERN.sub(_decode_leetspeak, text or "").translate(
            self
        )
        if is_known is None or _SPLIT_MARKER not in normalized:
            return normalized.replace(_SPLIT_MARKER, "").split()
        return " ".join(
            _resolve_ambiguous_word(w, is_known) if _SPLIT_MARKER in w else w
            for w in normalized.split()
        ).split()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter, leaving a trailing "!" as punctuation."""
    prev_char = run.string[run.start() - 1 : run.start()]
    next_char = run.string[run.end() : run.end() + 1]
    leet_chars = run[0] if next_char.isalpha() else run[0].rstrip("!")
    if not (prev_char.isalpha() or next_char.isalpha()):
        return f" {run[0]} "
    marker = _SPLIT_MARKER if len(leet_chars) >= _AMBIGUOUS_RUN_LENGTH else ""
    return f"{marker}{leet_chars.translate(_LEET_TRANSLATION)}{marker}{run[0][len(leet_chars) :]}"


def _resolve_ambiguous_word(word: str, is_known: Callable[[str], bool]) -> str:
    """Split a word on its marked runs if that yields more known words; otherwise keep it whole."""
    joined = word.replace(_SPLIT_MARKER, "")
    fragments = word.split(_SPLIT_MARKER)[::2]
    return (
        " ".join(fragments)
        if sum(map(is_known, fragments)) > is_known(joined)
        else joined
    )


class LexiconMatcher:
    """Finds all terms and exception phrases of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        self._vocabulary = ahocorasick.Automaton()
        for term in lexicon.weights:
            self._add(term, term)
        for phrase in lexicon.exceptions:
            self._add(phrase, None)
        self._automaton.make_automaton()
        self._vocabulary.make_automaton()

    def _add(self, phrase: str, term: str | None) -> None:
        if words := self._folder.words(phrase):
            pattern = f" {' '.join(words)}{'' if phrase.endswith(STEM_MARK) else ' '}"
            self._automaton.add_word(pattern, (len(pattern), term))
            for word in re.findall(r"\S+ ?", pattern):
                self._vocabulary.add_word(f" {word}", None)

    def _is_known(self, word: str) -> bool:
        return len(self._vocabulary) > 0 and any(self._vocabulary.iter(f" {word} "))

    def read(self, text: str | None) -> MatchResult:
        """Count and score term matches, excluding those inside an exception phrase."""
        words = self._folder.words(text, self._is_known)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = [
            (end - length, term is not None, end, term)
            for end, (length, term) in matches
        ]
        hits, exception_end = Counter(), -1
        for _, is_term, end, term in sorted(spans):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits[term] += 1
        weighted_hits = sum(self._lexicon.weights[term] * n for term, n in hits.items())
        log_odds = self._lexicon.bias + hit_rate(weighted_hits, len(words))
        return MatchResult((1 + math.tanh(log_odds / 2)) / 2, len(words), dict(hits))
