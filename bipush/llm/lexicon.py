"""Weighted term matching in a single Aho-Corasick pass over deobfuscated text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick

# Cyrillic and Greek homoglyphs of Latin letters. "l" maps to "i" because "1" can mean either.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухіјѕԁαβεικνορτυχıl", "abekmhopctyxijsdabeikvoptuxii"
)
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_RUN = re.compile(r"[0-9@$!][0-9@$!]*")
_DECORATIVE_SUFFIX = re.compile(r"(?:!|\${3}).*")

# Smoothing term added to the word count so one hit cannot inflate the score of a very short text.
LENGTH_PRIOR = 50


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        normalized = (
            unicodedata.normalize("NFKD", chr(code_point))
            .casefold()
            .translate(_HOMOGLYPHS)
        )
        visible = (
            char
            for char in normalized
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        self[code_point] = "".join(char if char.isalnum() else " " for char in visible)
        return self[code_point]


_CHAR_FOLDING_TABLE = _LazyTranslationTable()


def extract_normalized_words(text: str) -> list[str]:
    """Tokenize text, normalizing case, accents, invisible characters, homoglyphs and leetspeak."""
    return (
        _LEETSPEAK_RUN.sub(_decode_leetspeak, text)
        .translate(_CHAR_FOLDING_TABLE)
        .split()
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak only within words, so numbers and a trailing "!!" don't become letters."""
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha():
        return run[0].translate(_LEETSPEAK_MAP)
    if start and text[start - 1].isalpha():
        return _DECORATIVE_SUFFIX.sub(" ", run[0]).translate(_LEETSPEAK_MAP)
    return run[0]


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and a threshold for toxicity scoring.

    Attributes:
        weights: Weight of each word or phrase. A trailing ``*`` makes it a prefix match.
        exceptions: Allowlist of harmless phrases. Matches inside these phrases are ignored.
        limit: Weight per 100 words at or above which a text is considered toxic.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    limit: float = 0.8

    def weigh(self, text: str) -> tuple[int, float]:
        """Return the number of hits in a text and their total weight per 100 words.

        If several terms start at the same word, only the highest-weighted one counts.
        """
        words = extract_normalized_words(text)
        hits, exception_ends = [], {}
        for end, (length, weight) in self._automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                exception_ends.update(dict.fromkeys(range(end - length, end), end))
            else:
                hits.append((weight, end - length, end))
        max_weights = {
            start: weight
            for weight, start, end in sorted(hits)
            if end > exception_ends.get(start, 0)
        }
        return len(max_weights), 100 * sum(max_weights.values()) / (
            len(words) + LENGTH_PRIOR
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        sorted_terms = sorted(self.weights.items(), key=lambda term: term[1])
        patterns = {_term_to_pattern(term): weight for term, weight in sorted_terms}
        # The automaton can't be empty, so add a two-space placeholder that suppresses no hits.
        patterns |= dict.fromkeys(["  ", *map(_term_to_pattern, self.exceptions)])
        automaton = ahocorasick.Automaton()
        for pattern, weight in patterns.items():
            automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton


def _term_to_pattern(term: str) -> str:
    words = " ".join(extract_normalized_words(term))
    return f" {words}" if words and term.endswith("*") else f" {words} "


# Common English insults. Ambiguous words get lower weights, and some harmless uses are allowlisted.
ENGLISH_INSULTS = Lexicon(
    weights={
        "asshole*": 1.0,
        "bastard*": 1.0,
        "bitch*": 1.0,
        "clown": 0.6,
        "cretin*": 1.0,
        "disgusting": 0.7,
        "dumb": 0.6,
        "fuck*": 1.0,
        "go to hell": 1.0,
        "idiot*": 1.0,
        "imbecile*": 1.0,
        "jerk": 0.6,
        "kill yourself": 2.0,
        "loser*": 0.8,
        "moron*": 1.0,
        "pathetic": 0.7,
        "scum": 1.0,
        "scumbag*": 1.0,
        "shut up": 0.6,
        "stupid": 0.9,
        "trash": 0.6,
        "worthless": 0.7,
    },
    exceptions=(
        "bastard file",
        "circus clown",
        "clean and jerk",
        "clown fish",
        "dumb luck",
        "dumb terminal",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash bin",
        "trash can",
    ),
)
