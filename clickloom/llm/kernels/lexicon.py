"""Normalise obfuscated spellings and match lexicon terms in a single pass."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa

# Map leetspeak digits and Cyrillic and Greek homoglyphs to Latin letters.
_DIGITS = dict(zip("01345789", "oieastbg"))
_CYRILLIC = dict(zip("авеікмнорстухѕјԁԛԝһӏ", "abeikmhopctyxsjdqwhl"))
_GREEK = dict(zip("αβεικνορτυχωΖΗΜΝΥ", "abeikvoptuxwzhmny"))
_HOMOGLYPHS = _DIGITS | _CYRILLIC | _GREEK

# Treat symbols as letter substitutes only when the word continues after them.
_SYMBOLS = str.maketrans("@$!", "asi")
_SYMBOLS_IN_WORD = re.compile(r"[@$!](?<![@$!]{2})(?<!\W!)(?<!^!)[@$]?(?=\w)")


class _NormalizationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(self._fold, unicodedata.normalize("NFKC", chr(code_point)))
        )
        return self[code_point]

    @staticmethod
    def _fold(char: str) -> str:
        category = unicodedata.category(char)
        if category[0] in "LMN":
            return _HOMOGLYPHS.get(char) or _HOMOGLYPHS.get(char.lower(), char.lower())
        return "" if category == "Cf" else " "


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, removing invisible characters and mapping homoglyphs to Latin letters."""
    normalized = _SYMBOLS_IN_WORD.sub(
        lambda match: match[0].translate(_SYMBOLS), unicodedata.normalize("NFC", text)
    )
    return normalized.translate(_NORMALIZATION_TABLE).split()


class AhoCorasickMatcher:
    """An Aho-Corasick matcher for whole words and phrases. A term ending in ``*`` matches a word prefix."""

    def __init__(self, terms: Sequence[str], allowlist: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        patterns = [
            (_term_to_pattern(term), term_id) for term_id, term in enumerate(terms)
        ]
        patterns += [(_term_to_pattern(phrase), None) for phrase in allowlist]
        # "1" normalises to "i" but is just as often used for "l", so add both spellings.
        for pattern, term_id in [
            (pattern.replace("l", "i"), term_id) for pattern, term_id in patterns
        ] + patterns:
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term_id))
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[list[int], int]:
        """Return the term index of each match not covered by allowlisted phrases, and the text's word count."""
        words = normalize_words(text)
        matches = (
            list(self._automaton.iter(f" {' '.join(words)} "))
            if len(self._automaton)
            else []
        )
        allowed_positions = {
            i
            for end, (size, term_id) in matches
            if term_id is None
            for i in range(end - size + 1, end + 1)
        }
        term_ids = [
            term_id
            for end, (size, term_id) in matches
            if not allowed_positions.issuperset(range(end - size + 1, end + 1))
        ]
        return term_ids, len(words)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each normalised word's document frequency in toxic and clean texts, per batch."""
    for batch in batches:
        clean_counts, toxic_counts = counts_by_label = Counter(), Counter()
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            counts_by_label[label].update(set(normalize_words(text.as_py())))
        words = list(clean_counts.keys() | toxic_counts.keys())
        columns = (
            words,
            [toxic_counts[word] for word in words],
            [clean_counts[word] for word in words],
        )
        yield pa.record_batch(
            list(columns),
            pa.schema({"word": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}),
        )


def _term_to_pattern(term: str) -> str:
    return " " + " ".join(normalize_words(term)) + ("" if term.endswith("*") else " ")
