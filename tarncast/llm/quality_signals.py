"""Text statistics for the quality rules, computed row by row using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 8

# Articles, prepositions and pronouns are this short in most space-delimited languages.
_SHORT_WORD_CHARS = 3


def text_signals(text: str | Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 if the text is null or blank.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.

    n_words, n_distinct_words, n_lines, n_exclamations: words, distinct words, lines and exclamation marks.
    word_chars: code points in words.
    n_short_words: words of up to three code points.
    n_letterless_words: words without a letter.
    n_stutters: words identical to the previous word.
    n_repeat_words: words in any eight-word window that occurs more than once, including its first occurrence.
    n_symbols: the characters # * $ % & | < and >.
    n_marks: non-letter code points in words, such as punctuation and digits.
    n_capitals: runs of two or more capital letters.
    n_dup_lines: lines that duplicate an earlier line.
    n_sentence_lines: lines that end with terminal punctuation.
    """

    def build_signals(text: Column, words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_short_words": F.size(
                F.filter(words, lambda word: F.length(word) <= _SHORT_WORD_CHARS)
            ),
            "n_letterless_words": F.size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_stutters": F.size(
                F.filter(words, lambda word, idx: word == F.get(words, idx - 1))
            ),
            "n_marks": F.regexp_count(text, F.lit(r"[^a-z\s\p{L}\p{M}]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_lines": F.size(lines),
            "n_sentence_lines": F.size(F.filter(lines, _ends_a_sentence)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    def split_and_count(text: Column) -> Column:
        # Splitting on a single literal character is several times faster than matching every word with a regex.
        words = F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        )
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        return _evaluate_once(
            words,
            lambda words: _evaluate_once(
                lines, lambda lines: build_signals(text, words, lines)
            ),
        )

    return _evaluate_once(
        F.make_valid_utf8(F.coalesce(text, F.lit(""))), split_and_count
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), func)[0]


def _ends_a_sentence(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(4)).rlike(
        r"""[\p{L}\p{N})][.!?。！？]["'”»]?\s*$"""
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words in repeated windows. Candidates are found by hash, then compared by text, so this is exact."""

    def count_covered_words(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, idx: F.least(
                start - F.get(starts, idx - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda acc, count: acc + count)

    def verify_and_count(starts: Column) -> Column:
        windows = F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        )
        return _evaluate_once(
            _duplicate_key_starts(windows, starts), count_covered_words
        )

    def screen_and_count(hashes: Column) -> Column:
        candidates = _duplicate_key_starts(hashes, F.sequence(F.lit(1), F.size(hashes)))
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            _evaluate_once(candidates, verify_and_count),
        ).otherwise(0)

    def hash_windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1))
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, WINDOW_WORDS))
        )

    hashes = _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_windows
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, _evaluate_once(hashes, screen_and_count)
    ).otherwise(0)


def _duplicate_key_starts(keys: Column, starts: Column) -> Column:
    """Return the sorted start positions of keys that occur more than once. Sorting by key makes duplicates adjacent."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return (entry["key"] == F.get(entries, idx - 1)["key"]) | (
                entry["key"] == F.get(entries, idx + 1)["key"]
            )

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    entries = F.zip_with(
        keys,
        starts,
        lambda key, start: F.struct(key.alias("key"), start.alias("start")),
    )
    return _evaluate_once(F.sort_array(entries), find_duplicate_starts)
