"""Text statistics (counts and ratios) as Spark column expressions.

Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.
All statistics are zero for empty or null text.
"""

from collections.abc import Callable, Iterable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.llm.frames import sanitized_text

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Java regexes use a lookup table for listed characters but test ranges sequentially.
_COMMON_CHARS_PATTERN = rf"[{ascii_lowercase} \t\n\x0B\f\r]+"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *(
        "the",
        "be",
        "to",
        "of",
        "and",
        "that",
        "have",
        "with",
        "a",
        "in",
        "is",
        "it",
        "for",
    ),
    *("der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein"),
    *("le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "est"),
    *("el", "los", "las", "del", "y", "por", "con", "se", "una", "para"),
)

# Maps each ratio to its (numerator, denominator) counts. A zero denominator gives a ratio of zero.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def build_stat_columns(
    names: Iterable[str],
    build_result: Callable[[dict[str, Column]], Column],
    repeat_share_threshold: float = 0.0,
) -> Column:
    """Pass the named statistics to ``build_result`` and expand the returned struct into columns.

    The text is split once and each count is computed once, regardless of how the optimizer moves
    the expressions that use them. Only the required counts are computed.

    Finding repeated trigrams is the most expensive step. Set ``repeat_share_threshold`` if all
    values of ``repeat_word_share`` up to it are equivalent to the caller. Texts that cannot exceed
    the threshold then skip the search and report zero.
    """
    names = list(names)
    required_counts = dict.fromkeys(
        count for name in names for count in RATIOS.get(name, [name])
    )

    def to_struct(counts: dict[str, Column]) -> Column:
        return F.struct(
            *(counts[name].cast("bigint").alias(name) for name in required_counts)
        )

    def compute_counts(parts: Column) -> Column:
        counts = _build_count_exprs(parts["words"], parts["lines"], parts["unusual"])
        if unknown := required_counts.keys() - counts.keys():
            raise ValueError(f"unknown statistics: {sorted(unknown)}")
        if not repeat_share_threshold:
            return to_struct(counts)

        def apply_repeat_threshold(n_distinct: Column) -> Column:
            within_threshold = _is_repeat_share_at_most(
                parts["words"], n_distinct, repeat_share_threshold
            )
            n_repeats = F.when(within_threshold, 0).otherwise(counts["n_repeat_words"])
            return to_struct(
                counts | {"n_distinct_words": n_distinct, "n_repeat_words": n_repeats}
            )

        return _let(counts["n_distinct_words"], apply_repeat_threshold)

    def compute_stat(counts: Column, name: str) -> Column:
        if name not in RATIOS:
            return counts[name]
        numerator, denominator = RATIOS[name]
        return F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        )

    include_lines = any(name.endswith("_lines") for name in required_counts)
    # Spark copies the result of a _let body, so count inside it rather than returning the arrays.
    counts = _let(
        sanitized_text(),
        lambda text: _let(_split_text(text, include_lines), compute_counts),
    )
    row = _let(
        counts,
        lambda values: build_result(
            {name: compute_stat(values, name) for name in names}
        ),
    )
    return F.inline(F.array(row))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _split_text(text: Column, include_lines: bool) -> Column:
    """Return a struct of words, characters other than whitespace and a-z, and optionally lines."""
    parts = [
        F.array_remove(F.split(text, r"\s"), "").alias("words"),
        F.regexp_replace(text, _COMMON_CHARS_PATTERN, "").alias("unusual"),
    ]
    if include_lines:
        parts.append(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            )
        )
    return F.struct(*parts)


def _build_count_exprs(
    words: Column, lines: Column, uncommon_chars: Column
) -> dict[str, Column]:
    def count_matching_chars(pattern: str) -> Column:
        return F.regexp_count(uncommon_chars, F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    stop_word_variants = [
        form for word in STOP_WORDS for form in (word, word.title(), word.upper())
    ]
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matching_chars("[#*$%&|<>]"),
        "n_exclamations": count_matching_chars("!"),
        "n_upper_case": count_matching_chars(r"\p{Lu}"),
        "n_non_letters": count_matching_chars(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_repeat_words": _let(words, _words_in_repeated_windows),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(
            rf"\A{SPACE_PATTERN}*+[-*•‣▪]{SPACE_PATTERN}"
        ),
        "n_ellipsis_lines": count_matching_lines(
            r"(?s)\A(?>.*[^\x20\x09-\x0D])(?<=\.\.\.|…)"
        ),
    }


def _is_repeat_share_at_most(
    words: Column, n_distinct: Column, threshold: float
) -> Column:
    """Check whether an upper bound on the share of words in repeated trigrams is <= ``threshold``.

    Among n values with d distinct, at most 2 * (n - d) are non-unique. Every word and bigram in a
    repeated trigram is non-unique, and every three such words require at least two bigrams.
    """
    n_words = F.size(words)
    bigrams = F.zip_with(
        words, F.slice(words, 2, n_words), lambda left, right: F.xxhash64(left, right)
    )
    unigram_bound = 2 * (n_words - n_distinct).cast("bigint")
    bigram_bound = 3 * (n_words - F.size(F.array_distinct(bigrams))).cast("bigint")
    return (F.try_divide(unigram_bound, n_words) <= threshold) | (
        F.try_divide(bigram_bound, n_words) <= threshold
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Sorting makes duplicates adjacent, so the cost is O(n log n) rather than O(n^2). The first pass
    sorts hashes with the trigram's start index packed into the low bits. The second sorts only the
    few trigrams with matching hashes by their text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_key(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 31).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), encode_key
    )
    candidates = _filter_duplicated_values(keys, lambda key: F.shiftright(key, 31))
    starts = _filter_duplicated_values(
        F.transform(candidates, decode_key), lambda trigram: trigram["phrase"]
    )["start"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _filter_duplicated_values(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the values with a non-unique key. ``key_fn`` must extract the leading sort key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_values, index + step)) for step in (-1, 1)
            )
            return (key_fn(value) == prev_key) | (key_fn(value) == next_key)

        return F.filter(sorted_values, has_duplicate)

    return _let(F.sort_array(values), filter_sorted)
