"""Text quality signals computed with native Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gearlake.llm.rows import WORD_PATTERN, let

REPEAT_WINDOW = 5

_SYMBOLS = "#*$%&|<>"


def compute_text_signals(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are delimited by ASCII whitespace.

    * ``n_words`` and ``word_chars``: words, and the code points in them.
    * ``n_repeat_words``: words in five-word windows that occur more than once in the text.
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    * ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>``, and uppercase letters.
    * ``n_marks``: digits, punctuation and any other characters in words that are neither letters
      nor one of those symbols.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_chars_excluding(char_class: str) -> Column:
        return length(regexp_replace(text, f"{char_class}+", ""))

    def build_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(concat_ws("", parts.words)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_symbols": count_chars_excluding(f"[^{_SYMBOLS}]"),
            "n_capitals": count_chars_excluding(r"\P{Lu}"),
            "n_marks": count_chars_excluding(
                rf"[\p{{L}}\x20\x09-\x0D\p{{M}}{_SYMBOLS}]"
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are compared by 64-bit hash, and sorted only if there are duplicates.
    """

    def hash_window(first_word: Column, i: Column) -> Column:
        return xxhash64(
            first_word, *[words[i + offset] for offset in range(1, REPEAT_WINDOW)]
        )

    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(get(ordered, i - 1).hash, get(ordered, i + 1).hash)

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(windows), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return let(transform(first_words, hash_window), count_from_hashes)
