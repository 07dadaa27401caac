"""Text normalization: ASCII folding, tokenization and slugs for column names and values."""

import functools
import json
import re
import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    from_json,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    transform,
    translate,
    trim,
    when,
)

_COMMA_BETWEEN_DIGITS = r"(?<=[0-9]),(?=[0-9])"
_WORD_PATTERN = r"[a-z0-9]+"
_NON_ASCII_PATTERN = r"[^\x00-\x7f]"

# Matches characters outside Latin-1, plus the three Latin-1 fractions.
_RARE_CHAR_PATTERN = r"[^\x00-\xbb\xbf-\xff]"

# Only the first two Unicode planes contain characters that decompose into ASCII.
_DECOMPOSABLE_CODE_POINTS = range(0x20000)


def _fold_to_ascii(text: str) -> str:
    return (
        unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().lower()
    )


def slug_name(name: str) -> str:
    """The slug of one column name: ``Peso Líquido (Kg)`` gives ``peso-liquido-kg``."""
    return "-".join(
        re.findall(
            _WORD_PATTERN, re.sub(_COMMA_BETWEEN_DIGITS, "", _fold_to_ascii(name))
        )
    )


@functools.cache
def _build_folding_map() -> dict[str, str]:
    """Map characters to their ASCII-folded form, omitting those that are unchanged or dropped."""
    folded = {
        char: _fold_to_ascii(char) for char in map(chr, _DECOMPOSABLE_CODE_POINTS)
    }
    return {char: text for char, text in folded.items() if text not in ("", char)}


def _translate(text: Column | str, folding_map: dict[str, str]) -> Column:
    single_char_map = {
        char: repl for char, repl in folding_map.items() if len(repl) == 1
    }
    return translate(text, "".join(single_char_map), "".join(single_char_map.values()))


def fold(text: Column | str) -> Column:
    """Normalize ``text`` to NFKD, drop non-ASCII characters and convert to lowercase.

    Spark has no Unicode normalizer, but the ASCII part of NFKD can be computed per character,
    so all rows stay in the JVM. ``translate`` handles Latin-1. Only text with rarer characters
    needs a per-character map lookup, since ligatures and the like expand to several letters.
    """
    folding_map = _build_folding_map()
    latin1_map = {char: repl for char, repl in folding_map.items() if char <= "\xff"}
    multi_char_map = {char: repl for char, repl in folding_map.items() if len(repl) > 1}
    multi_char_lookup = from_json(lit(json.dumps(multi_char_map)), "map<string,string>")

    def expand_char(char: Column) -> Column:
        return when(octet_length(char) == 1, char).otherwise(multi_char_lookup[char])

    expanded = array_join(
        transform(split(_translate(text, folding_map), ""), expand_char), ""
    )
    folded = when(rlike(text, lit(_RARE_CHAR_PATTERN)), expanded).otherwise(
        _translate(text, latin1_map)
    )
    return regexp_replace(folded, _NON_ASCII_PATTERN, "")


def words(text: Column | str) -> Column:
    """Return the alphanumeric tokens of the ASCII-folded ``text``, in order."""
    return regexp_extract_all(fold(text), lit(_WORD_PATTERN), 0)


def slug(text: Column | str, separator: str = "-") -> Column:
    """Slugify values like :func:`slug_name`. ``M12x1,5`` becomes ``m12x15``; null stays null."""
    normalized = regexp_replace(fold(text), _COMMA_BETWEEN_DIGITS, "")
    return array_join(regexp_extract_all(normalized, lit(_WORD_PATTERN), 0), separator)


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def normal_code(code: Column | str) -> Column:
    """Normalize a code to uppercase ASCII alphanumerics without leading zeros, or null if empty."""
    alphanumeric = regexp_replace(
        translate(code, ascii_lowercase, ascii_uppercase), "[^A-Z0-9]", ""
    )
    return nullif(ltrim(alphanumeric, lit("0")), lit(""))
