"""Chat template for formatting and parsing conversation turns."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
)

from gearlake.llm.rows import let

# Spark locates a code point by scanning the string, so spans are read from chunks of this length.
_CHUNK_SIZE = 256


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit the roles and turns of a conversation.

    The default format is ``<s>[INST]user[/INST]Hello</s>[INST]assistant[/INST]Hi</s>``.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first
    character of any marker. This is lossless, and stops text from ending or injecting a turn.
    """

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 4 or any(
            len(m) < 2 or "\\" in m for m in self.markers
        ):
            raise ValueError(
                "markers must differ, have two characters or more, and no backslash"
            )
        for marker, other in product(self.markers, repeat=2):
            suffixes = tuple(marker[i:] for i in range(1, len(marker)))
            if other.startswith(suffixes) or (marker != other and marker in other):
                raise ValueError(f"the markers {marker!r} and {other!r} can overlap")

    @property
    def markers(self) -> tuple[str, ...]:
        """The template's four delimiter strings."""
        return self.begin, self.role_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape backslashes and markers so that the result contains no marker."""
        marker_pattern = "|".join(
            f"{_escape_regex(m[0])}(?={_escape_regex(m[1:])})" for m in self.markers
        )
        return regexp_replace(text, rf"\\|{marker_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore text escaped by :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def head(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return concat(lit(self.role_start), self.escape(role), lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""

        def parse_turn(segment: Column) -> Column:
            role = substring_index(segment, self.role_end, 1)
            text = substring_index(
                substring_index(segment, self.role_end, -1), self.turn_end, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = split(formatted, _escape_regex(self.role_start))
        return transform(F.filter(segments, lambda _, i: i > 0), parse_turn)

    def under_mask(self, formatted: Column, spans: Column) -> Column:
        """Concatenate and unescape the text covered by ``spans``, with no separator."""

        def concat_spans(chunks: Column) -> Column:
            return concat_ws(
                "", transform(spans, lambda span: _extract_span(chunks, span))
            )

        chunked = regexp_extract_all(formatted, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
        return self.unescape(let(chunked, concat_spans))


def _extract_span(chunks: Column, span: Column) -> Column:
    chunk_indices = sequence(
        *(floor(offset / _CHUNK_SIZE).cast("int") for offset in (span.start, span.end))
    )
    chunk_text = concat_ws("", transform(chunk_indices, lambda i: get(chunks, i)))
    return chunk_text.substr(
        (span.start % _CHUNK_SIZE + 1).cast("int"), (span.end - span.start).cast("int")
    )
