"""Detect licenses by measuring how much each template improves compression of a block of text."""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrow_udf, make_valid_utf8, sort_array

from gearlake.llm.license_texts import CUE_WORDS, TEMPLATES, LicenseTemplate
from gearlake.llm.rows import text_or_empty

_NOTICE_SCHEMA = (
    "struct<license:string,start:long,end:long,saved_bytes:long,similarity:double,"
    "missing:array<string>,added:array<string>>"
)

_WORD_PATTERN = r"[^\W_]+(?:\.\d+)*"
_HOLDER, _HOLDER_WORDS = "*", 12
_NEGATIONS = {"not", "never", "longer"}

# Words of context on each side of a cue. A narrow block makes short notices easier to detect.
_NEAR_WORDS = 8


class LicenseNotice(NamedTuple):
    """A span ``[start, end)`` that matches a template, with its word-level differences."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = CUE_WORDS,
    min_similarity: float = 0.85,
    shortlist: int = 6,
) -> DataFrame:
    """Find the license notices in each text, in a single pass without a shuffle.

    A block is the text around cue words. It is compressed once per template, using the template as
    a raw zstandard dictionary, and templates are ranked by bytes saved relative to their own size.
    The top ``shortlist`` are diffed against the block word by word, ignoring case, punctuation and
    line breaks. The best match is removed and the rest of the block is rescanned. Adds or replaces
    these columns:

    * ``notices``: a :class:`LicenseNotice` for each match that reaches ``min_similarity``, with
      offsets in code points.
    * ``licenses``: the sorted, distinct licenses of the notices that match exactly.
    * ``altered``: whether any notice differs from its template, such as by an added "not", and so
      needs manual review.

    Null or empty texts have no notices, and long texts are never truncated. Ties are broken by
    template order. Returns one output row per input row.
    """
    for template in templates:
        if not any(cue.lower() in template.text.lower() for cue in cues):
            raise ValueError(
                f"a wording of {template.license} has no cue and could never be found"
            )

    @arrow_udf(f"array<{_NOTICE_SCHEMA}>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, cues, min_similarity, shortlist)
        word_list_type = pa.list_(pa.string())
        field_types = [
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.int64(),
            pa.float64(),
            word_list_type,
            word_list_type,
        ]
        for texts in batches:
            has_cue = pc.match_substring_regex(
                texts, scanner.cues.pattern, ignore_case=True
            )
            notices = [
                scanner.scan(t.as_py()) if c else []
                for t, c in zip(texts, has_cue.to_pylist())
            ]
            yield pa.array(
                notices, pa.list_(pa.struct(zip(LicenseNotice._fields, field_types)))
            )

    exact_matches = F.filter(
        "notices", lambda notice: F.size(notice.missing) + F.size(notice.added) == 0
    )
    return docs.withColumn(
        "notices", scan(make_valid_utf8(text_or_empty()))
    ).withColumns(
        {
            "licenses": sort_array(array_distinct(exact_matches.license)),
            "altered": F.size(exact_matches) < F.size("notices"),
        }
    )


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    # Pin the parameters, since zstandard would otherwise derive them from the dictionary size.
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=12,
        chain_log=12,
        min_match=4,
        strategy=zstandard.STRATEGY_BTOPT,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class LicenseScanner:
    """Match text against license templates, using compressors that are built once per task."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: Sequence[str],
        min_similarity: float,
        shortlist: int,
    ):
        self.cues = re.compile("|".join(map(re.escape, cues)), re.IGNORECASE)
        self._licenses = [template.license for template in templates]
        self._min_similarity = min_similarity
        self._shortlist = shortlist
        self._wordings = [
            list(map(_normalize_word, re.findall(rf"{_WORD_PATTERN}|\*", t.text)))
            for t in templates
        ]
        encoded = [" ".join(words).encode() for words in self._wordings]
        self._plain = _build_compressor(None)
        self._primed = [_build_compressor(text) for text in encoded]
        self._sizes = [len(self._plain.compress(text)) for text in encoded]
        # Twice the longest span without a cue, to allow for indentation and comment markers.
        self._reach = 2 * max(
            len(part) for t in templates for part in self.cues.split(t.text)
        )
        self._stride = 2 * max(map(len, self._wordings))

    def scan(self, text: str) -> list[LicenseNotice]:
        """Return the notices in a text in order, keeping the better match when two overlap."""
        candidates, accepted = [], []
        for block in self._blocks(text):
            for notice in self._notices([_normalize_word(word[0]) for word in block]):
                start = block[notice.start].start()
                end = block[notice.end - 1].end()
                candidates.append(notice._replace(start=start, end=end))
        for notice in sorted(candidates, key=lambda notice: notice.start):
            if accepted and notice.start < accepted[-1].end:
                notice = max(accepted.pop(), notice, key=_match_score)
            accepted.append(notice)
        return [_with_negations(notice, text) for notice in accepted]

    def ranking(self, words: list[str]) -> list[tuple[int, int]]:
        """Return ``(template index, bytes saved)``, ranked by savings relative to template size."""
        block = " ".join(words).encode()
        baseline_size = len(self._plain.compress(block))
        saved_bytes = [
            baseline_size - len(compressor.compress(block))
            for compressor in self._primed
        ]
        return sorted(
            enumerate(saved_bytes), key=lambda entry: -entry[1] / self._sizes[entry[0]]
        )

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield overlapping word windows over each cue cluster, and a narrow window per cue."""
        clusters = []
        for cue in self.cues.finditer(text):
            start = max(cue.start() - self._reach, 0)
            end = cue.end() + self._reach
            if clusters and start <= clusters[-1][1]:
                start = clusters.pop()[0]
            clusters.append((start, end))
        for start, end in clusters:
            words = list(re.compile(_WORD_PATTERN).finditer(text, start, end))
            for offset in range(0, max(len(words) - self._stride, 1), self._stride):
                yield words[offset : offset + 2 * self._stride]
            for idx, word in enumerate(words):
                if self.cues.search(word[0]):
                    yield words[max(idx - _NEAR_WORDS, 0) : idx + _NEAR_WORDS + 1]

    def _notices(self, words: list[str]) -> Iterator[LicenseNotice]:
        """Yield the best match in a block, then repeat on the words before and after it."""
        pending_spans = [(0, len(words))]
        while pending_spans:
            start, end = pending_spans.pop()
            if self.cues.search(" ".join(words[start:end])):
                top_templates = self.ranking(words[start:end])[: self._shortlist]
                candidates = (
                    self._compare(*entry, words[start:end]) for entry in top_templates
                )
                matches = [
                    notice
                    for notice in candidates
                    if notice.similarity >= self._min_similarity
                ]
                if best := max(matches, key=_match_score, default=None):
                    yield best._replace(start=start + best.start, end=start + best.end)
                    pending_spans += [
                        (start, start + best.start),
                        (start + best.end, end),
                    ]

    def _compare(
        self, template_idx: int, saved_bytes: int, words: list[str]
    ) -> LicenseNotice:
        """Compute the word-level diff between a template and its best-matching span of words."""
        template_words = self._wordings[template_idx]
        runs = SequenceMatcher(
            None, template_words, words, autojunk=False
        ).get_matching_blocks()[:-1]
        # Trim short runs far from the others; they are spurious matches in the surrounding text.
        while (
            len(runs) > 1
            and runs[1].b - runs[0].b > runs[1].a - runs[0].a + 2 * runs[0].size
        ):
            del runs[0]
        while (
            len(runs) > 1
            and runs[-1].b - runs[-2].b
            > len(template_words) - runs[-2].a + runs[-1].size
        ):
            del runs[-1]
        start, end = (runs[0].b, runs[-1].b + runs[-1].size) if runs else (0, 0)

        missing = []
        added = []
        template_pos = 0
        text_pos = start
        for template_start, text_start, size in [*runs, (len(template_words), end, 0)]:
            deleted, inserted = (
                template_words[template_pos:template_start],
                words[text_pos:text_start],
            )
            if (
                deleted != [_HOLDER]
                or len(inserted) > _HOLDER_WORDS
                or _NEGATIONS.intersection(inserted)
            ):
                missing += [word for word in deleted if word != _HOLDER]
                added += inserted
            template_pos = template_start + size
            text_pos = text_start + size
        num_matched = 2 * sum(run.size for run in runs)
        similarity = num_matched / max(num_matched + len(missing) + len(added), 1)
        return LicenseNotice(
            self._licenses[template_idx],
            start,
            end,
            saved_bytes,
            similarity,
            missing,
            added,
        )


def _with_negations(notice: LicenseNotice, text: str) -> LicenseNotice:
    """Record negations in the three words before a notice, within its sentence, as added words."""
    sentence = re.split(r"[.!?]", text[max(notice.start - 100, 0) : notice.start])[-1]
    negations = [
        word
        for word in re.findall(_WORD_PATTERN, sentence.lower())[-3:]
        if word in _NEGATIONS
    ]
    return notice._replace(added=negations + notice.added)


def _match_score(notice: LicenseNotice) -> tuple[float, float]:
    """Score a match by its length, with a heavy penalty for differences from the template."""
    return (notice.end - notice.start) * notice.similarity**4, notice.similarity
