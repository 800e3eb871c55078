"""Keyed, format-preserving pseudonymization of personal identifiers and dates.

A pseudonym depends only on the original value and the secret. Equal values therefore map to the
same pseudonym across documents, runs and clusters without a lookup table, and distinct values never
collide. Anyone with the secret can reverse the mapping, so this is not anonymization.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.batches import make_batch_udf, make_struct_array
from pitchframe.llm.feistel import KeyedPermutation
from pitchframe.llm.identifiers import IDENTIFIER_FORMATS, IDENTIFIER_KINDS

# A match must not be part of a longer word or decimal number, though a time may follow a date.
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?!(?<=\d\.)\d)"
_END_BOUNDARY = r"(?:(?![A-Za-z0-9]|(?<=\d)\.\d)|(?=T\d\d:))"
# Every identifier format contains a match for this pattern, and none spans a line break.
_PREFILTER_PATTERN = r"@|[0-9][0-9. -]"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
)
_RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, length: int>>"
)


def pseudonymize(
    docs: DataFrame,
    secret: str | bytes,
    kinds: Collection[str] = IDENTIFIER_KINDS,
    text_col: str = "text",
) -> DataFrame:
    """Replace PII in each row's text with pseudonyms and add ``pii_spans``, without a shuffle.

    Supported ``kinds`` are defined in ``identifiers``. Values that fail validation, such as a card
    number with a wrong check digit or February 30, are left unchanged. Valid values always change.
    Text length is preserved, so each span (``kind``, zero-based ``start`` and ``length``, in code
    points) locates both the original value and its pseudonym.

    Dates keep the width of each field. ``1976-07-04``, ``1976/07/04`` and ``04.07.1976`` therefore
    map to the same date, but other formats are only guaranteed to map consistently within the same
    format: ``7/4/1976`` and ``07/04/1976`` may map to different dates.

    Null and empty texts are unchanged and have no spans. Long texts are scanned in full. Duplicate
    rows are preserved, empty input returns no rows, and other columns pass through, except that an
    existing ``pii_spans`` column is overwritten.
    """
    return _rewrite_documents(
        docs, _PiiRewriter(KeyedPermutation.from_secret(secret), kinds), text_col
    )


def depseudonymize(
    docs: DataFrame,
    secret: str | bytes,
    kinds: Collection[str] = IDENTIFIER_KINDS,
    text_col: str = "text",
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same secret and kinds."""
    return _rewrite_documents(
        docs,
        _PiiRewriter(KeyedPermutation.from_secret(secret, step=-1), kinds),
        text_col,
    )


def pseudonymize_text(
    text: Column | str, secret: str | bytes, kinds: Collection[str] = IDENTIFIER_KINDS
) -> Column:
    """Return the text that ``pseudonymize`` produces as a column expression, without spans."""
    rewriter = _PiiRewriter(KeyedPermutation.from_secret(secret), kinds)
    return F.coalesce(_changes(text, rewriter)["text"], text)


def _changes(text: Column | str, rewriter: _PiiRewriter) -> Column:
    return make_batch_udf(rewriter.changes, _RESULT_SCHEMA)(F.make_valid_utf8(text))


def _rewrite_documents(
    docs: DataFrame, rewriter: _PiiRewriter, text_col: str
) -> DataFrame:
    return docs.withColumn("pii_spans", _changes(text_col, rewriter)).withColumns(
        {
            text_col: F.coalesce("pii_spans.text", text_col),
            "pii_spans": F.col("pii_spans.spans"),
        }
    )


class _PiiRewriter:
    def __init__(self, permutation: KeyedPermutation, kinds: Collection[str]) -> None:
        if not kinds or set(kinds) - set(IDENTIFIER_KINDS):
            raise ValueError(f"kinds must be chosen from {', '.join(IDENTIFIER_KINDS)}")
        self._permutation = permutation
        self._formats = [fmt for fmt in IDENTIFIER_FORMATS if fmt.kind in kinds]
        self._patterns = [self._standing_alone(fmt.pattern) for fmt in self._formats]
        self._any_format = self._standing_alone(
            "|".join(fmt.pattern for fmt in self._formats)
        )
        self._hint = re.compile(_PREFILTER_PATTERN)

    @staticmethod
    def _standing_alone(pattern: str) -> re.Pattern:
        return re.compile(f"{_START_BOUNDARY}(?:{pattern}){_END_BOUNDARY}", re.ASCII)

    def changes(self, texts: pa.Array) -> pa.Array:
        """Return each row's rewritten text (null if unchanged) and its PII spans."""
        rewritten = [None] * len(texts)
        spans = [[]] * len(texts)
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        for row in np.flatnonzero(prefilter_mask).tolist():
            text = texts[row].as_py()
            parts, spans[row], last_end = [], [], 0
            for kind, start, pseudonym in self._find(text):
                parts += text[last_end:start], pseudonym
                spans[row].append((kind, start, len(pseudonym)))
                last_end = start + len(pseudonym)
            if parts:
                rewritten[row] = "".join(parts) + text[last_end:]
        return make_struct_array(
            text=pa.array(rewritten, pa.string()), spans=pa.array(spans, _SPANS_TYPE)
        )

    def _find(self, text: str) -> Iterator[tuple[str, int, str]]:
        """Yield the kind, start and pseudonym of each valid identifier.

        Lines that do not match the prefilter are skipped.
        """
        line_end = 0
        while prefilter_match := self._hint.search(text, line_end):
            position = text.rfind("\n", 0, prefilter_match.start()) + 1
            line_end = text.find("\n", prefilter_match.start()) + 1 or len(text)
            while candidate := self._any_format.search(text, position, line_end):
                start = candidate.start()
                position = start + 1
                for fmt, pattern in zip(self._formats, self._patterns):
                    match = pattern.match(text, start)
                    if match and (
                        pseudonym := fmt.permute(match[0], self._permutation)
                    ):
                        yield fmt.kind, start, pseudonym
                        position = match.end()
                        break
