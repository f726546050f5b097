"""Detect credentials in text by regex pattern and by entropy, using built-in Spark functions.

Patterns match credentials with a known format. For the rest, every long run of one character class is a candidate. A
sliding window moves over the candidate, updating its character counts and Shannon entropy one character at a time. A
candidate is a secret if any window meets the entropy threshold and contains no allow-listed text.

Each row is scanned independently, so no shuffle is needed.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    char,
    concat,
    exists,
    get,
    least,
    length,
    lit,
    overlay,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from starcast.llm.expressions import find_all, let, null_to_empty, prefix_sum

ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class SecretPattern:
    """A known credential format.

    The secret is capture group ``group``, which must end where the match ends and be at least ``min_length`` long.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet and the minimum entropy, in bits per character, at which a ``window`` counts as random."""

    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window of that class.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.45),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.7
    ),
)

# High-entropy false positives: UUIDs; numbers, words, identifiers and paths; example keys from documentation; and
# placeholder or alphabet-sequence substrings.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]++)*+)[0-9]*+(?:[/_+-]++|$))++$",
    r"^.*+(?<=EXAMPLE|EXAMPLEKEY)",
    r"(?i:example|placeholder|x{6,}+|abcdefgh(?:ijklmnopqrstuvwxyz)?|01234567(?:89)?)",
)

# Candidates are scanned in chunks of this many windows, stopping at the first chunk with a high-entropy window.
_CHUNK_SIZE = 256
_MAX_ASCII = 127


def _find_matches_with_offsets(text: Column, regex: str, group: int = 0) -> Column:
    """Return each match's ``end`` offset, its ``length``, and the given capture group as ``value``.

    The end offset is the cumulative length of all gaps and matches up to and including that match.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        ends = prefix_sum(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = find_all(text, regex, group) if group else matches
        lengths = transform(matches, lambda match: length(match))
        match_structs = arrays_zip(values, ends, lengths).cast(
            "array<struct<value: string, end: int, length: int>>"
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    return let(find_all(text, regex), add_offsets)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy in bits per character, or null if the string is shorter than one window.

    A window of w characters with character counts c has entropy log w - (sum of c log c) / w. Each step changes two
    counts, and therefore only two terms of that sum. The counts are packed into one byte per ASCII character.
    """
    window = char_class.window
    if not 0 < window <= _MAX_ASCII:
        raise ValueError(f"a window must have from 1 to {_MAX_ASCII} characters")
    entropy_terms = lit(
        [count * math.log2(max(count, 1)) for count in range(window + 1)]
    )

    def update_count(state: Column, character: Column, delta: int) -> Column:
        code = F.ascii(character.cast("string"))
        count = F.ascii(substring(state["counts"], code, 1).cast("string"))
        return struct(
            overlay(state["counts"], char(count + delta).cast("binary"), code).alias(
                "counts"
            ),
            (
                state["total"] + entropy_terms[count + delta] - entropy_terms[count]
            ).alias("total"),
            state["least"].alias("least"),
        )

    def scan_windows(ascii_bytes: Column) -> Column:
        def slide_window(state: Column, end: Column) -> Column:
            def update_min_and_evict(extended_state: Column) -> Column:
                updated_state = extended_state.withField(
                    "least", least(extended_state["least"], extended_state["total"])
                )
                evicted_char = substring(ascii_bytes, end - window + 1, 1)
                return when(
                    end >= window, update_count(updated_state, evicted_char, -1)
                ).otherwise(extended_state)

            return let(
                update_count(state, substring(ascii_bytes, end, 1), 1),
                update_min_and_evict,
            )

        initial_state = struct(
            lit(bytes(_MAX_ASCII)).alias("counts"),
            lit(0.0).alias("total"),
            lit(None).cast("double").alias("least"),
        )
        min_total = aggregate(
            sequence(lit(1), length(ascii_bytes)), initial_state, slide_window
        )["least"]
        return when(
            length(ascii_bytes) >= window, math.log2(window) - min_total / window
        )

    # Cast to binary for constant-time indexing; a string would be scanned from the start at every step.
    return let(candidate.cast("binary"), scan_windows)


def _find_pattern_secrets(text: Column, pattern: SecretPattern) -> Column:
    matches = _find_matches_with_offsets(text, pattern.regex, pattern.group)
    return F.filter(matches, lambda match: length(match["value"]) >= pattern.min_length)


def _find_high_entropy_strings(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_high_entropy(chunk: Column) -> Column:
        has_enough_distinct_chars = (
            size(array_distinct(split(chunk, ""))) >= 2**char_class.min_bits
        )
        return has_enough_distinct_chars & (
            max_window_entropy(chunk, char_class) >= char_class.min_bits
        )

    def has_high_entropy_window(part: Column) -> Column:
        def check_chunk(start: Column) -> Column:
            return let(
                substring(part, start, _CHUNK_SIZE + char_class.window - 1).cast(
                    "string"
                ),
                is_high_entropy,
            )

        last_start = length(part) - char_class.window + 1
        return when(
            last_start > 0,
            exists(sequence(lit(1), last_start, lit(_CHUNK_SIZE)), check_chunk),
        )

    def is_secret(candidate: Column) -> Column:
        parts = split(candidate["value"], "|".join(allow_list) or "(?!)")
        return exists(parts.cast("array<binary>"), has_high_entropy_window)

    return F.filter(
        _find_matches_with_offsets(
            text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        ),
        is_secret,
    )


def _to_spans(
    secrets: Column, order: int, kind: str, whole_matches: bool = False
) -> Column:
    def to_span(secret: Column) -> Column:
        start = secret["end"] - (
            secret["length"] if whole_matches else length(secret["value"])
        )
        return struct(
            start.alias("start"),
            lit(order).alias("order"),
            secret["end"].alias("end"),
            lit(kind).alias("kind"),
        )

    return transform(secrets, to_span)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column, an array of ``start, end, kind`` spans found in each row's full ``text``.

    Spans cover only the secret, using zero-based code point offsets with an exclusive end. They are sorted by start,
    then by pattern order (kind ``entropy`` last), then by end. Spans of different kinds may overlap. ``allow_list``
    holds regexes searched for in each entropy candidate. Windows that overlap a match are suppressed, but results from
    ``patterns`` never are. With ``whole_matches``, a span covers the full match, including e.g. an assignment's name.

    A null or empty text has no secrets, duplicate rows are scanned individually, and empty input gives empty output.
    Other columns pass through, but an existing ``secrets`` column is replaced.
    """
    text = null_to_empty("text")
    span_arrays = [
        _to_spans(
            _find_pattern_secrets(text, pattern), order, pattern.kind, whole_matches
        )
        for order, pattern in enumerate(patterns)
    ]
    span_arrays += [
        _to_spans(
            _find_high_entropy_strings(text, char_class, allow_list),
            len(patterns),
            ENTROPY_KIND,
        )
        for char_class in char_classes
    ]
    distinct_spans = let(
        sort_array(concat(*span_arrays)),
        lambda spans: F.filter(
            spans, lambda span, index: ~span.eqNullSafe(get(spans, index - 1))
        ),
    )
    return docs.withColumn(
        "secrets", transform(distinct_spans, lambda span: span.dropFields("order"))
    )
