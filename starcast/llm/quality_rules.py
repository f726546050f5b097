"""Rule-based quality filtering with adaptive thresholds per language and source, using built-in Spark functions.

Texts are read once and reduced to a few counts. Each rule's signal is summarised in a quantile sketch per language and
source, the quartiles give that group's outlier thresholds (Tukey fences), and the thresholds are joined back to the
counts. Symbol rates that are normal for code, or word lengths that are normal for German, are therefore accepted in
those groups but still rejected elsewhere. Unlike a fixed percentile, this rejects nothing in a group without outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starcast.functions.columns import double
from starcast.llm import quantile_sketch
from starcast.llm.expressions import WORD_PATTERN, find_all, let, null_to_empty
from starcast.operators.joins import join_on, lookup
from starcast.sources.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """An outlier rule that checks whether the ratio of two ``text_counts`` fields is too low, too high or either.

    ``min_spread`` is a floor on the interquartile range, since clean texts often all have the same value.
    """

    name: str
    count: str
    per: str
    min_spread: float
    too_low: bool = False
    too_high: bool = True

    def signal(self) -> Column:
        """Return the ratio ``count / per``, or null for a text with no words."""
        return try_divide(self.count, self.per)


RULES = (
    Rule("symbols", "n_symbols", "word_chars", min_spread=0.01),
    Rule("capitals", "n_capitals", "word_chars", min_spread=0.08),
    Rule(
        "letters",
        "n_letters",
        "word_chars",
        min_spread=0.1,
        too_low=True,
        too_high=False,
    ),
    Rule("word_length", "word_chars", "n_words", min_spread=1.0, too_low=True),
    Rule("echoes", "n_echo_words", "n_words", min_spread=0.06),
    Rule("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    Rule("repeated_passages", "n_repeat_words", "n_words", min_spread=0.08),
)


def _ngram_hashes(words: Column) -> Column:
    """Hash the n-gram starting at each word. Each pass doubles the n-gram length by combining two adjacent halves."""

    def combine_halves(hashes: Column, length: int) -> Column:
        shifted = F.slice(hashes, length + 1, size(hashes))
        return zip_with(
            hashes,
            shifted,
            lambda left, right: shiftleft(left, length).bitwiseXOR(right),
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for power in range(WINDOW_WORDS.bit_length() - 1):
        hashes = let(hashes, partial(combine_halves, length=2**power))
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return ngram["words"].eqNullSafe(prev_words) | ngram["words"].eqNullSafe(
                next_words
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    n_ngrams = greatest(size(words) - WINDOW_WORDS + 1, lit(0))
    # Most texts have no duplicate n-grams, so only build and sort the n-gram strings when a hash repeats.
    has_duplicate_hash = (
        size(array_distinct(F.slice(_ngram_hashes(words), 1, n_ngrams))) < n_ngrams
    )
    sorted_ngrams = sort_array(transform(sequence(lit(1), n_ngrams), build_ngram))
    return when(
        has_duplicate_hash,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` lines containing a word, ``n_dup_lines`` those that
    duplicate an earlier line, ``n_echo_words`` words equal to the previous word, and ``n_repeat_words`` words covered
    by 8-grams that occur more than once, including the first occurrence.
    """

    def count_matches(regex: str) -> Column:
        return regexp_count(text, lit(regex))

    def build_counts(words: Column, lines: Column) -> Column:
        word_chars = F.length(concat_ws("", words))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_echo_words": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "n_letters": word_chars - count_matches(r"[^a-z \p{L}\p{M}\s]"),
            "n_capitals": count_matches(r"\p{Lu}"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        find_all(text, WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


@dataclass(frozen=True)
class QualityRules:
    """A rule set whose thresholds lie ``reach`` interquartile ranges outside the quartiles of each ``by`` group.

    A group with fewer than ``min_group`` texts falls back to the merged sketches of the next coarser group: a rare
    source uses its language's thresholds, and a rare language uses the corpus-wide ones. Null keys form a normal group.

    A null or empty text has zero counts and is rejected. Long texts are never truncated. A signal equal to a threshold
    passes. Duplicate rows are counted and evaluated individually, and empty input gives empty output. Columns other
    than ``doc_id``, ``text`` and ``by`` do not affect the result, regardless of their names.
    """

    rules: Sequence[Rule] = RULES
    by: Sequence[str] = GROUP_COLUMNS
    reach: float = 3.0
    min_group: int = 100

    def counts(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Return any ``passthrough_cols``, followed by each document's group columns and ``text_counts``."""
        counts_df = docs.select(
            *passthrough_cols,
            *self.by,
            text_counts(null_to_empty("text")).alias("counts"),
        )
        return counts_df.select(*counts_df.columns[:-1], "counts.*")

    def sketches(self, counts: DataFrame) -> DataFrame:
        """Build one sketch per group and ``rule``. Sketches from separate batches can be stored and unioned."""
        signals = counts.select(
            *self.by, *(rule.signal().alias(rule.name) for rule in self.rules)
        )
        values = signals.unpivot(list(self.by), None, "rule", "value")
        return quantile_sketch.build_sketches(values, "value", [*self.by, "rule"])

    def thresholds(self, sketches: DataFrame) -> DataFrame:
        """Return one row per group, with a ``low, high`` struct column per rule. An unbounded side is null."""

        def estimate_quartiles(depth: int) -> DataFrame:
            keys = [*self.by[:depth], "rule"]
            estimates = quantile_sketch.estimate_quantiles(
                quantile_sketch.merge(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
            )
            has_enough_rows = col("n") >= (self.min_group if depth else 0)
            return estimates.select(
                *keys, when(has_enough_rows, struct("q1", "q3")).alias(f"level_{depth}")
            )

        depths = range(len(self.by), -1, -1)
        levels = estimate_quartiles(depths[0])
        for depth in depths[1:]:
            levels = join_on(
                levels, estimate_quartiles(depth), [*self.by[:depth], "rule"]
            )
        quartiles = coalesce(*(f"level_{depth}" for depth in depths))

        def compute_bounds(rule: Rule) -> Column:
            margin = self.reach * greatest(
                quartiles["q3"] - quartiles["q1"], lit(rule.min_spread)
            )
            matches_rule = col("rule") == rule.name
            low = (
                F.max(when(matches_rule, quartiles["q1"] - margin))
                if rule.too_low
                else double(None)
            )
            high = (
                F.max(when(matches_rule, quartiles["q3"] + margin))
                if rule.too_high
                else double(None)
            )
            return struct(low.alias("low"), high.alias("high")).alias(rule.name)

        return levels.groupBy(*self.by).agg(*map(compute_bounds, self.rules))

    def _judged(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        def flag_violation(rule: Rule) -> Column:
            bounds = col(rule.name)
            return when(
                (rule.signal() < bounds["low"]) | (rule.signal() > bounds["high"]),
                rule.name,
            )

        counts = materialize(self.counts(docs, passthrough_col))
        thresholds = materialize(self.thresholds(materialize(self.sketches(counts))))
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
            "n_words"
        )
        evaluated = lookup(counts, thresholds, self.by).select(
            *counts.columns,
            ((col("n_words") < MIN_WORDS) | is_repetitive).alias("base_failed"),
            array_compact(array(*map(flag_violation, self.rules))).alias(
                "broken_rules"
            ),
        )
        return evaluated.withColumn(
            "kept", ~col("base_failed") & (size("broken_rules") == 0)
        )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, group, counts, ``base_failed``, ``broken_rules`` and ``kept``.

        ``base_failed`` flags fixed limits that apply to all groups: under 20 words, or over 30% in repeated n-grams.
        """
        return self._judged(docs, col("doc_id"))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the full rows that ``verdicts`` keeps. Rows are carried with their counts, so no id is required."""
        return (
            self._judged(docs, struct("*").alias("row")).filter("kept").select("row.*")
        )
