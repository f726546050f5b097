"""Language identification in two steps: first the family, then the language within it.

Both steps use linear support vector machines on hashed character n-grams. Each family has one against all the others,
so their number grows only with that of the families. Within a family the machines are one-versus-one: a machine that
only has to tell two close relatives apart spends its weights on their differences, not on what they share.

The machines are fitted side by side in tasks, on a sample of bounded size. Prediction reads every whole text once and
shuffles nothing.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, xxhash64

from starcast.llm.rows import sample_per_group, text_sample_key, with_sampled_texts
from starcast.llm.tasks import code_points, sigmoid, map_texts
from starcast.operators.joins import lookup
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily taken for one another. Any other language is a family of its own, with
# its variants, such as zh-TW.
LANGUAGE_FAMILIES = {
    "arabic script": ("ar", "fa", "ps", "ur"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

FEATURE_BITS = 13
MAX_NGRAM_LENGTH = 4
# Besides the whole text, an example is taken from this many words in its middle, so that short texts are learned too.
SNIPPET_WORDS = (2, 8)

# One side of a machine gets at most as many examples as this many languages have, drawn evenly from all of its own.
LANGUAGES_PER_SIDE = 6

# A model travels with every task, so one of more machines, which take 32 kB each, is refused.
MAX_CLASSIFIERS = 4_096

BinaryProblem = tuple[list[str], list[str]]

_FEATURE_DTYPE = np.dtype([("bucket", "<i4"), ("value", "<f4")])
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A text on a machine's margin counts as 95% certain.
_MARGIN_LOG_ODDS = 3.0


def _normalize_text(text: str) -> np.ndarray:
    """The lower-cased text between spaces, with one space for each run of ASCII characters that are no letters."""
    characters = code_points(f" {text.lower()} ")
    is_gap = (characters < ord("a")) | ((characters > ord("z")) & (characters < 0x80))
    return np.where(is_gap, ord(" "), characters)[
        np.append(True, ~(is_gap[1:] & is_gap[:-1]))
    ]


def _extract_features(text: str) -> np.ndarray:
    """The square roots of the shares of the hashed n-grams: a unit vector, whatever the text's length."""
    characters = _normalize_text(text)
    hashes = np.zeros(len(characters) + 1, np.uint32)
    counts = np.zeros(2**FEATURE_BITS, np.int64)
    for start in range(min(MAX_NGRAM_LENGTH, len(characters))):
        hashes = (hashes[:-1] + characters[start:]) * _HASH_MULTIPLIER
        counts += np.bincount(hashes >> (32 - FEATURE_BITS), minlength=len(counts))
    return np.sqrt(counts.astype(np.float32) / int(counts.sum()))


def _build_training_examples(text: str) -> list[bytes]:
    """The non-zero features of a text and of its snippets."""
    words = text.split()
    snippets = (
        " ".join(words[len(words) // 2 :][:n_words])
        for n_words in SNIPPET_WORDS
        if n_words < len(words)
    )
    vectors = map(_extract_features, [text, *snippets])
    return [
        np.rec.fromarrays([np.flatnonzero(one), one[one > 0]], _FEATURE_DTYPE).tobytes()
        for one in vectors
    ]


def _fit_svm(examples: pa.Table, cost: float, tolerance: float = 0.01) -> pa.Table:
    """One machine with squared hinge loss, by dual coordinate descent (Hsieh and others, ICML 2008)."""
    examples = examples.sort_by([("features", "ascending"), ("side", "ascending")])
    vectors = [
        np.frombuffer(packed, _FEATURE_DTYPE)
        for packed in examples["features"].to_pylist()
    ]
    sides = examples["side"].to_pylist()
    signed = [
        (one["bucket"].astype(np.intp), side * one["value"])
        for one, side in zip(vectors, sides)
    ]
    weights = np.zeros(2**FEATURE_BITS)
    duals = [0.0] * len(signed)
    ridge = 1 / (2 * cost)
    random = np.random.default_rng(0)
    violation = np.inf
    while violation > tolerance:
        violation = 0.0
        for example in random.permutation(len(signed)).tolist():
            buckets, values = signed[example]
            slope = float(weights[buckets] @ values) - 1 + ridge * duals[example]
            step = max(-duals[example], -slope / (1 + ridge))
            if step:
                duals[example] += step
                weights[buckets] += step * values
                violation = max(violation, abs(step))
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One machine for each two of ``classes``, in the order of ``combinations``. A positive margin is for the first."""

    classes: Sequence[str]
    weights: np.ndarray

    @staticmethod
    def duels(groups: Sequence[list[str]]) -> list[BinaryProblem]:
        """The languages on the two sides of each machine."""
        return list(combinations(groups, 2))

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """The class with most votes, then the largest summed margin; and how sure its closest win is."""
        margins = {name: [] for name in self.classes}
        for (first, second), margin in zip(
            combinations(self.classes, 2), (self.weights @ features).tolist()
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        best = max(
            margins,
            key=lambda name: (
                sum(margin > 0 for margin in margins[name]),
                sum(margins[name]),
            ),
        )
        return best, float(
            sigmoid(_MARGIN_LOG_ODDS * min(margins[best], default=np.inf))
        )


@dataclass(frozen=True)
class OneVsRestClassifier:
    """One machine for each of three or more ``classes`` against all the others."""

    classes: Sequence[str]
    weights: np.ndarray

    @staticmethod
    def duels(groups: Sequence[list[str]]) -> list[BinaryProblem]:
        """The languages on the two sides of each machine."""
        return [
            (group, [code for other in groups if other is not group for code in other])
            for group in groups
        ]

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """The class with the largest margin, and how sure its lead over the next is."""
        margins = self.weights @ features
        best, second = np.argsort(-margins, kind="stable")[:2]
        return self.classes[best], float(
            sigmoid(_MARGIN_LOG_ODDS * (margins[best] - margins[second]) / 2)
        )


@dataclass(frozen=True)
class LanguageModel:
    """The choice between the families, and for each family the vote between its languages."""

    families: OneVsRestClassifier | OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def identify(self, text: str) -> tuple[str, str | None, float]:
        """The language of one text, its family, and a confidence from 0 to 1."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, None, 0.0
        features = _extract_features(text)
        family, family_confidence = self.families.winner(features)
        language, confidence = self.languages[family].winner(features)
        return language, family, family_confidence * confidence


def _fit_svms(
    sample: DataFrame, duels: Sequence[BinaryProblem], cost: float
) -> list[np.ndarray]:
    """The weights for each duel of some languages against others."""
    sides = [
        (machine, language, side, LANGUAGES_PER_SIDE / len(languages))
        for machine, duel in enumerate(duels)
        for side, languages in zip((1, -1), duel)
        for language in languages
    ]
    roles = create_local_df(
        sample.sparkSession, sides, "machine int, lang string, side int, share double"
    )
    examples = sample.select(
        "lang",
        explode(
            map_texts("text", _build_training_examples, pa.list_(pa.binary()))
        ).alias("features"),
    )
    cast = lookup(
        examples.withColumn("ticket", xxhash64("features")), roles, "lang", "inner"
    )
    drawn = cast.filter(F.abs(xxhash64("ticket", "machine") / 2.0**63) <= col("share"))
    spread = drawn.select("machine", "side", "features").repartition(
        max(1, min(4 * len(duels), 256)), "machine"
    )
    fitted = spread.groupBy("machine").applyInArrow(
        lambda own: _fit_svm(own, cost), "machine int, weights binary"
    )
    return [
        np.frombuffer(weights, np.float32) for _, weights in sorted(fitted.collect())
    ]


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    texts_per_language: int = 1000,
    cost: float = 1.0,
) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of at most ``texts_per_language`` different texts each.

    Texts without a letter teach nothing and are left out. ``cost`` weighs errors against the margin's width. Labels
    that would need more than ``MAX_MACHINES`` are an error.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    drawn = materialize(
        sample_per_group(
            labelled.select("lang", text_sample_key()).distinct(),
            texts_per_language,
            ["lang"],
        )
    )
    family_of = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    members = defaultdict(list)
    for (language,) in sorted(
        drawn.select("lang").distinct().take(2 * MAX_CLASSIFIERS)
    ):
        primary = re.split("[-_]", language.lower())[0]
        members[family_of.get(language, family_of.get(primary, primary))].append(
            language
        )

    ballots = [
        (OneVsRestClassifier if len(members) > 2 else OneVsOneClassifier, members)
    ]
    ballots += [
        (OneVsOneClassifier, {language: [language] for language in languages})
        for languages in members.values()
    ]
    duels = [kind.duels(list(ballot.values())) for kind, ballot in ballots]
    if sum(map(len, duels)) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these labels would need over {MAX_CLASSIFIERS} machines; merge or drop some"
        )
    weights = iter(_fit_svms(with_sampled_texts(drawn, labelled), sum(duels, []), cost))
    votes = [
        kind(
            list(ballot),
            np.array([next(weights) for _ in its_duels]).reshape(-1, 2**FEATURE_BITS),
        )
        for (kind, ballot), its_duels in zip(ballots, duels)
    ]
    return LanguageModel(votes[0], dict(zip(members, votes[1:])))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add to every row ``language``, a struct ``code, family, score`` that depends on its whole ``text`` alone.

    A text that is null, empty or without a letter is ``und`` with score 0, and so is every text if there was nothing
    to learn from. A tied vote goes by margins and then by code. Repeated rows each get their result, an empty table
    stays empty, and other columns pass through, except that ``language`` is replaced.
    """
    result = pa.struct(
        [("code", pa.string()), ("family", pa.string()), ("score", pa.float64())]
    )
    return docs.withColumn("language", map_texts("text", model.identify, result))
