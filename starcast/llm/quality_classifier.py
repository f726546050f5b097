"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages. Passage features cover character class frequencies, repetition and hashed words.
The ``attention`` network learns from document-level labels how to encode and weight passages, so a few low-quality
passages can determine the score of a long document where averaging would hide them.

The network is trained on a sample of bounded size. Scoring reads every passage of every text and needs no shuffle.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, make_valid_utf8, octet_length

from starcast.llm.attention import AttentionNetwork
from starcast.llm.expressions import null_to_empty
from starcast.llm.rows import sample_per_group, text_sample_key, with_sampled_texts
from starcast.llm.tasks import code_points, map_texts
from starcast.sources.tables import create_local_df

PASSAGE_CHARACTERS = 400
WORD_BUCKETS = 256
THRESHOLD = 0.3

# The first two classes are word separators. Ordinary punctuation (.,;:) is counted separately from emphatic (!?).
_CHAR_CLASSES = (
    "space",
    "line break",
    "lower",
    "upper",
    "letter",
    "digit",
    "stop",
    "exclamation",
    "punctuation",
    "other",
)
_SPECIAL_CHAR_CLASSES = {
    "\n": "line break",
    **dict.fromkeys(".,;:", "stop"),
    **dict.fromkeys("!?", "exclamation"),
}
_CATEGORY_CHAR_CLASSES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}
_N_STAT_FEATURES = len(_CHAR_CLASSES) + 5
_CHUNK_CHARACTERS = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    default_class = (
        "space"
        if character.isspace()
        else _CATEGORY_CHAR_CLASSES.get(
            category, _CATEGORY_CHAR_CLASSES.get(category[0], "other")
        )
    )
    return _CHAR_CLASSES.index(_SPECIAL_CHAR_CLASSES.get(character, default_class))


_CHAR_CLASS_LOOKUP = np.array(
    [_classify_char(chr(code)) for code in range(0x10000)], np.uint8
)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ (values >> 32)) * _HASH_MULTIPLIER


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def _bincount_2d(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        rows * shape[1] + columns, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _scan_characters(
    text: str, n_passages: int, chunk_size: int
) -> tuple[np.ndarray, ...]:
    """Return per-passage character class counts, plus each word boundary's offset, running hash and preceding class.

    A word's hash is the sum of its character bigram hashes, so the running sum is the only state that has to be
    carried from one chunk to the next.
    """
    padded = f" {text} "
    class_counts = np.zeros((n_passages, len(_CHAR_CLASSES)), np.int64)
    carry = np.uint64(0)
    boundary_chunks = []
    for start in range(0, len(text) + 1, chunk_size):
        codes = code_points(padded[start : start + chunk_size + 1])
        classes = _CHAR_CLASS_LOOKUP.take(codes, mode="clip")
        passage_ids = (
            np.arange(start, min(start + chunk_size, len(text)))
            * n_passages
            // max(1, len(text))
        )
        class_counts += _bincount_2d(
            passage_ids, classes[1 : len(passage_ids) + 1], class_counts.shape
        )
        word_codes = (codes * (classes > 1)).astype(np.uint64)
        hash_sums = carry + np.cumsum(_mix_hash(word_codes[:-1] << 21 | word_codes[1:]))
        boundaries = np.flatnonzero(np.diff(classes > 1))
        carry = hash_sums[-1]
        boundary_chunks.append(
            (start + boundaries, hash_sums[boundaries], classes[boundaries])
        )
    return class_counts, *map(np.concatenate, zip(*boundary_chunks))


def extract_passage_features(
    text: str, chunk_size: int = _CHUNK_CHARACTERS
) -> np.ndarray:
    """Split the text into equal-length passages and return one feature row for each. An empty text has one passage.

    Characters are processed ``chunk_size`` at a time to limit memory use. This does not affect the features.
    """
    n_passages = max(1, round(len(text) / PASSAGE_CHARACTERS))
    class_counts, boundaries, hash_sums, classes = _scan_characters(
        text, n_passages, chunk_size
    )
    starts = boundaries[::2]
    ends = boundaries[1::2]
    word_hashes = hash_sums[1::2] - hash_sums[::2]
    passage_ids = starts * n_passages // max(1, len(text))
    padded_hashes = np.append(np.zeros(2, np.uint64), word_hashes)

    bucket_counts = _bincount_2d(
        passage_ids,
        (word_hashes >> 40).astype(np.intp) % WORD_BUCKETS,
        (n_passages, WORD_BUCKETS),
    )
    n_characters, n_words = (
        np.maximum(1, counts.sum(axis=1, keepdims=True))
        for counts in (class_counts, bucket_counts)
    )
    word_stats = (
        np.log1p(ends - starts),
        word_hashes == padded_hashes[1:-1],
        _duplicate_mask(word_hashes + passage_ids.astype(np.uint64)),
        _duplicate_mask(word_hashes + 3 * padded_hashes[1:-1] + 7 * padded_hashes[:-2]),
        classes[1::2] > _CHAR_CLASSES.index("stop"),
    )
    mean_word_stats = (
        np.stack(
            [np.bincount(passage_ids, stat, n_passages) for stat in word_stats], axis=1
        )
        / n_words
    )
    return np.hstack(
        [
            np.sqrt(class_counts / n_characters),
            mean_word_stats,
            np.sqrt(bucket_counts / n_words),
        ],
        dtype=np.float32,
    )


@dataclass(frozen=True)
class QualityModel:
    """An attention network with the centre and scale used to standardise its input features."""

    network: AttentionNetwork
    centre: np.ndarray
    scale: np.ndarray

    def assess(self, text: str) -> tuple[float, np.ndarray]:
        """Return the probability that the text has label 1 and the attention weight of each passage."""
        features = (extract_passage_features(text) - self.centre) / self.scale
        result = self.network.forward(features, [len(features)])
        return float(result.scores[0]), result.attention.astype(np.float32)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Sample ``text, label`` rows for distinct texts, in an order that depends only on the texts."""
    mean_label = avg("label").alias("label")
    doc_labels = (
        labels.filter(col("label").isin(0, 1)).groupBy("doc_id").agg(mean_label)
    )
    doc_keys = docs.select(
        "doc_id", text_sample_key(), octet_length(null_to_empty("text")).alias("size")
    ).distinct()
    labelled_keys = (
        doc_keys.join(doc_labels, "doc_id")
        .groupBy("ticket")
        .agg(mean_label, F.max("size").alias("size"))
    )
    selected, remaining_bytes = [], max_bytes
    for sample_key, label, size in sorted(
        sample_per_group(labelled_keys, max_texts).collect()
    ):
        if size <= remaining_bytes:
            selected.append((sample_key, label))
            remaining_bytes -= size
    sample_df = create_local_df(
        docs.sparkSession, selected, "ticket bigint, label double"
    )
    return (
        with_sampled_texts(sample_df, docs)
        .withColumn("text", make_valid_utf8("text"))
        .toArrow()
        .sort_by("ticket")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 5000,
    max_bytes: int = 32 << 20,
    steps: int = 1000,
) -> QualityModel:
    """Train on ``labels`` (``doc_id, label``), using at most ``max_texts`` full texts and ``max_bytes`` in total.

    Labels other than 0 and 1, and labels with no matching document, are ignored. A text with several labels gets their
    mean. If there is no training data, the model scores every text 0.5.
    """
    sample = _sample_labelled_texts(docs, labels, max_texts, max_bytes)
    n_features = _N_STAT_FEATURES + WORD_BUCKETS
    network = AttentionNetwork.untrained(n_features)
    centre = np.zeros(n_features, np.float32)
    scale = np.ones(n_features, np.float32)
    if not sample.num_rows:
        return QualityModel(network, centre, scale)
    bags = [extract_passage_features(text.as_py()) for text in sample["text"]]
    stat_features = np.concatenate([bag[:, :_N_STAT_FEATURES] for bag in bags])
    # Leave the many hashed word features unscaled (small), so that with few labels the statistics are learned first.
    centre[:_N_STAT_FEATURES], scale[:_N_STAT_FEATURES] = (
        stat_features.mean(axis=0),
        stat_features.std(axis=0) + 0.05,
    )
    for bag in bags:
        bag[:] = (bag - centre) / scale
    return QualityModel(
        network.trained(bags, sample["label"].to_numpy(), steps), centre, scale
    )


def _quality_column(model: QualityModel) -> Column:
    return map_texts(
        "text",
        model.assess,
        pa.struct([("score", pa.float64()), ("attention", pa.list_(pa.float32()))]),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` struct column (``score, attention``) computed solely from each row's full ``text``.

    A null text is scored as an empty string. Identical texts and duplicate rows get identical scores, and empty input
    gives empty output. Other columns pass through, but an existing ``quality`` column is replaced.
    """
    return docs.withColumn("quality", _quality_column(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    return docs.filter(_quality_column(model)["score"] >= threshold)
