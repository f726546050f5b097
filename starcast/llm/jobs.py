"""Jobs that apply one operator to an entire table in a corpus directory and return row-level results."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from starcast.llm import corpus, packing, pii, sharding, simhash
from starcast.llm.expressions import null_to_empty
from starcast.llm.hard_negatives import mine_hard_negatives
from starcast.llm.language_id import fit_language_model, identify_languages
from starcast.llm.main_text import THRESHOLD as PATH_THRESHOLD
from starcast.llm.main_text import extract_main_text
from starcast.llm.piece_transducer import decode_pieces, encode_pieces
from starcast.llm.prefix_trie import PrefixTrie, build_prefix_trie
from starcast.llm.quality_classifier import (
    THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from starcast.llm.quality_rules import QualityRules
from starcast.llm.secret_scan import ENTROPY_KIND, PATTERNS, scan_secrets
from starcast.llm.tokens import resolve_tokenizer_path
from starcast.llm.vector_scores import quantize
from starcast.llm.vector_search import exact_top_k
from starcast.sources.scratch import resolve_output_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Spark redacts config keys containing "secret" from its logs.
PSEUDONYM_KEY_CONF = "spark.starcast.pseudonym.secret"
INSECURE_DEFAULT_KEY = "a public key for trial runs"


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for every ``query_every``-th embedding, quantized to 1/1024."""
    vectors = corpus.embeddings(spark, data_dir).select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return exact_top_k(vectors, queries, k)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts per kind and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(
        corpus.read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(ENTROPY_KIND)).cast("bigint").alias(f"n_{ENTROPY_KIND}"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict the language of every document."""
    docs = corpus.read_documents(spark, data_dir)
    is_held_out = corpus.in_fold(1, 3)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    language = col("language.code").alias("lang_pred")
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        language,
        "language.score",
        "language.family",
    )


def train_quality_model_from_labels(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in ``data_dir``, holding out one fifth of the documents."""
    labels = corpus.labels(docs.sparkSession, data_dir).filter(~corpus.in_fold(0, 5))
    return fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the model from ``train_quality_model_from_labels``."""
    docs = corpus.read_documents(spark, data_dir)
    score = col("quality.score")
    scored = score_quality(docs, train_quality_model_from_labels(docs, data_dir))
    predicted = (score >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", corpus.in_fold(0, 5).alias("held_out"), score, predicted
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, parity_bits: int = 5
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group.

    The groups do not depend on ``parity_bits``. Using 6 shuffles 4x the data and pays off above 10^10 distinct texts.
    """
    groups = simhash.near_duplicate_groups(
        corpus.read_documents(spark, data_dir), code=simhash.CoveringCode(parity_bits)
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check whether the text round-trips through decoding."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    decoded = decode_pieces(
        encode_pieces(corpus.read_documents(spark, data_dir), model_path),
        model_path,
        "decoded",
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_ids"),
        "ids",
        (col("decoded") == null_to_empty("text")).alias("round_trip"),
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks of at most 4096 token ids, each with a CRC32 checksum."""
    chunks = packing.chunk_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence, returning a checksum instead of its token ids."""
    return packing.pack_chunks(
        build_token_chunks(corpus.read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return key or INSECURE_DEFAULT_KEY


def apply_pseudonyms(docs: DataFrame) -> DataFrame:
    """Pseudonymize documents with the session's key and recompute ``n_chars`` if present (null for null text)."""
    result = pii.pseudonymize(docs, get_pseudonym_key(docs.sparkSession))
    return (
        result.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else result
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with pseudonyms, and report the kinds and count of replacements."""
    docs = corpus.read_documents(spark, data_dir).withColumn(
        "replaced", pii.detect_pii_kinds(col("text"))
    )
    return apply_pseudonyms(docs).withColumn(
        "n_replaced", size("replaced").cast("bigint")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the adaptive quality rules on every document and return each result with its underlying counts."""
    results = QualityRules().verdicts(corpus.read_documents(spark, data_dir))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = 8, output: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by byte size. ``slot`` is a document's position within its shard.

    The slot map is persisted in ``output`` and updated on reruns. Assignment depends on size balancing rather than
    the id, so ``grown_shard`` (the shard under a larger shard count) cannot be precomputed and is null.
    """
    output_dir = resolve_output_folder(spark, output, "shard_manifest")
    sharded = sharding.assign_shards(
        corpus.read_documents(spark, data_dir), n_shards, output_dir
    )
    digests = sharded.select(
        "doc_id",
        "size",
        crc32(null_to_empty("text")).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    manifest = sharding.with_positions(digests, ["doc_id", "text_crc32"], "slot")
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "virtual_slot",
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, replacing the conversations that end at each node with a digest."""
    nodes = trie.with_end_digests()
    return nodes.select(*nodes.drop("n_tokens").columns, "n_tokens")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every turn-level conversation prefix and the number of tokens that prefix sharing would save."""
    return build_trie_report(build_prefix_trie(corpus.conversations(spark, data_dir)))


def find_hard_negatives(embeddings: DataFrame, anchor_every: int = 100) -> DataFrame:
    """Mine all embeddings for hard negatives of every ``anchor_every``-th one, by inner product quantized to 1/256."""
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", 256).alias("vector")
    )
    anchors = vectors.filter(col("vec_id") % anchor_every == 0).withColumnRenamed(
        "vec_id", "anchor_id"
    )
    return mine_hard_negatives(vectors, anchors)


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """For each of an anchor's top 5 positives, return the top 10 rows with other labels that score 30-90% as high."""
    return find_hard_negatives(corpus.embeddings(spark, data_dir), anchor_every)


def page_texts(
    spark: SparkSession, data_dir: str, threshold: float = PATH_THRESHOLD
) -> DataFrame:
    """Extract each web page's main content as plain text, dropping boilerplate such as menus, ads and comments."""
    pages = extract_main_text(corpus.read_pages(spark, data_dir), threshold)
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
