"""Pipeline from raw documents to packed training sequences: filter twice, deduplicate, pseudonymise and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns. Every stage handles nulls, empty or very
long texts, duplicate rows, extra columns and empty input. Thresholds on scores and signals are inclusive, and ties
between rows are broken by hashing their values, never by row order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import corpus, jobs, packing, simhash
from starcast.llm.quality_classifier import drop_low_quality
from starcast.llm.quality_rules import QualityRules
from starcast.sources.scratch import IterationState


def keep_well_scored(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the corpus labels. Keep all if no labels are usable."""
    return drop_low_quality(docs, jobs.train_quality_model_from_labels(docs, sf_dir))


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that are outliers for their language and source."""
    return QualityRules().filter(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each group."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``. No rows are dropped."""
    return jobs.apply_pseudonyms(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, with its token ids, to a position in a training sequence."""
    packed = packing.pack_chunks(jobs.build_token_chunks(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_well_scored),
    ("quality_rules", keep_within_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the corpus directory.

    Each stage's output is checkpointed as Parquet, read by the next stage, and deleted once that stage has written its
    own output.
    """
    docs = corpus.read_documents(spark, sf_dir)
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance_by(spark, partial(stage, spark, docs, sf_dir))
    return docs
