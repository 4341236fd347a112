"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``. ``sf_dir`` is a directory containing the ``documents``, ``labels`` and
``benchmark`` datasets, and ``docs`` is the previous stage's output. Each result is checkpointed as Parquet in the
shared directory, so losing an executor requires recomputing at most part of one stage.

Every stage handles nulls, empty and very long texts, duplicate rows and empty tables as documented by its operator,
and passes extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.domain_classifier import fit_domain_classifier
from tallyhouse.llm.mixing import Mixture, mix_domains
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality_rules import drop_low_quality, train_quality_model
from tallyhouse.llm.queries import LANGUAGE_WEIGHTS, SHARD_DIMENSIONS, SHARDS
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.sources.parquet import read_dataset
from tallyhouse.storage.scratch import Scratch

# Upsampling would undo the deduplication, so the mixture only downsamples overrepresented languages.
MIXTURE = Mixture(LANGUAGE_WEIGHTS, volume=0.85, max_rate=1.0)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, empty, short, repetitive, junk or toxic."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_dataset(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target token proportions. Language is predicted from text, even if ``lang`` is null or wrong."""
    return mix_domains(
        docs, fit_domain_classifier(docs, "lang", MIXTURE.weights), MIXTURE
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, overwriting any existing columns with those names."""
    return assign_shards(docs, SHARD_DIMENSIONS, SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their shard assignments."""
    scratch = Scratch(spark)
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
