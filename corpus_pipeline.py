"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last
return the five columns of the documents table and drop any others. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import language
from rosterline.llm.corpus import DOCUMENT_COLUMNS, read_documents
from rosterline.llm.jaccard import drop_near_duplicates
from rosterline.llm.jobs import SOURCE_WEIGHTS, build_packing_manifest
from rosterline.llm.line_dedup import deduplicate_lines
from rosterline.llm.mixing import mix
from rosterline.workspace import short_lived_stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' own labels and drop texts that match no known language.

    Null texts and texts with no letters are dropped. Unlabelled documents can still pass the filter.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_by_language_score(docs, language.train(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all their words.

    Texts that were already null or blank pass through unchanged.
    """
    deduplicated = deduplicate_lines(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(deduplicated.filter("NOT is_emptied"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their id."""
    return _recompute_n_chars(mix(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest locating every chunk of every row, including repeats, in 2048-token sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory and reading it back."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        with short_lived_stages() as materialise:
            docs = materialise(apply_stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
