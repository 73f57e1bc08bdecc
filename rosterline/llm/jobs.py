"""Jobs that run each operator on a full table in a data directory, with production settings.

Where an operator's output is large, such as token ids or spans, the job reports a checksum so that runs can
be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import language
from rosterline.llm.corpus import (
    null_to_empty,
    read_documents,
    read_embeddings,
    word_count,
)
from rosterline.llm.fingerprints import Fingerprinter
from rosterline.llm.jaccard import find_near_duplicate_groups
from rosterline.llm.license_rules import RULES
from rosterline.llm.licenses import scan_licenses
from rosterline.llm.line_dedup import deduplicate_lines
from rosterline.llm.mixing import plan_mix
from rosterline.llm.packing import SEQUENCE_TOKENS, pack_pieces
from rosterline.llm.pii import CONTACT_AND_PAYMENT_RECOGNISERS, detect_pii
from rosterline.llm.sharding import assign_shards, text_sort_key
from rosterline.llm.tokens import tokenize_into_pieces
from rosterline.llm.top_k import quantise_embeddings, top_k

SOURCE_WEIGHTS = (5, 2, 1)

_RECORD_HEADER_BYTES = 8
# Every occurrence of these phrases is reported, even inside a longer notice that names another licence.
_WATCHED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from the documents and report which line each removed line duplicates."""
    deduplicated = deduplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "n_lines",
        _array_size(F.col("removed")).alias("n_removed"),
        _array_size(F.array_remove("removed.distance", 0)).alias("n_near_removed"),
        "removed",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint, for storage and comparison with later versions or other corpora."""
    return read_documents(spark, data_dir).select(
        "doc_id", Fingerprinter().fingerprint("text").alias("fingerprint")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(documents, SEQUENCE_TOKENS, tokenizer_file)
    return pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, by integer inner product, of each vector whose id is a multiple of 50."""
    vectors = quantise_embeddings(read_embeddings(spark, data_dir))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the contact and payment spans."""
    kinds = [recogniser.kind for recogniser in CONTACT_AND_PAYMENT_RECOGNISERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.zeroifnull(F.array_max("spans.score")).alias("score"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    documents = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.train(documents.filter(~held_out))
    return language.identify_languages(
        documents.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size, by language, source, size and id."""
    text = null_to_empty("text").cast("binary")
    metadata = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (F.length(text).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    dimensions = [
        text_sort_key("lang"),
        text_sort_key("source"),
        F.log("size"),
        F.col("doc_id"),
    ]
    assigned = assign_shards(
        metadata, F.col("size"), dimensions, F.col("text_hash"), shards=24
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, with the count and the first and last position of watched phrases."""
    watched_rules = [
        [rule.pattern for rule in RULES].index(phrase) for phrase in _WATCHED_PHRASES
    ]
    watched_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(watched_rules)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(watched_detections).alias("n_base"),
        F.array_min(watched_detections["start"]).cast("long").alias("first_word"),
        F.array_max(watched_detections["start"]).cast("long").alias("last_word"),
        format_labels(watched_detections["label"]).alias("base_labels"),
        format_labels(F.concat(watched_detections["label"], "licenses")).alias(
            "labels"
        ),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample per document for a corpus-sized mix, capped at three epochs per source."""
    word_counts = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix_plan = plan_mix(word_counts, F.col("size"), SOURCE_WEIGHTS)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def _array_size(items: Column) -> Column:
    return F.size(items).cast("long")
