"""Test that jobs produce the same results after shuffle output is lost, as happens on executor failure."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from rosterline.llm import jobs
from rosterline.llm.packing import SEQUENCE_TOKENS
from rosterline.session import configured
from tests.llm.corpora import unordered


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all map outputs whenever a new shuffle starts producing output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()
    tracker = spark_env.mapOutputTracker()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_map_outputs():
        existing_ids = get_shuffle_ids()
        dropped_ids = set()
        while not stop_event.wait(0.005):
            if started_ids := set(
                filter(
                    tracker.getNumAvailableOutputs,
                    get_shuffle_ids() - existing_ids - dropped_ids,
                )
            ):
                tracker.removeOutputsOnExecutor(spark_env.executorId())
                dropped_ids |= started_ids
        return dropped_ids

    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
        assert future.result(), "no output was lost"


@pytest.mark.parametrize(
    "job",
    [
        jobs.line_dedup,
        jobs.near_duplicates,
        jobs.nearest_vectors,
        jobs.languages,
        jobs.shard_manifest,
        jobs.source_mix,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    expected = job(spark, sample_dir).collect()
    with losing_shuffle_output(spark):
        assert unordered(job(spark, sample_dir).collect()) == unordered(expected)


def test_packing_has_no_duplicates_or_gaps_after_shuffle_output_loss(spark, sample_dir):
    expected = (
        jobs.packed_pieces(spark, sample_dir)
        .select("doc_id", "piece", "ids_crc32")
        .collect()
    )
    with losing_shuffle_output(spark):
        pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert unordered(
        (row.doc_id, row.piece, row.ids_crc32) for row in pieces
    ) == unordered(expected)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= SEQUENCE_TOKENS
