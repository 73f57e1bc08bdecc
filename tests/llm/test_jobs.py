import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from rosterline.llm import jobs, jobs_sql
from rosterline.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    unordered,
    with_conflicting_columns,
    words,
)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES_SQL),
        (jobs.nearest_vectors, jobs_sql.NEAREST_VECTORS_SQL),
    ],
    ids=["near_duplicates", "nearest_vectors"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert unordered(job(spark, sample_dir).collect()) == unordered(
            conn.execute(sql).fetchall()
        )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    alphabets = {"en": "abcdef", "fr": "mnopqé"}
    rows = [
        (n, random_text(rng, 80, alphabets[lang]), lang, "abc"[n % 3])
        for n, lang in enumerate(["en", "fr"] * 12)
    ]
    unique_line = random_text(rng, 50, alphabets["en"])
    rows += [
        (30, None, "en", "a"),
        (31, "", None, None),
        (32, "1234 ...", "fr", "a"),
        (33, rows[0][1], "en", "b"),
        (34, f"{rows[2][1]}!\n{unique_line}", "en", "c"),
        (35, f"{rows[4][1]} added face", "en", "c"),
        *[(36, random_text(rng, 3000, alphabets["fr"]), None, None)] * 2,
        (None, random_text(rng, 80, alphabets["en"]), "en", "a"),
    ]
    docs, results = make_documents_df(spark, rows), []
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_COLUMNS)
        apply_stage(spark, with_conflicting_columns(docs), str(tmp_path)).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())

    identified, cleaned, deduplicated, mixed, packed = results
    ids = [
        Counter(row[0] for row in stage_rows)
        for stage_rows in (rows, identified, cleaned, deduplicated)
    ]
    assert [sorted(before - after) for before, after in zip(ids, ids[1:])] == [
        [30, 31, 32],
        [33],
        [35, 36],
    ]
    assert [(row.text, row.n_chars) for row in cleaned if row.doc_id == 34] == [
        (unique_line, len(unique_line))
    ]
    word_counts = [
        Counter(row.source for row in stage_rows for _ in words(row.text))
        for stage_rows in (deduplicated, mixed)
    ]
    assert word_counts[1].total() == pytest.approx(word_counts[0].total(), abs=2)
    assert word_counts[1]["a"] == pytest.approx(5 * word_counts[1]["c"], abs=3)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
