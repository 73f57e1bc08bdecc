import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterline.llm.jobs import shard_manifest
from rosterline.llm.sharding import assign_shards, write_shards
from rosterline.session import configured
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    unordered,
    with_conflicting_columns,
)


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_square_grid_is_split_into_quadrants_of_target_bytes(
    spark, as_if_large, tmp_path
):
    points_df = with_conflicting_columns(
        spark.range(400).selectExpr("id", "id % 20 AS x", "1000 * (id DIV 20) AS y")
    )
    sharded_df = assign_shards(
        points_df, F.lit(10), [F.col("x"), F.col("y")], F.col("id"), target_bytes=1000
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect())
    quadrants = [
        {(row.x // 10, row.y // 10_000, row.weight) for row in shards[shard]}
        for shard in range(4)
    ]
    assert quadrants == [
        {(0, 0, "mine")},
        {(0, 1, "mine")},
        {(1, 0, "mine")},
        {(1, 1, "mine")},
    ]
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 4


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    sharded_df = spark.range(4000).selectExpr(
        "int(id % 2) AS shard", "1999 - id DIV 2 AS slot"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in (0, 1):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(2000))


def test_shard_sizes_are_balanced_with_skewed_duplicates(spark, tmp_path):
    rng = random.Random(1)
    paired_texts = [random_text(rng, rng.randint(3, 20)) for _ in range(2000)] * 2
    texts = [*paired_texts, *["the same row over and over"] * 2000, None, ""]
    ids = [*range(len(paired_texts)), *[7] * 2000, None, None]
    rows = [
        (doc_id, text, rng.choice(["de", "é", None]), rng.choice(["a", "", None]))
        for doc_id, text in zip(ids, texts)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    manifest = shard_manifest(spark, tmp_path).collect()
    sizes = [len((text or "").encode()) + 8 for text in texts]
    assert unordered((row.doc_id, row.size) for row in manifest) == unordered(
        zip(ids, sizes)
    )
    shards = group_by_shard(manifest)
    assert [sum(row.size for row in shards[n]) for n in range(24)] == pytest.approx(
        [sum(sizes) / 24] * 24, rel=0.03
    )
    shard_by_doc_id = {row.doc_id: row.shard for row in manifest}
    assert all(shard_by_doc_id[n] == shard_by_doc_id[n + 2000] for n in range(8, 2000))


def test_shards_are_balanced_without_splitting_large_group_at_median(spark):
    points_df = spark.range(100).selectExpr(
        "id", "if(id BETWEEN 35 AND 64, 35, id) AS copy_of"
    )
    shards = group_by_shard(
        assign_shards(
            points_df, F.lit(1), [F.col("id")], F.col("copy_of"), shards=2
        ).collect()
    )
    assert [
        (len(shards[n]), sum(row.copy_of == 35 for row in shards[n])) for n in (0, 1)
    ] == [(50, 30), (50, 0)]


def test_edge_case_sizes_and_coordinates(spark):
    edge_cases = [(1, 10**12, 0.0), (2, None, math.nan), (3, 0, None), (4, 5, math.inf)]
    df = spark.createDataFrame(edge_cases, "id INT, n LONG, x DOUBLE")
    shards = group_by_shard(
        assign_shards(df, F.col("n"), [F.col("x")], F.col("id"), shards=3).collect()
    )
    assert set(shards) <= {0, 1, 2} and sum(map(len, shards.values())) == 4
    assert assign_shards(
        df.limit(0), F.col("n"), [F.col("x")], F.col("id"), shards=2
    ).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(df, F.col("n"), [F.col("x")], F.col("id"))
