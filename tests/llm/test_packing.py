import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterline.llm.genetic import Island
from rosterline.llm.jobs import build_packing_manifest
from rosterline.llm.packing import SearchConfig, pack_pieces, build_sequences
from rosterline.llm.tokens import (
    default_tokenizer_file,
    make_text_encoder,
    tokenize_into_pieces,
)
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    unordered,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aÉßÿΣİ.,7 \n\x0b\x1c\N{COMBINING ACUTE ACCENT}",
    "Word",
    "'s",
    "<|endoftext|>",
]


def encode_token_bytes(tokenizer: Tokenizer, text: str, *suffix_ids: int) -> bytes:
    return np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, *suffix_ids], "<u4"
    ).tobytes()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_fast_paths_match_tokenizer_ids(vocabulary):
    tokenizer = Tokenizer.from_file(
        str(Path(default_tokenizer_file()).with_name(vocabulary))
    )
    encode = make_text_encoder(tokenizer)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.sampled_from(FRAGMENTS)
            | st.characters(max_codepoint=255)
            | st.text(max_size=2)
        ).map("".join)
    )
    def assert_matches_tokenizer(text):
        texts = [text, "", text]
        assert pa.chunked_array(encode(pa.array(texts))).to_pylist() == [
            encode_token_bytes(tokenizer, sample) for sample in texts
        ]

    assert_matches_tokenizer()


def test_genetic_search_uses_fewer_bins_than_best_fit():
    lengths = np.random.default_rng(1).integers(270, 1370, 300)
    best_fit = Island(lengths, 2048, 0).evolve([], 1, 0)[0]
    initial_population = Island(lengths, 2048, 0).evolve([], 4, 0)
    best_evolved = Island(lengths, 2048, 0).evolve(initial_population, 4, 200)[0]
    assert np.bincount(best_evolved, lengths).max() <= 2048
    assert best_evolved.max() < initial_population[0].max() <= best_fit.max()


def test_packs_pieces_contiguously_with_low_padding(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 99) for _ in range(600)] + [30] * 300
    pieces = make_documents_df(spark, zip([*lengths, None, 0, 100, 250])).select(
        F.col("doc_id").alias("length")
    )
    packed = (
        pack_pieces(
            with_conflicting_columns(pieces), 100, SearchConfig(region_pieces=300)
        )
        .orderBy("offset")
        .collect()
    )
    sequence_lengths = Counter()
    for row in packed:
        assert (row.offset, row.item) == (sequence_lengths[row.sequence_id], "mine")
        sequence_lengths[row.sequence_id] += row.length or 0
    assert len(packed) == len(lengths) + 4
    assert [length for length in sequence_lengths.values() if length > 100] == [250]
    assert len(sequence_lengths) - 4 <= 1.04 * sum(lengths) / 100


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    documents = [
        (1, None),
        (2, ""),
        (None, "No id."),
        *[(3, "Twice.")] * 2,
        (4, "a " * 2047),
        (5, "a " * 2048),
    ]
    documents.append((6, random_text(random.Random(3), 60_000)))
    expected = []
    for doc_id, text in documents:
        ids = encode_token_bytes(tokenizer, text or "", 0)
        expected += [
            (doc_id, n, offset // 4, ids[offset : offset + 8192])
            for n, offset in enumerate(range(0, len(ids), 8192))
        ]

    df = with_conflicting_columns(make_documents_df(spark, documents))
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in build_sequences(
            pack_pieces(tokenize_into_pieces(df, 2048))
        ).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 2048]
        )
    ]
    assert unordered(unpacked) == unordered(
        (doc_id, ids) for doc_id, *_, ids in expected
    )
    manifest = build_packing_manifest(df).drop("sequence_id", "offset").collect()
    assert unordered(manifest) == unordered(
        (*piece_key, len(ids) // 4, zlib.crc32(ids)) for *piece_key, ids in expected
    )


def test_empty_input_returns_empty_manifest(spark):
    assert build_packing_manifest(make_documents_df(spark, [])).isEmpty()
