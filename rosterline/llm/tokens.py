"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library.

Ids are serialised as 4-byte little-endian integers, the format that training jobs read.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.corpus import null_to_empty
from rosterline.llm.expressions import let

ID_BYTES = 4
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Latin letters with an optional suffix that starts with an ASCII digit or punctuation mark.
_PLAIN_WORD_PATTERN = (
    r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>(?:[0-9[:punct:]].*)?)$"
)
_TEXTS_PER_BATCH = 512
# Synthetic text used to check whether a tokenizer encodes each word independently.
_VALIDATION_TEXT = (
    " Über  naïve words,\tplain or NOT.\n\nIt's 12.5% a4 x_y señor... é 日本語 ß.\r\n"
)


def default_tokenizer_file() -> str:
    """Return the path of the default vocabulary in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def tokenize_into_pieces(
    documents: DataFrame,
    tokens_per_piece: int,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the token ids into pieces.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Only the last piece of a document can be shorter than
    `tokens_per_piece`. Null or empty text produces one piece containing only `eos_id`. The tokenizer file is read
    on the driver, so executors do not need a copy.
    """
    ids = _encode_token_ids(
        documents.sparkSession, tokenizer_file or default_tokenizer_file(), eos_id
    )
    piece_bytes = tokens_per_piece * ID_BYTES

    def split_into_pieces(document_bytes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(document_bytes), F.lit(piece_bytes))
        return F.transform(
            starts, lambda start: F.substring(document_bytes, start, piece_bytes)
        )

    tokenized = documents.select("doc_id", ids.alias("whole"))
    return tokenized.select(
        "doc_id",
        F.posexplode(let(F.col("whole"), split_into_pieces)).alias("piece", "ids"),
    ).selectExpr(
        "doc_id",
        "piece",
        f"{tokens_per_piece}L * piece AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def _encode_token_ids(spark: SparkSession, tokenizer_file: str, eos_id: int) -> Column:
    # Safe to broadcast: the vocabulary is a few megabytes regardless of corpus size.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        tokenizers.Tokenizer.from_file(tokenizer_file).to_str()
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = make_text_encoder(
            tokenizers.Tokenizer.from_str(tokenizer_broadcast.value)
        )
        eos_bytes = struct.pack("<I", eos_id)
        for texts in batches:
            yield from (
                pc.binary_join_element_wise(ids, eos_bytes, b"")
                for ids in encode(texts.cast(pa.string()))
            )
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(encode_batches, "BINARY")(
        F.make_valid_utf8(null_to_empty("text"))
    )


def make_text_encoder(
    tokenizer: tokenizers.Tokenizer,
) -> Callable[[pa.Array], Iterator[pa.Array]]:
    """Return a function that yields token ids in batches, encoding each distinct word only once where possible."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = _Encoder(tokenizer)
    sample = pa.array([_VALIDATION_TEXT])
    if (
        tokenizer.normalizer
        and tokenizer.pre_tokenizer
        and list(encoder.by_word(sample)) == list(encoder.whole(sample))
    ):
        return encoder.by_word
    return encoder.whole


class _Encoder:
    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._id_bytes = [
            struct.pack("<I", token_id)
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]

    def whole(self, texts: pa.Array) -> Iterator[pa.Array]:
        yield _encode_distinct_values(self._encode, texts)

    def by_word(self, texts: pa.Array) -> Iterator[pa.Array]:
        words = pc.ascii_split_whitespace(texts)
        offsets = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        letters, suffixes = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        suffixes = _encode_distinct_values(
            self._encode, pc.coalesce(suffixes, words.dictionary)
        )
        ids = pc.binary_join_element_wise(
            self._letters(letters.fill_null("")), suffixes, b""
        )
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch_offsets = offsets[start : start + _TEXTS_PER_BATCH + 1]
            batch_token_ids = ids.take(
                words.indices[batch_offsets[0] : batch_offsets[-1]]
            )
            yield pc.binary_join(
                pa.ListArray.from_arrays(
                    batch_offsets - batch_offsets[0], batch_token_ids
                ),
                b"",
            )

    def _encode(self, text: str) -> bytes:
        return b"".join(
            map(
                self._id_bytes.__getitem__,
                self._tokenizer.encode(text, add_special_tokens=False).ids,
            )
        )

    def _letters(self, words: pa.Array) -> pa.Array:
        """Encode words of Latin letters by calling the tokenizer's model directly.

        Normalisation and pre-tokenization dominate a tokenizer's runtime, but here reduce to a per-character mapping.
        """
        normalise = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        char_map = [
            "".join(part for part, _ in pre_tokenize(normalise(chr(code))))
            for code in range(256)
        ]
        char_map[ord(" ")] = " "
        normalised = " ".join(words.to_numpy(zero_copy_only=False)).translate(char_map)
        tokenize = self._tokenizer.model.tokenize
        id_bytes = self._id_bytes
        words = pc.split_pattern(pa.array([normalised]), " ").flatten()[: len(words)]
        return _encode_distinct_values(
            lambda word: b"".join([id_bytes[token.id] for token in tokenize(word)]),
            words,
        )


def _encode_distinct_values(
    encode: Callable[[str], bytes], texts: pa.Array
) -> pa.Array:
    texts = texts.dictionary_encode()
    return pa.array(
        map(encode, texts.dictionary.to_numpy(zero_copy_only=False)), pa.binary()
    ).take(texts.indices)
