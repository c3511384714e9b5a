"""Byte-level BPE token ids of texts, and the bytes back from the ids.

A rank file holds one token a line: its bytes in base 64 and its id.  Every
Python worker loads the file once, so its path must be readable on all
machines.  Ids are stored packed, four little-endian bytes each, which is how
training jobs read them and takes a third of the space of an array column.

A long text is encoded piece by piece.  Pieces end where the split pattern
ends a match whatever follows: before white space that follows other
characters, and between an ASCII letter and an ASCII digit.  The ids are
therefore those of the whole text, and the regular expression never has to
look at more than a piece, unless a text has no such place.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.sources.tables import read_table

# How a text is split before its pieces are merged to tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 100_000
ROWS = 256
SAFE = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once in each process."""
    with open(ranks, "rb") as lines:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cut a text at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode_text(tokens: tiktoken.Encoding, text: str | None) -> bytes:
    """Packed token ids of a text; none for a null or empty text."""
    return b"".join(np.array(tokens.encode_ordinary(piece), "<u4").tobytes() for piece in pieces(text or ""))


def decode_ids(tokens: tiktoken.Encoding, ids: bytes | None) -> bytes:
    """Raw bytes of packed token ids; they need not be valid UTF-8 where a text was cut inside a character."""
    return tokens.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())


def encode_documents(documents: DataFrame, ranks: str, *, key: str = "doc_id") -> DataFrame:
    """Per document: ``key``, the packed token ids ``ids`` of its text, and the ``bytes`` that they decode to.

    Rows leave the Python workers a few at a time, so that only the texts of
    one incoming batch are held.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids = [encode_text(tokens, text) for text in rows["text"].to_pylist()]
                both = [pa.array(ids, pa.binary()), pa.array([decode_ids(tokens, i) for i in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays([rows["key"], *both], ["key", "ids", "bytes"])

    rows = documents.select(F.col(key).alias("key"), "text")
    schema = T.StructType([rows.schema["key"], T.StructField("ids", T.BinaryType()), T.StructField("bytes", T.BinaryType())])
    return rows.mapInArrow(encoded, schema).withColumnRenamed("key", key)


def token_round_trip(documents: DataFrame, ranks: str, *, key: str = "doc_id") -> DataFrame:
    """Per document: its number of tokens, and hashes of its packed ids and of the bytes they decode to.

    The last hash equals that of the text in UTF-8 unless ids were lost.  Null
    and empty texts have no tokens; repeated rows are reported each.
    """
    return encode_documents(documents, ranks, key=key).select(
        key,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def token_round_trip_query(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode all documents, by default with ``byte_bpe_50k.tiktoken`` in the folder ``$TOKENIZER_DIR``."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_round_trip(read_table(spark, root, "documents"), ranks)
