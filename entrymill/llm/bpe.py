"""Byte-pair encoding (BPE) of a corpus, encoding passages shared between documents only once.

A rolling hash splits texts into content-defined chunks, so a shared passage produces the same
chunks at any offset. Duplicate chunks are encoded once and joined back to their documents, where
the chunk boundaries are re-encoded. The token ids always match those of encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
)

from entrymill.functions.columns import column
from entrymill.llm.batches import to_list_array, map_arrow_batches, sizes_to_offsets
from entrymill.llm.bpe_codec import Codec, load_vocabulary
from entrymill.llm.corpus import ROW_KEY, select_texts
from entrymill.llm.staging import (
    StageFn,
    join_sparse,
    join_staged,
    checkpoint_result,
    staging_area,
)
from entrymill.llm.words import (
    GOLDEN_GAMMA,
    split_by_offsets,
    pack_texts,
    uint64_windows,
)
from entrymill.operators.skew import skew_aware_join
from entrymill.storage import Location, PathLike

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MIN_CHUNK_BYTES = 16
_CHUNKS_SCHEMA = "chunks ARRAY<STRUCT<print: BIGINT, start: INT, end: INT>>"


class BpeTokenizer:
    """Byte-level BPE tokenizer loaded from a `tokenizers` file, by default in `$TOKENIZER_DIR`."""

    def __init__(self, spark: SparkSession, path: PathLike | None = None):
        if path is None:
            path = "file:" + os.path.abspath(
                f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
            )
        vocabulary = load_vocabulary(Location(spark, path).read_text())
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(
        self,
        docs: DataFrame,
        round_trip: bool = False,
        chunk_bytes: int = 512,
        min_shared_ratio: float = 0.05,
    ) -> DataFrame:
        """Return each document's `doc_id`, token `ids` and `reused_bytes` from cached chunks.

        `round_trip` adds a `decoded` column. It is equivalent to calling `decode` but runs in the
        same task, which avoids a second Python worker per core.

        The other settings do not affect the ids. `chunk_bytes` is the average chunk size. A
        document is encoded whole if less than `min_shared_ratio` of it is shared, since shuffling
        it would cost more than reuse saves. Null and empty texts produce no tokens, and long texts
        are never truncated. Returns one row per input row, including duplicates and rows with a
        null id; other columns are ignored.
        """
        texts = select_texts(docs)
        vocabulary = self._vocabulary
        with staging_area(docs.sparkSession) as stage:
            occurrences = _find_shared_chunks(
                texts, chunk_bytes, min_shared_ratio, stage
            )
            encoded = map_arrow_batches(
                _extract_chunk_texts(texts, occurrences, stage),
                lambda batch: _encode_chunks(Codec(*vocabulary.value), batch),
                "ids BINARY",
            )
            chunk_list = sort_array(collect_list(struct("start", "end", "ids")))
            doc_chunks = skew_aware_join(
                occurrences, stage(encoded).rows, ["print"], ROW_KEY, "inner"
            )
            cached_chunks = checkpoint_result(
                doc_chunks.groupBy(ROW_KEY).agg(chunk_list.alias("known"))
            )

        def encode_texts(batch: pa.RecordBatch) -> list:
            codec = Codec(*vocabulary.value)
            ids, reused_bytes = _encode_texts(codec, batch)
            return (
                [ids, reused_bytes, codec.decode(ids)]
                if round_trip
                else [ids, reused_bytes]
            )

        added_ddl = "ids ARRAY<INT>, reused_bytes BIGINT" + (
            ", decoded STRING" if round_trip else ""
        )
        texts_with_chunks = join_sparse(texts, cached_chunks, ROW_KEY, "left").drop(
            ROW_KEY
        )
        return map_arrow_batches(
            texts_with_chunks, encode_texts, added_ddl, consumed=("text", "known")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace the `ids` column with its decoded `text`, overwriting any existing `text`.

        Special tokens are included in the output, and invalid UTF-8 becomes U+FFFD. Null and
        unknown ids are skipped, and a null list decodes to an empty string.
        """
        vocabulary = self._vocabulary

        def decode_batch(batch: pa.RecordBatch) -> list:
            return [Codec(*vocabulary.value).decode(batch["ids"])]

        # Alias columns passed through Python, as Spark would parse dotted names as nested fields.
        names = df.drop("ids", "text").columns
        passthrough_cols = (
            column(name).alias(f"carried_{i}") for i, name in enumerate(names)
        )
        texts = map_arrow_batches(
            df.select(*passthrough_cols, "ids"),
            decode_batch,
            "text STRING",
            consumed=("ids",),
        )
        return texts.toDF(*names, "text")


def content_defined_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield the fingerprints and byte ranges of each text's chunks, never splitting a character.

    A chunk starts where the hash of the next 16 bytes is in the lowest `1 / chunk_bytes` of the
    hash range.
    """
    data, text_starts = pack_texts(texts)
    half_hashes = uint64_windows(data) * GOLDEN_GAMMA
    rolling_hashes = (half_hashes[:-8] ^ (half_hashes[8:] >> 32)) * GOLDEN_GAMMA
    cuts = np.flatnonzero(rolling_hashes < np.uint64((2**64 - 1) // chunk_bytes))
    cuts = cuts[(np.frombuffer(data, np.uint8)[cuts] & 0xC0) != 0x80]
    cuts_by_text = split_by_offsets(cuts, np.searchsorted(cuts, text_starts))
    for (start, next_start), text_cuts in zip(
        pairwise(text_starts.tolist()), cuts_by_text
    ):
        text = memoryview(data)[start : next_start - 1]
        text_cuts = text_cuts[text_cuts <= next_start - 1 - _MIN_CHUNK_BYTES] - start
        bounds = [
            0,
            *text_cuts[np.diff(text_cuts, prepend=0) >= _MIN_CHUNK_BYTES].tolist(),
            len(text),
        ]
        yield [
            (xxhash.xxh3_64_intdigest(text[a:b]) >> 1, a, b)
            for a, b in pairwise(bounds)
            if b
        ]


def _find_shared_chunks(
    texts: DataFrame, chunk_bytes: int, min_shared_ratio: float, stage: StageFn
) -> DataFrame:
    """Return duplicate chunk occurrences as `print` (fingerprint), `row_key`, `start` and `end`."""

    def chunk_batch(batch: pa.RecordBatch) -> list:
        return [list(content_defined_chunks(batch["text"], chunk_bytes))]

    size = try_element_at("chunks", lit(-1))["end"]
    chunked = stage(
        map_arrow_batches(texts.drop("doc_id"), chunk_batch, _CHUNKS_SCHEMA).withColumn(
            "size", size
        )
    ).rows
    chunks = chunked.select(ROW_KEY, "size", inline("chunks"))
    duplicates = stage(
        chunks.groupBy("print").count().filter("count > 1").select("print")
    )
    occurrences = join_staged(
        chunks, duplicates, ["print"], "semi", ROW_KEY, row_bytes=16
    ).distinct()
    shared_ratio = F.sum(col("end") - col("start")).over(
        Window.partitionBy(ROW_KEY)
    ) / col("size")
    eligible = occurrences.withColumn("shared", shared_ratio).filter(
        col("shared") >= min_shared_ratio
    )
    return stage(eligible.select("print", ROW_KEY, "start", "end")).rows


def _extract_chunk_texts(
    texts: DataFrame, occurrences: DataFrame, stage: StageFn
) -> DataFrame:
    """Return one row per fingerprint (`print`), with its first occurrence's bytes as `text`."""
    first_occurrences = occurrences.groupBy("print").agg(
        F.min(struct(ROW_KEY, "start", "end")).alias("first")
    )
    ranges_by_doc = stage(
        first_occurrences.select("print", "first.*")
        .groupBy(ROW_KEY)
        .agg(collect_list(struct("print", "start", "end")).alias("wanted"))
    )
    source_docs = join_sparse(
        texts.select(ROW_KEY, col("text").cast("binary")), ranges_by_doc, ROW_KEY
    )
    chunk_texts = transform(
        "wanted",
        lambda chunk: struct(
            chunk["print"].alias("print"),
            substring("text", chunk["start"] + 1, chunk["end"] - chunk["start"]).alias(
                "text"
            ),
        ),
    )
    return source_docs.select(inline(chunk_texts)).dropDuplicates(["print"])


def _encode_chunks(codec: Codec, batch: pa.RecordBatch) -> list:
    return [[codec.encode(data).tobytes() for data in batch["text"].to_pylist()]]


def _encode_texts(
    codec: Codec, batch: pa.RecordBatch
) -> tuple[pa.ListArray, Sequence[int]]:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    encoded = [
        (
            _encode_with_cached_chunks(codec, data, cached_chunks)
            if cached_chunks
            else (codec.encode(data), 0)
        )
        for data, cached_chunks in zip(texts, batch["known"].to_pylist())
    ]
    ids, reused_bytes = zip(*encoded)
    return (
        to_list_array(
            np.concatenate(ids, dtype=np.int32), sizes_to_offsets(map(len, ids))
        ),
        reused_bytes,
    )


def _encode_with_cached_chunks(
    codec: Codec, data: bytes, cached_chunks: list[dict]
) -> tuple[np.ndarray, int]:
    """Encode the gaps between cached chunks and return all ids and the number of bytes reused."""
    cached_ids = [np.frombuffer(chunk["ids"], codec.id_type) for chunk in cached_chunks]
    decoded_chunks = codec.spell(
        to_list_array(
            np.concatenate(cached_ids), sizes_to_offsets(map(len, cached_ids))
        )
    ).to_pylist()
    parts, cursor, reused_bytes = [], 0, 0
    for chunk, ids, decoded in zip(cached_chunks, cached_ids, decoded_chunks):
        # On a fingerprint collision, the chunk is encoded with the surrounding text instead.
        if decoded == data[chunk["start"] : chunk["end"]]:
            if cursor < chunk["start"]:
                parts.append(codec.encode(data[cursor : chunk["start"]]))
            parts.append(ids)
            cursor = chunk["end"]
            reused_bytes = reused_bytes + len(decoded)
    if cursor < len(data):
        parts.append(codec.encode(data[cursor:]))
    return codec.splice(data, parts), reused_bytes
