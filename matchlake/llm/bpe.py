"""Byte-level BPE encoding with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only, so a
passage is chunked the same way wherever it appears. Chunks that occur more than once in the corpus are
encoded once and joined back to their documents. Boundaries can fall inside a word, so each one is then
repaired by re-encoding a growing window around it until the new and old tokens align on both sides.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    lit,
    min_by,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from matchlake.llm.arrays import RaggedArray, list_offsets, sizes_to_offsets, mix64
from matchlake.llm.frames import (
    CheckpointStore,
    join_lookup_table,
    map_text_batches,
    stored,
    sanitize_text,
)
from matchlake.operators.joins import skew_safe_join

# Pre-tokenization pattern that byte-level tokenizers apply before merging. No token spans two matches.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
HASH_WINDOW = 32
INITIAL_REPAIR_WINDOW = 8
_LONG_WHITESPACE_RUN = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: the bytes of each token id, and the ids of the special tokens."""

    tokens: list[bytes]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a Hugging Face ``tokenizers`` JSON file. Raise ``ValueError`` for unsupported tokenizers."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_byte_level or pre_tokenizer["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        special = {added["content"]: added["id"] for added in spec["added_tokens"]}
        if merged_ids != sorted(merged_ids) or any(
            token.split() != [token] for token in special
        ):
            raise ValueError(
                f"{path} needs ids in merge order and special tokens without white space"
            )

        # The file stores visible bytes as themselves and maps the rest to code points starting at U+0100.
        escaped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, 256))
        tokens = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in model["vocab"].items()
        }
        tokens |= {i: token.encode() for token, i in special.items()}
        return cls([tokens.get(i, b"") for i in range(max(tokens) + 1)], special)

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(len(self.tokens))

    def encode(self, data: bytes) -> np.ndarray:
        """Encode UTF-8 bytes to token ids, without any surrounding context."""
        parts = [data.decode()]
        if len(data) > _LONG_WHITESPACE_RUN:
            # Very long whitespace runs overflow the encoder's regex engine. They are separate
            # pre-tokens anyway, so splitting there is safe.
            parts = self._around_long_blanks(parts[0])
        return np.concatenate(
            [
                self._encoder.encode_to_numpy(part, allowed_special="all")
                for part in parts
            ]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.tokens)
        tokens = self._token_column.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(list_offsets(ids), tokens), pa.scalar(b"")
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def bytes_of(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes. All ids must be in the vocabulary."""
        return self._encoder.decode_bytes(ids.tolist())

    def boundaries(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte offset of each token, followed by the end offset."""
        return sizes_to_offsets(self._lengths[ids])

    def _around_long_blanks(self, text: str) -> list[str]:
        split_points = [0]
        for match in regex.finditer(
            rf"(?<!\s)\s{{{_LONG_WHITESPACE_RUN},}}+(?=\S)", text
        ):
            if not text.startswith(tuple(self.special), match.end()):
                split_points.append(match.end() - 1)
        return [
            text[start:end]
            for start, end in zip(split_points, [*split_points[1:], None])
        ]

    @cached_property
    def _encoder(self) -> tiktoken.Encoding:
        special_ids = set(self.special.values())
        ranks = {
            token: i
            for i, token in enumerate(self.tokens)
            if token and i not in special_ids
        }
        pattern = PIECE_PATTERN.replace(r"|\s+(?!", r"|\s++$|\s+(?!")
        return tiktoken.Encoding(
            "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special
        )

    @cached_property
    def _token_column(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.binary())

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.asarray(pc.binary_length(self._token_column))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, identical to encoding the text without chunking.

    ``reused_bytes`` counts the bytes covered by shared chunks, which average ``chunk_bytes`` in size.
    ``with_decoded`` adds a ``decoded`` column with the round-tripped text. Null or empty text yields no
    ids, special token strings are encoded as special tokens, and text is never truncated.
    """
    passthrough_df = documents.drop("text", "ids", "reused_bytes", "decoded")
    other_cols = struct(
        lit("").alias("text"),
        *(documents[f"`{name}`"] for name in passthrough_df.columns),
    )
    df = documents.select(other_cols.alias("others"), sanitize_text().alias("text"))
    df = df.withColumn("text_key", xxhash64("text"))
    chunk_cache = _encode_shared_chunks(df.drop("others"), vocabulary, chunk_bytes)

    # Texts with no shared chunks skip the join with the chunk cache to avoid its shuffle.
    cached_keys = stored(chunk_cache.select("text_key"))
    unmatched_df = join_lookup_table(df, cached_keys, ["text_key"], "left_anti")
    matched_df = skew_safe_join(
        join_lookup_table(df, cached_keys, ["text_key"], "left_semi"),
        chunk_cache,
        ["text_key"],
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        encoded = [
            encode_with_cache(
                vocabulary, text.encode(), (chunk.values() for chunk in chunks or ())
            )
            for text, chunks in zip(
                batch["text"].to_pylist(), batch["chunks"].to_pylist()
            )
        ]
        id_arrays, reused_bytes = zip(*encoded)
        ids = RaggedArray(
            np.concatenate(id_arrays).astype(np.int32),
            sizes_to_offsets(list(map(len, id_arrays))),
        ).to_arrow()
        decoded = [vocabulary.decode(ids)] if with_decoded else []
        return [*batch["others"].flatten()[1:], ids, reused_bytes, *decoded]

    added_fields = StructType.fromDDL(
        "ids array<int>, reused_bytes long" + ", decoded string" * with_decoded
    )
    combined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return map_text_batches(
        combined_df, encode_batch, StructType([*passthrough_df.schema, *added_fields])
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded_df.withColumn("text", arrow_udf(decode_batch, "string")("ids"))


def find_chunk_boundaries(texts: list[bytes], chunk_bytes: int) -> RaggedArray:
    """Return the byte offsets at which each text's chunks start.

    A chunk starts at a character boundary where the gear hash of the preceding bytes is below a threshold.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets(list(map(len, texts)))
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32).take(data)
    for step in range(HASH_WINDOW.bit_length() - 1):
        hashes[2**step :] += hashes[: -(2**step)] << 2**step
    cuts = np.flatnonzero(hashes[:-1] < 2**32 // chunk_bytes) + 1
    cuts = np.union1d(cuts[data[cuts] & 0xC0 != 0x80], offsets)
    cuts = cuts[(np.diff(cuts, prepend=0) >= HASH_WINDOW) | np.isin(cuts, offsets)][:-1]
    starts = RaggedArray(cuts, np.searchsorted(cuts, offsets))
    return RaggedArray(cuts - offsets[starts.owners], starts.offsets)


def encode_with_cache(
    vocabulary: Vocabulary, data: bytes, chunks: Iterable[tuple[int, bytes]]
) -> tuple[np.ndarray, int]:
    """Encode a text using cached chunks and return its token ids and the number of bytes reused.

    ``chunks`` holds ``(start offset, packed ids)`` pairs in offset order. A chunk is used only if its ids
    decode to the bytes at that offset, so hash collisions cannot corrupt the result.
    """
    parts, cursor, reused_bytes = [], 0, 0
    for start, packed_ids in chunks:
        ids = np.frombuffer(packed_ids, vocabulary.id_type)
        decoded = vocabulary.bytes_of(ids)
        if start >= cursor and data.startswith(decoded, start):
            parts += (
                [vocabulary.encode(data[cursor:start]), ids]
                if start > cursor
                else [ids]
            )
            cursor = start + len(decoded)
            reused_bytes = reused_bytes + len(decoded)
    parts.append(vocabulary.encode(data[cursor:]))
    return (
        _repair_chunk_boundaries(vocabulary, data, parts) if reused_bytes else parts[-1]
    ), reused_bytes


def _encode_shared_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Encode each repeated chunk once and return the shared ``chunks`` for each ``text_key``."""

    def fingerprint_chunks(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        starts = find_chunk_boundaries(texts, chunk_bytes)
        chunks = [
            data[start:end]
            for row, data in enumerate(texts)
            for start, end in zip(starts[row], [*starts[row][1:], None])
        ]
        fingerprints = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64
        ).view(np.int64)
        return [
            batch["text_key"].take(starts.owners),
            starts.values,
            list(map(len, chunks)),
            fingerprints,
        ]

    def encode_chunks(batch: pa.RecordBatch) -> list:
        id_arrays = map(vocabulary.encode, batch["text"].to_pylist())
        return [
            batch["fingerprint"],
            [ids.astype(vocabulary.id_type).tobytes() for ids in id_arrays],
        ]

    with CheckpointStore() as checkpoints:
        schema = "text_key long, start int, size int, fingerprint long"
        chunks_df = checkpoints.store(
            map_text_batches(texts_df, fingerprint_chunks, schema)
        )
        location_aggs = (
            min_by(name, "text_key").alias(name)
            for name in ("text_key", "start", "size")
        )
        shared_df = (
            chunks_df.groupBy("fingerprint")
            .agg(*location_aggs, count("*").alias("uses"))
            .where("uses > 1")
        )
        contents_df = join_lookup_table(
            texts_df, checkpoints.store(shared_df), ["text_key"]
        ).selectExpr(
            "fingerprint", "substring(CAST(text AS binary), start + 1, size) AS text"
        )
        contents_df = contents_df.where(
            "is_valid_utf8(CAST(text AS string))"
        ).distinct()
        encoded_df = checkpoints.store(
            map_text_batches(contents_df, encode_chunks, "fingerprint long, ids binary")
        )
        occurrences_df = skew_safe_join(
            chunks_df.distinct(), encoded_df, ["fingerprint"]
        )
        sorted_chunks = sort_array(collect_list(struct("start", "ids")))
        return stored(
            occurrences_df.groupBy("text_key").agg(sorted_chunks.alias("chunks"))
        )


def _repair_chunk_boundaries(
    vocabulary: Vocabulary, data: bytes, parts: list[np.ndarray]
) -> np.ndarray:
    ids = np.concatenate(parts)
    old_offsets = vocabulary.boundaries(ids)
    repaired = []
    cursor = 0
    for boundary in accumulate(map(len, parts[:-1])):
        radius = INITIAL_REPAIR_WINDOW
        while boundary > cursor:
            window = old_offsets[
                max(cursor, boundary - radius) : boundary + radius + 1
            ].tolist()
            left, right = (
                _character_start(data, edge) for edge in (window[0], window[-1])
            )
            new_ids = vocabulary.encode(data[left:right])
            index_by_offset = {
                offset: i
                for i, offset in enumerate(
                    (left + vocabulary.boundaries(new_ids)).tolist()
                )
            }
            aligned = [
                offset
                for offset in window
                if offset in index_by_offset and _is_word_end(data, offset)
            ]
            if aligned and aligned[0] <= old_offsets[boundary] <= aligned[-1]:
                first, last = old_offsets.searchsorted([aligned[0], aligned[-1]])
                repaired += [
                    ids[cursor:first],
                    new_ids[index_by_offset[aligned[0]] : index_by_offset[aligned[-1]]],
                ]
                cursor = last
            radius *= 2
    return np.concatenate([*repaired, ids[cursor:]])


def _is_word_end(data: bytes, offset: int) -> bool:
    """Check whether ``offset`` starts a whitespace run or is at either end of the text.

    Token alignment at such an offset is exact because the two sides are tokenized independently.
    """
    if offset in (0, len(data)):
        return True
    return (
        data[offset] in b" \t\n\r"
        and not data[_character_start(data, offset - 1) : offset].decode().isspace()
    )


def _character_start(data: bytes, offset: int) -> int:
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset
