"""Read and write token ids as compressed binary files, ordered by document id.

Each task writes one ``.rans`` file for a range of document ids. A file is a series of
self-contained segments of whole documents, which are read in parallel. All numbers are
little-endian:

==========  ===================================================================================
header      ``RANS``, the version and the index size (32 bits each); the counts of documents,
            distinct token ids and blocks (64 bits each)
index       Compressed and checksummed by zlib: each document's id, id validity flag and
            length; the frequency table shared by all blocks; the block checkpoints
words       The blocks' interleaved streams, as described in :mod:`swipelake.llm.rans`
==========  ===================================================================================

A Parquet ``manifest`` table in the same folder lists the segments and is written last. Every task
attempt uses a unique file name, so orphaned files from a lost executor are never listed or read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from swipelake.llm import rans
from swipelake.llm.arrays import to_list_array, sizes_to_offsets
from swipelake.llm.rows import doc_id, variant, sanitised_text
from swipelake.llm.tasks import (
    Columns,
    map_partitions,
    get_shuffle_partitions,
    slice_text_batches,
)
from swipelake.llm.tokenizing import TextTokenizer
from swipelake.scaling.staging import stage
from swipelake.sources.files import LakePath

SEGMENT_TOKENS = 1 << 21

_MAGIC, _VERSION = b"RANS", 1
_HEADER_STRUCT = struct.Struct("<4sIIQQQ")
_MANIFEST_SCHEMA = (
    "part int, file string, offset long, size long, start long, n_tokens long"
)


@dataclass(frozen=True)
class Segment:
    """The ids, token counts and encoded tokens of a run of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: rans.EncodedTokens

    def to_bytes(self) -> bytes:
        """Serialise the segment to its on-disk format."""
        tokens = self.tokens
        sections = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False),
            self.lengths.astype("<i8"),
            tokens.alphabet,
            tokens.frequencies,
            tokens.checkpoints,
        )
        index = zlib.compress(b"".join(section.tobytes() for section in sections))
        sizes = len(self.lengths), len(tokens.alphabet), len(tokens.checkpoints)
        return (
            _HEADER_STRUCT.pack(_MAGIC, _VERSION, len(index), *sizes)
            + index
            + tokens.words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Segment:
        """Deserialise a segment without decoding its tokens."""
        try:
            magic, version, index_size, n_docs, n_symbols, n_blocks = (
                _HEADER_STRUCT.unpack_from(data)
            )
            if (magic, version) != (_MAGIC, _VERSION):
                raise ValueError("unknown format")
            layout = [
                ("doc_ids", "<i8", (n_docs,)),
                ("has_id", "?", (n_docs,)),
                ("lengths", "<i8", (n_docs,)),
                ("alphabet", "<u4", (n_symbols,)),
                ("frequencies", "<u4", (n_symbols,)),
                ("checkpoints", rans.CHECKPOINT_DTYPE, (n_blocks,)),
            ]
            words_offset = _HEADER_STRUCT.size + index_size
            (index,) = np.frombuffer(
                zlib.decompress(data[_HEADER_STRUCT.size : words_offset]), layout
            )
            words = np.frombuffer(data[words_offset:], "<u4")
        except (ValueError, struct.error, zlib.error) as error:
            raise rans.CorruptTokensError(f"unreadable segment: {error}") from error
        doc_ids, has_id, lengths, *codec_fields = (
            index[name].copy() for name, _, _ in layout
        )
        tokens = rans.EncodedTokens(int(lengths.sum()), *codec_fields, words)
        return cls(pa.array(doc_ids, mask=~has_id), lengths, tokens)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TextTokenizer,
    end_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the tokens by ascending ``doc_id``.

    ``folder`` must not already contain token files and must be accessible to both Spark and
    PyArrow. A segment is flushed soon after it reaches ``segment_tokens``, but never mid-document.

    A null or empty text produces only ``end_id``. Duplicate rows are kept. Rows with the same id
    are ordered by a hash of their text, and null ids sort last. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    output_dir = LakePath(spark, folder)
    if (output_dir / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    output_dir.make_folder()
    root = output_dir.absolute()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _write_segments(
            root,
            _build_segments(batches, broadcast_tokenizer.value, end_id, segment_tokens),
        )

    sort_keys = col("doc_id").asc_nulls_last(), col("variant")
    texts = docs.select(doc_id(), variant(), sanitised_text())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with stage(
        map_partitions(sorted_texts, write_partition, _MANIFEST_SCHEMA)
    ) as segments:
        preceding_window = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        partition_offsets = (
            segments.frame.groupBy("part")
            .agg(F.sum("n_tokens").alias("total"))
            .select(
                "part",
                coalesce(F.sum("total").over(preceding_window), lit(0)).alias("before"),
            )
        )
        manifest = segments.frame.join(partition_offsets, "part").withColumn(
            "start", expr("start + before")
        )
        manifest.drop("before").write.parquet((output_dir / "manifest").uri)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify all stored documents.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, ``ids_crc32``
    (over its token ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``.
    A corrupt file raises :class:`~swipelake.llm.rans.CorruptTokensError` in the task.
    """
    root = LakePath(spark, folder).absolute()

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = _resolve_filesystem(root)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                segment = Segment.from_bytes(
                    file.read_at(entry["size"], entry["offset"])
                )
            token_ids, offsets = rans.decode(segment.tokens), sizes_to_offsets(
                segment.lengths
            )
            yield {
                "doc_id": segment.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": segment.lengths,
                "ids_crc32": [
                    zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)
                ],
                "ids": to_list_array(offsets, token_ids),
            }

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_partitions(
        manifest.repartition(get_shuffle_partitions(spark), "start"),
        read_segments,
        schema + (", ids array<int>" if with_ids else ""),
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TextTokenizer,
    end_id: int,
    segment_tokens: int,
) -> Iterator[Segment]:
    doc_ids, lengths, token_ids = [], [], []

    def encode_segment() -> Segment:
        tokens = rans.encode(np.concatenate(token_ids))
        return Segment(pa.concat_arrays(doc_ids), np.concatenate(lengths), tokens)

    for batch in slice_text_batches(batches, max_bytes=3 * segment_tokens):
        encoded = tokenizer.encode(batch["text"])
        token_counts = encoded.value_lengths().to_numpy()
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        lengths.append(token_counts + 1)
        token_ids.append(
            np.insert(encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id)
        )
        if sum(map(len, token_ids)) >= segment_tokens:
            yield encode_segment()
            doc_ids, lengths, token_ids = [], [], []
    if token_ids:
        yield encode_segment()


def _write_segments(root: str, segments: Iterator[Segment]) -> Iterator[Columns]:
    """Write a task's segments, if any, to one file and yield a manifest row for each."""
    first_segment = next(segments, None)
    if first_segment is None:
        return
    fs, path = _resolve_filesystem(root)
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid4().hex}.rans"
    byte_offset = 0
    token_offset = 0
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for segment in chain([first_segment], segments):
            n_bytes, n_tokens = file.write(segment.to_bytes()), segment.tokens.count
            yield {
                "part": [partition_id],
                "file": [file_name],
                "offset": [byte_offset],
                "size": [n_bytes],
                "start": [token_offset],
                "n_tokens": [n_tokens],
            }
            byte_offset, token_offset = byte_offset + n_bytes, token_offset + n_tokens


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path.

    Hadoop URIs are unescaped and may use the ``s3a`` scheme, which PyArrow calls ``s3``.
    """
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
