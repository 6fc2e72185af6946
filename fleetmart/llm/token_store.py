"""Compact binary storage for token ids, with random access to individual documents.

Each document is a separate zstandard frame. One dictionary, trained on serialized id arrays, is shared by all
frames, so that short documents compress well too. A store is a directory containing:

    dictionary.zstd    the compression dictionary
    frames/*.zst       a skippable frame with the dictionary's SHA-256, then documents by ascending `doc_id`
    index.parquet      per document: doc_id, file, offset, length, n_tokens and start
    manifest.json      the id dtype, the end-of-document id and the dictionary's SHA-256; written last

Each task attempt writes a uniquely named file, and only files listed in the index belong to the store. A lost
executor therefore leaves at most an orphaned file.
"""

import struct
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession

from fleetmart.errors import InputError, ParameterError, TargetError
from fleetmart.functions.frames import project
from fleetmart.llm.arrays import (
    to_list_array,
    chunk_by_size,
    unflatten_bytes,
    lengths_to_offsets,
    run_offsets,
    chunk_texts,
)
from fleetmart.llm.corpus import deduplicate_by_doc_id, sample_texts
from fleetmart.llm.token_ids import TextEncoder
from fleetmart.operators.ordered import order_within_groups
from fleetmart.sources import files
from fleetmart.sources.scratch import workspace

DICTIONARY_BYTES = 1 << 16
COMPRESSION_LEVEL = 3
ENCODED_TEXT_BYTES = 1 << 24
READ_TOKENS = 1 << 20
READ_SPLIT_BYTES = 1 << 24

# The magic number of a skippable zstandard frame, and the length of the SHA-256 that follows it.
_HEADER_PREFIX = struct.pack("<II", 0x184D2A50, 32)

Batches = Iterator[pa.RecordBatch]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        "s3" + uri.removeprefix("s3a") if uri.startswith("s3a:") else uri
    )


def _get_frames_uri(spark: SparkSession, store_dir: str) -> str:
    fs, path = files.locate(spark, f"{store_dir}/frames")
    return fs.makeQualified(path).toUri().toASCIIString()


def _serialize_tokens(
    encoder: TextEncoder, texts: pa.Array, manifest: dict
) -> Iterator[bytes]:
    encoded = encoder.encode(texts)
    ids = encoded.values.to_numpy().astype(manifest["id_type"])
    end_bytes = np.array(manifest["end_id"], manifest["id_type"]).tobytes()
    return (
        ids[start:stop].tobytes() + end_bytes
        for start, stop in pairwise(encoded.offsets.to_pylist())
    )


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to a raw content dictionary if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join([bytes(8), *samples])[:DICTIONARY_BYTES]


def _write_frames(
    uri: str, manifest: dict, shared: Broadcast, batches: Batches
) -> Batches:
    """Write a partition's documents to one file and yield their index rows."""
    chunks = (
        batch[span]
        for batch in batches
        for span in chunk_texts(batch["text"], ENCODED_TEXT_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder, dictionary = shared.value
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_name = f"part-{TaskContext.get().partitionId():07d}-{uuid4().hex[:12]}.zst"
    fs, path = _resolve_filesystem(f"{uri}/{file_name}")
    with fs.open_output_stream(path, compression=None) as stream:
        stream.write(_HEADER_PREFIX + sha256(dictionary).digest())
        for chunk in chain([first_chunk], chunks):
            payloads = list(_serialize_tokens(encoder, chunk["text"], manifest))
            frames = [compressor.compress(payload) for payload in payloads]
            offsets = stream.tell() + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            stream.write(b"".join(frames))
            token_counts = (
                np.array([len(payload) for payload in payloads])
                // np.dtype(manifest["id_type"]).itemsize
            )
            columns = [
                chunk["doc_id"],
                pa.repeat(file_name, len(chunk)),
                offsets[:-1],
                np.diff(offsets),
                token_counts,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "file", "offset", "length", "n_tokens"]
            )


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    sample_documents: int = 1000,
    sample_bytes: int = 2 << 20,
) -> None:
    """Tokenize every document, append `end_id`, and write a token store to `store_dir`, which must not exist yet.

    The dictionary is trained on a random sample capped by `sample_documents` and `sample_bytes`; the sample affects
    only file size. A null or empty text is stored as just `end_id`, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    if files.exists(spark, store_dir):
        raise TargetError(f"{store_dir} exists already")
    if not 0 <= end_id < 1 << 31:
        raise ParameterError(f"{end_id} is no token id")
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    manifest = {
        "id_type": (
            "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        ),
        "end_id": end_id,
    }
    sizes = project(docs, "doc_id", size="coalesce(octet_length(text), 0)")
    sample = sample_texts(docs, sizes, sample_documents, sample_bytes)[
        "text"
    ].combine_chunks()
    dictionary = _train_dictionary(list(_serialize_tokens(encoder, sample, manifest)))
    files.write_bytes(spark, f"{store_dir}/dictionary.zstd", dictionary)
    fs, frames_dir = files.locate(spark, f"{store_dir}/frames")
    fs.mkdirs(frames_dir)

    # A Python worker loads a broadcast once, so its tasks share the tokenizer and its word cache.
    shared = spark.sparkContext.broadcast((encoder, dictionary))
    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    entries = project(sorted_docs, "doc_id", text="make_valid_utf8(text)").mapInArrow(
        partial(_write_frames, _get_frames_uri(spark, store_dir), manifest, shared),
        "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint",
    )
    with workspace(spark) as checkpoint:
        index = (
            order_within_groups(checkpoint(entries), [], ["doc_id"])
            .running(start="sum(n_tokens)")
            .rows
        )
        index.write.parquet(f"{store_dir}/index.parquet")
    files.write_json(
        spark,
        f"{store_dir}/manifest.json",
        manifest | {"dictionary_sha256": sha256(dictionary).hexdigest()},
    )


def _read_frames(
    uri: str, id_type: str, dictionary: bytes, packed: bool, batches: Batches
) -> Batches:
    header = _HEADER_PREFIX + sha256(dictionary).digest()
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress

    def read_documents(
        stream: pa.NativeFile, entries: pa.RecordBatch
    ) -> pa.RecordBatch:
        byte_ranges = zip(entries["length"].to_pylist(), entries["offset"].to_pylist())
        documents = [
            np.frombuffer(decompress(stream.read_at(*byte_range)), id_type)
            for byte_range in byte_ranges
        ]
        token_counts = [len(document) for document in documents]
        if token_counts != entries["n_tokens"].to_pylist():
            raise InputError(f"{entries['file'][0]} disagrees with the index")
        ids = np.concatenate(documents, dtype="<u4")
        offsets = lengths_to_offsets(token_counts)
        column = (
            unflatten_bytes(ids, 4 * offsets).cast(pa.binary())
            if packed
            else to_list_array(offsets, ids.view("<i4"))
        )
        return entries.select(["doc_id", "start", "n_tokens"]).append_column(
            "ids", column
        )

    for batch in batches:
        for start, stop in pairwise(
            run_offsets(batch["file"].dictionary_encode().indices.to_numpy()).tolist()
        ):
            entries = batch[start:stop]
            fs, path = _resolve_filesystem(f"{uri}/{entries['file'][0]}")
            with fs.open_input_file(path) as stream:
                if stream.read(len(header)) != header:
                    raise InputError(f"{path} was written with another dictionary")
                for span in chunk_by_size(entries["n_tokens"].to_numpy(), READ_TOKENS):
                    yield read_documents(stream, entries[span])


def read_tokens(
    spark: SparkSession,
    store_dir: str,
    where: Column | str = "true",
    packed: bool = False,
) -> DataFrame:
    """Return each stored document's `doc_id`, `start` (its token offset in the store), `n_tokens` and `ids`.

    `where` filters the index, so only matching frames are read. `ids` is an int array or, if `packed`, a binary
    value of little-endian unsigned 32-bit integers. A corrupt frame or a mismatched dictionary raises an error.
    """
    if not files.exists(spark, f"{store_dir}/manifest.json"):
        raise InputError(f"{store_dir} holds no finished token store")
    manifest = files.read_json(spark, f"{store_dir}/manifest.json")
    dictionary = files.read_bytes(spark, f"{store_dir}/dictionary.zstd")
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise InputError(
            f"the dictionary in {store_dir} is not the one that its frames were written with"
        )
    index = spark.read.parquet(f"{store_dir}/index.parquet").filter(where)
    splits = index.repartition(
        "file", (index["offset"] / READ_SPLIT_BYTES).cast("bigint")
    )
    return splits.sortWithinPartitions("file", "offset").mapInArrow(
        partial(
            _read_frames,
            _get_frames_uri(spark, store_dir),
            manifest["id_type"],
            dictionary,
            packed,
        ),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}",
    )
