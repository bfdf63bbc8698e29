"""Read and write token ids as compressed binary files whose blocks can be decoded in parallel.

A directory contains `part-*.rans` files, whose names sort in document order, and `frequencies`, the
frequency table shared by all blocks, stored as zlib-compressed 32-bit integers. The table is written
last, so it also serves as the success marker. All numbers are little-endian.

    file       = block*, checkpoint*, trailer
    block      = document*, rANS states, rANS words
    document   = id (i64), has id (u8), ids (u32)
    checkpoint = offset (u64), bytes (u32), documents (u32), CRC-32 of the block (u32), CRC-32 of its ids (u32),
                 ids (u64)
    trailer    = blocks (u32), CRC-32 of the checkpoints (u32), "rANS"
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.rans import RansCoder, normalize_frequencies
from tillhouse.llm.segments import SegmentEncoder, read_tokenizer_file
from tillhouse.llm.storage import (
    open_for_range_reads,
    publishing,
    stored,
    require_empty_folder,
)
from tillhouse.llm.workers import (
    Batches,
    bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    rows_in,
    rebatch_by_size,
)
from tillhouse.operators.frames import spread
from tillhouse.operators.ranking import running_totals
from tillhouse.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Target token ids per block. A block ends with the first document that brings it to at least this size.
BLOCK_IDS = 2**19

FREQUENCY_TABLE_FILE = "frequencies"
MAGIC = b"rANS"
TRAILER = struct.Struct("<II4s")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("ids", "<u4")])
CHECKPOINT_DTYPE = np.dtype(
    [
        ("offset", "<u8"),
        ("bytes", "<u4"),
        ("documents", "<u4"),
        ("crc", "<u4"),
        ("ids_crc", "<u4"),
        ("ids", "<u8"),
    ]
)

# Word-by-word encoding is enabled only if it matches the tokenizer's whole-text output on this sample.
SPLIT_PROBE_TEXT = (
    " It's a test,  isn't it?\nYes.\n\n\tNo: 12 345!  \r\n"
    "(ÉΣ \xa0 \xa0 \xa0 \n \N{COMBINING ACUTE ACCENT}x e.g. 日本 語;\n"
)


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_path: str = DEFAULT_TOKENIZER,
    end_id: int = END_ID,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Write tokenized documents to a new directory in `doc_id` order; return (`file`, `ids`, `bytes`).

    Each text is encoded in full and followed by `end_id`, so a null or empty text yields only `end_id`.
    Duplicate rows are preserved, and null ids sort last. Texts are sorted and tokenized once, and the token
    ids are staged in the scratch directory until corpus-wide frequencies have been computed.
    """
    spark = documents.sparkSession
    output_dir = require_empty_folder(spark, location)
    vocabulary = spark.sparkContext.broadcast(read_tokenizer_file(tokenizer_path))
    id_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_buffer(vocabulary.value).get_vocab().values())
    )

    def tokenize(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            token_lists = _encoder(vocabulary.value).encode(batch["text"])
            offsets = token_lists.offsets.to_numpy()
            ids = np.insert(
                token_lists.values.to_numpy().astype(id_dtype), offsets[1:], end_id
            )
            packed = [
                ids[start:end].tobytes()
                for start, end in pairwise(offsets + np.arange(len(offsets)))
            ]
            yield pa.record_batch(
                {"place": batch["place"], "doc_id": batch["doc_id"], "ids": packed}
            )

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(0, np.int64)
        for batch in rebatch_by_size(batches, "ids"):
            ids = bytes_and_offsets(batch["ids"])[0].view(id_dtype)
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_df = (
        select_keyed_texts(documents)
        .drop("key")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
    tokenized_df = stored(
        map_batches(indexed_df, tokenize, "place long, doc_id long, ids binary")
    )

    # Safe to collect: the aggregate has at most one row per token id in the vocabulary.
    partial_counts = map_batches(
        tokenized_df.select("ids"), count_tokens, "id long, count long"
    )
    totals = dict(partial_counts.groupBy("id").sum("count").collect())
    counts = np.array(
        [totals.get(token_id, 0) for token_id in range(max(totals, default=0) + 1)]
    )
    frequency_table = zlib.compress(
        normalize_frequencies(counts).astype("<u4").tobytes()
    )

    def write_partition(batches: Batches) -> Batches:
        # A task may read several contiguous runs of sorted rows. Write each to a file named after its first `place`.
        for _, run in groupby(
            enumerate(rows_in(batches)), lambda entry: entry[1]["place"] - entry[0]
        ):
            rows = (row for _, row in run)
            first_row = next(rows)
            path = files.join(output_dir, f"part-{first_row['place']:016x}.rans")
            doc_tokens = (
                (row["doc_id"], np.frombuffer(row["ids"], id_dtype))
                for row in chain([first_row], rows)
            )
            file_stats = _write_file(
                path, _iter_blocks(doc_tokens, block_ids), _load_coder(frequency_table)
            )
            yield pa.RecordBatch.from_pylist([{"file": path, **file_stats}])

    manifest = stored(
        map_batches(tokenized_df, write_partition, "file string, ids long, bytes long")
    )
    files.write_bytes_atomically(
        spark, files.join(output_dir, FREQUENCY_TABLE_FILE), frequency_table
    )
    return manifest


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return (`doc_id`, `start`, `n_tokens`, `packed_ids`) for every document in a directory of token files.

    `start` is the document's global token offset, and `packed_ids` holds its token ids as little-endian
    32-bit integers. Blocks are fetched and decoded independently. A corrupt block fails the job.
    """
    input_dir = files.qualify_path(spark, location)
    frequency_table = files.read_bytes(
        spark, files.join(input_dir, FREQUENCY_TABLE_FILE)
    )
    names = [
        name for name in files.list_names(spark, input_dir) if name.endswith(".rans")
    ]

    def list_blocks(batches: Batches) -> Batches:
        for name in (row["file"] for row in rows_in(batches)):
            checkpoints = _read_checkpoints(files.join(input_dir, name))
            columns = {
                field: checkpoints[field].astype(np.int64)
                for field in CHECKPOINT_DTYPE.names
            }
            yield pa.record_batch({"file": [name] * len(checkpoints), **columns})

    def decode_blocks(batches: Batches) -> Batches:
        for checkpoint in rows_in(batches):
            yield _read_block(
                files.join(input_dir, checkpoint["file"]),
                checkpoint,
                _load_coder(frequency_table),
            )

    files_df = spread(
        spark.createDataFrame(pa.table({"file": pa.array(names, pa.string())})), "file"
    )
    schema = ", ".join(
        ["file string", *(f"{field} long" for field in CHECKPOINT_DTYPE.names)]
    )
    blocks = stored(map_batches(files_df, list_blocks, schema))
    block_ranges, _ = running_totals(blocks, ["file", "offset"], {"end": F.col("ids")})
    block_ranges = spread(
        block_ranges.withColumn("start", (F.col("end") - F.col("ids")).cast("long")),
        "file",
        "offset",
    )
    return map_batches(
        block_ranges,
        decode_blocks,
        "doc_id long, start long, n_tokens long, packed_ids binary",
    )


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> SegmentEncoder:
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_table = np.zeros((256, 256), bool)
    split_table[np.ix_(list(ascii_letters.encode()), list(b",.:;!?"))] = True
    expected = tokenizer.encode(SPLIT_PROBE_TEXT, add_special_tokens=False).ids
    for last_byte in (0xFF, 0x7E):
        candidate = split_table.copy()
        candidate[ord("!") : last_byte + 1, list(b" \n")] = True
        encoder = SegmentEncoder(tokenizer, candidate)
        if encoder.encode(pa.array([SPLIT_PROBE_TEXT])).to_pylist() == [expected]:
            return encoder
    return SegmentEncoder(tokenizer, np.zeros_like(split_table))


@lru_cache(maxsize=1)
def _load_coder(table: bytes) -> RansCoder:
    return RansCoder(np.frombuffer(zlib.decompress(table), "<u4"))


def _iter_blocks(
    rows: Iterable[tuple[int | None, np.ndarray]], block_ids: int
) -> Iterator[list]:
    block, num_tokens = [], 0
    for row in rows:
        block.append(row)
        num_tokens += len(row[1])
        if num_tokens >= block_ids:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block


def _write_file(
    location: str, blocks: Iterable[list], coder: RansCoder
) -> dict[str, int]:
    checkpoints, offset = [], 0
    with publishing(location) as stream:
        for rows in blocks:
            documents = np.array(
                [(doc_id or 0, doc_id is not None, len(ids)) for doc_id, ids in rows],
                DOCUMENT_DTYPE,
            )
            ids = np.concatenate([ids for _, ids in rows], dtype="<i4")
            block = documents.tobytes() + coder.encode(ids)
            checkpoints.append(
                (
                    offset,
                    len(block),
                    len(rows),
                    zlib.crc32(block),
                    zlib.crc32(ids),
                    len(ids),
                )
            )
            offset += stream.write(block)
        footer = np.array(checkpoints, CHECKPOINT_DTYPE)
        offset += stream.write(
            footer.tobytes()
            + TRAILER.pack(len(footer), zlib.crc32(footer.tobytes()), MAGIC)
        )
    return {"ids": int(footer["ids"].sum()), "bytes": offset}


def _read_checkpoints(location: str) -> np.ndarray:
    with open_for_range_reads(location) as file:
        end = file.size() - TRAILER.size
        num_blocks, crc, magic = TRAILER.unpack(file.read_at(TRAILER.size, end))
        size = num_blocks * CHECKPOINT_DTYPE.itemsize
        if (
            magic != MAGIC
            or size > end
            or zlib.crc32(footer := file.read_at(size, end - size)) != crc
        ):
            raise ValueError(f"The checkpoints of {location} are damaged")
    return np.frombuffer(footer, CHECKPOINT_DTYPE)


def _read_block(location: str, checkpoint: dict, coder: RansCoder) -> pa.RecordBatch:
    def verify_crc(data, expected_crc: int):
        if zlib.crc32(data) != expected_crc:
            raise ValueError(
                f"The block at byte {checkpoint['offset']} of {location} is damaged"
            )
        return data

    with open_for_range_reads(location) as file:
        block = verify_crc(
            file.read_at(checkpoint["bytes"], checkpoint["offset"]), checkpoint["crc"]
        )
    documents = np.frombuffer(block, DOCUMENT_DTYPE, checkpoint["documents"])
    ids = verify_crc(
        coder.decode(block[documents.nbytes :], checkpoint["ids"]).astype("<u4"),
        checkpoint["ids_crc"],
    )
    offsets = lengths_to_offsets(documents["ids"])
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": checkpoint["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "packed_ids": [
                ids[start:end].tobytes() for start, end in pairwise(offsets)
            ],
        }
    )
