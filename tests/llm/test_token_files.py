"""Tests for the rANS entropy coder and token files: lossless round trips, compressed size and corruption detection."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.comparison import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, random_text
from tillhouse.llm.queries import stored_token_ids
from tillhouse.llm.rans import RansCoder, normalize_frequencies
from tillhouse.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

FRAGMENTS = [
    *"abZ  \n\t.,!?'éΣß😀日  \u0301\xa0\x85\x1c19",
    "'s",
    "'ll",
    "<|endoftext|>",
    "\r\n",
]


def expected_packed_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 70_000), min_size=1, max_size=30),
    st.sampled_from([1, 9, 257]),
)
def test_arbitrary_blocks_round_trip(pattern, repeats):
    ids = np.array(pattern * repeats)
    coder = RansCoder(normalize_frequencies(np.bincount(ids)))
    assert np.array_equal(coder.decode(coder.encode(ids), len(ids)), ids)


def test_encoded_size_is_within_three_percent_of_entropy():
    ids = np.random.default_rng(0).zipf(1.2, 500_001) % 50_000
    counts = np.bincount(ids)
    coder = RansCoder(normalize_frequencies(counts))
    block = coder.encode(ids)
    assert len(block) < 1.03 * -np.log2(counts[ids] / len(ids)).sum() / 8
    assert np.array_equal(coder.decode(block, len(ids)), ids)


def test_rare_ids_keep_nonzero_frequency_with_skewed_counts():
    frequencies = normalize_frequencies(np.array([10**15, 0, 1]))
    assert (frequencies[1:].tolist(), frequencies.sum()) == ([0, 1], 2**18)
    with pytest.raises(ValueError, match="lacks an id"):
        RansCoder(frequencies).encode(np.array([1]))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_files_store_full_text_token_ids_in_doc_id_order(
    shuffling_spark, tmp_path, tokenizer_dir, name
):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, "".join(rng.choices(FRAGMENTS, k=30)))
            for n in rng.sample(range(10, 9999), 600)
        ),
    ]
    output_dir = str(tmp_path / "token files")
    written = write_token_files(
        make_documents(shuffling_spark, rows), output_dir, name, block_ids=500
    )
    actual = to_sorted_rows(
        read_token_files(shuffling_spark, output_dir),
        "start",
        "n_tokens",
        "doc_id",
        "packed_ids",
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    assert written.count() > 1
    assert sort_rows(row[2:] for row in actual) == sort_rows(
        (doc_id, expected_packed_ids(tokenizer, text)) for doc_id, text in rows
    )
    assert [row[0] for row in actual] == [
        0,
        *np.cumsum([row[1] for row in actual])[:-1],
    ]
    assert [row[2] for row in actual] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n or 0)
    )


def test_corpus_token_ids_match_reference(
    spark, corpus_dir, corpus_rows, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(corpus_rows):
        packed_ids = expected_packed_ids(tokenizer, text)
        expected.append((doc_id, start, len(packed_ids) // 4, zlib.crc32(packed_ids)))
        start += len(packed_ids) // 4
    assert to_sorted_rows(stored_token_ids(spark, corpus_dir)) == expected


@pytest.mark.parametrize("position", [40, -20])
def test_detects_corruption(spark, tmp_path, position):
    write_token_files(make_documents(spark, [(1, random_text(0, 100))]), str(tmp_path))
    (token_file,) = tmp_path.glob("*.rans")
    # Simulate corruption by flipping one bit in a block or in the checkpoints.
    content = bytearray(token_file.read_bytes())
    content[position] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, []), str(tmp_path))
