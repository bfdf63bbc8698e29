"""The rebuilt SentencePiece models against the `sentencepiece` library."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparison import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows
from tillhouse.llm import segments
from tillhouse.llm.piece_model import BPE, UNIGRAM, PieceKind, PieceModel
from tillhouse.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from tillhouse.llm.queries import document_pieces

FRAGMENTS = [
    *"abcde  \n\t.,é▁😀日本ßﬁＡ 19",
    " " * 9,
    "the",
    "ing",
    "<s>",
    "<unk>",
    "<0x41>",
    "[sep]",
    "\x00",
]


@pytest.fixture(scope="module")
def content(tokenizer_dir):
    return (tokenizer_dir / DEFAULT_MODEL).read_bytes()


def random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)]


def encode_proto_field(field_number, value):
    def encode_varint(n):
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def build_model_proto(model_type, byte_fallback, normalizer_spec):
    rng = random.Random(1)
    texts = [
        *"▁abcdeé<>s0x41",
        "▁a",
        "ab",
        "bc",
        "abc",
        "▁ab",
        "cd",
        "de",
        "▁▁",
        "éa",
        "th",
        "the",
        "t",
        "h",
    ]
    pieces = [
        ("<unk>", 0.0, PieceKind.UNKNOWN),
        ("<s>", 0.0, PieceKind.CONTROL),
        ("[sep]", 0.0, PieceKind.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceKind.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -30.0 if text == "▁▁" else rng.uniform(-9, -2), PieceKind.NORMAL)
        for text in texts
    ]
    piece_fields = [
        encode_proto_field(
            1,
            encode_proto_field(1, text.encode())
            + encode_proto_field(2, score)
            + encode_proto_field(3, kind),
        )
        for text, score, kind in pieces
    ]
    return b"".join(
        [
            *piece_fields,
            encode_proto_field(
                2,
                encode_proto_field(3, model_type)
                + encode_proto_field(35, byte_fallback),
            ),
            encode_proto_field(3, normalizer_spec),
        ]
    )


def assert_matches_sentencepiece(model_proto, texts):
    model = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = model.encode(texts)
    for text, actual_ids, decoded in zip(
        texts, ids.to_pylist(), model.decode(ids), strict=True
    ):
        assert (text, actual_ids, decoded) == (
            text,
            reference.encode(text),
            reference.decode(actual_ids),
        )


def test_parity_on_edge_case_texts(content):
    assert_matches_sentencepiece(
        content, [*random_texts(3000), *(" " * count + "a" for count in range(70))]
    )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [0, 1])
@pytest.mark.parametrize("rules", ["collapse", "verbatim", "nmt_nfkc"])
def test_parity_across_model_configurations(model_type, byte_fallback, rules):
    custom_specs = {
        "collapse": b"",
        "verbatim": encode_proto_field(3, 0) + encode_proto_field(4, 0),
    }
    spec = (
        custom_specs[rules]
        if rules in custom_specs
        else SentencePieceNormalizer(
            rule_name=rules,
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=True,
        ).serialized_normalizer_spec()
    )
    assert_matches_sentencepiece(
        build_model_proto(model_type, byte_fallback, spec), random_texts(500)
    )


def test_decode_parity_on_random_ids(content):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([259, 32_000])) for _ in range(rng.randint(1, 6))]
        for _ in range(2000)
    ]
    assert PieceModel(content).decode(pa.array(id_lists)) == SentencePieceProcessor(
        model_proto=content
    ).decode(id_lists)


def test_full_cache_does_not_affect_encoding(content, monkeypatch):
    monkeypatch.setattr(segments, "CACHE_BYTES", 500)
    model = PieceModel(content)
    reference = SentencePieceProcessor(model_proto=content)
    assert all(
        model.encode([text]).to_pylist() == [reference.encode(text)]
        for text in random_texts(100)
    )


@pytest.mark.parametrize("damaged", [b"", b'{"model": {}}', b"\x0a\x7f"])
def test_rejects_invalid_model_files(damaged):
    with pytest.raises(ValueError, match="Not a SentencePiece model"):
        PieceModel(damaged)


def test_edge_case_rows_round_trip(spark, content):
    encoded = encode_pieces(make_documents(spark, EDGE_CASE_ROWS))
    reference = SentencePieceProcessor(model_proto=content)
    assert to_sorted_rows(encoded, "doc_id", "ids") == sort_rows(
        (n, reference.encode(text or "")) for n, text in EDGE_CASE_ROWS
    )
    assert to_sorted_rows(decode_pieces(encoded)) == sort_rows(
        (n, (text or "").replace("▁", " ")) for n, text in EDGE_CASE_ROWS
    )


def test_decodes_null_and_out_of_range_ids(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, -1, 32_000])], "doc_id long, ids array<int>"
    )
    assert to_sorted_rows(decode_pieces(encoded)) == [(1, ""), (2, ""), (3, " ⁇ " * 3)]


def test_handles_empty_input(spark):
    assert decode_pieces(encode_pieces(make_documents(spark, []))).count() == 0


def test_corpus_passes_round_trip_and_parity_checks(spark, corpus_dir, corpus_rows):
    assert to_sorted_rows(
        document_pieces(spark, corpus_dir), "round_trip", "parity"
    ) == [(True, True)] * len(corpus_rows)
