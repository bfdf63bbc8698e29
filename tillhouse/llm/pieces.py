"""SentencePiece encoding and decoding of whole corpora, without a shuffle."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.segments import read_tokenizer_file
from tillhouse.llm.workers import Batches, map_batches, rebatch_by_size

DEFAULT_MODEL = "piece_bpe_32k.model"


@lru_cache(maxsize=1)
def _load_piece_model(content: bytes) -> PieceModel:
    return PieceModel(content)


@lru_cache(maxsize=1)
def _load_reference_model(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(read_tokenizer_file(model_path))


def encode_pieces(
    documents: DataFrame, model_path: str = DEFAULT_MODEL, verify: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return (`doc_id`, `ids`, `n_tokens`). Null or empty text yields no ids.

    As in any SentencePiece model, a literal "▁" in the text is treated as a space.

    `verify` adds two columns, at several times the cost: `round_trip` is true if decoding reproduces the
    normalised text, and `parity` is true if the `sentencepiece` library produces the same ids.
    """
    broadcast_proto = _broadcast_model(documents, model_path)

    def encode(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            model, texts = (
                _load_piece_model(broadcast_proto.value),
                batch["text"].to_pylist(),
            )
            columns = {"doc_id": batch["doc_id"], "ids": (ids := model.encode(texts))}
            columns["n_tokens"] = ids.value_lengths().cast(pa.int64())
            if verify:
                reference_ids = map(
                    _load_reference_model(broadcast_proto.value).encode, texts
                )
                columns["round_trip"] = [
                    decoded == model.normalize(text)
                    for decoded, text in zip(model.decode(ids), texts)
                ]
                columns["parity"] = [
                    np.array_equal(actual.values, expected)
                    for actual, expected in zip(ids, reference_ids)
                ]
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, n_tokens long" + (
        ", round_trip boolean, parity boolean" if verify else ""
    )
    return map_batches(select_keyed_texts(documents).drop("key"), encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str = DEFAULT_MODEL) -> DataFrame:
    """Decode each row to (`doc_id`, `text`). Null or empty `ids` yield empty text; invalid ids map to the unknown token."""
    broadcast_proto = _broadcast_model(encoded, model_path)

    def decode(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _load_piece_model(broadcast_proto.value).decode(
                        batch["ids"]
                    ),
                }
            )

    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), "ids"),
        decode,
        "doc_id long, text string",
    )
