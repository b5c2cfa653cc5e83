"""Tests for unigram encoding, where scores alone determine the path, against SentencePiece."""

import random
import struct
from itertools import product

import pytest
import sentencepiece

from marketpanel.llm.piece_encoding import PieceCodec
from tests.llm.support import documents
from tests.support import collect_sorted_rows

# Piece types in SentencePiece's model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The payload must be under 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model(pieces: list[tuple[str, float, int]]) -> bytes:
    """Build a model from (text, score, type) pieces, with byte fallback and whitespace preserved."""
    reserved_pieces = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    entries = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in reserved_pieces + pieces
    ]
    unigram_with_byte_fallback = encode_protobuf_field(2, b"\x18\x01\x98\x02\x01")
    preserve_whitespace = encode_protobuf_field(3, b"\x20\x00")
    return b"".join([*entries, unigram_with_byte_fallback, preserve_whitespace])


@pytest.fixture(scope="module")
def model_path(tmp_path_factory) -> str:
    """Write a synthetic model and return its path. `x` and `ü` occur only inside longer pieces."""
    rng = random.Random(0)
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product("abé", repeat=length)
    ]
    texts += [SPACE, f"{SPACE}a", f"b{SPACE}", "ax", "xb", "xx", "üa", "bü", "aüx"]
    pieces = [(text, -rng.uniform(1, 3) * (1 + len(text)), NORMAL) for text in texts]
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(make_unigram_model([*pieces, ("aaaaa", -0.5, UNUSED)]))
    return str(path)


@pytest.mark.parametrize("chunk_bytes", [3, 40, 10_000])
def test_encoding_matches_sentencepiece_up_to_ties(spark, model_path, chunk_bytes):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(chunk_bytes)
    texts = [
        "".join(rng.choices("aaabbbéé xü語", k=length)) for length in range(0, 300, 5)
    ]
    encoded = PieceCodec(model_path).encode(
        documents(spark, enumerate(texts)), chunk_bytes
    )
    actual = [ids for _, ids in collect_sorted_rows(encoded)]
    assert [processor.decode(ids) for ids in actual] == texts
    # Reordering the same pieces gives the same score, so a text can have several optimal paths.
    assert list(map(sorted, actual)) == list(map(sorted, processor.encode(texts)))
