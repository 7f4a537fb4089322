import random
import struct
from itertools import accumulate

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cupel.llm import encoding
from cupel.llm.checksums import crc32c
from cupel.llm.encoding import Encoder
from cupel.llm.tables import tokenizer_file
from cupel.llm.token_records import (
    CorruptRecordError,
    encode_frames,
    parse_payload,
    read_token_records,
    decode_frames,
    write_token_records,
)
from tests.llm.support import random_text, create_text_df

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ İx é ́a b c\x1cd\x85e 😀\x00",
    "a<|endoftext|>b <|startoftext|> 'll 123,45",
    "z" * 3000,
]


def reference_token_ids(tokenizer_name, rows, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_crc32c_matches_published_test_vectors():
    # The standard check value, plus the test vectors from RFC 3720, appendix B.4.
    test_vectors = {
        b"123456789": 0xE3069283,
        bytes(32): 0x8A9136AA,
        b"\xff" * 32: 0x62A8AB43,
        bytes(range(32)): 0x46DD794E,
    }
    assert crc32c([*test_vectors]).tolist() == [*test_vectors.values()]


def test_crc32c_matches_bitwise_reference_at_any_length():
    messages = [*map(random.Random(2).randbytes, [*range(400), 4096, 70_001])]
    assert crc32c(messages).tolist() == [*map(bitwise_crc32c, messages)]
    assert crc32c([]).tolist() == []


def test_frame_layout():
    def masked_crc(data):
        crc = bitwise_crc32c(data)
        return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32)

    length = b"\x03\0\0\0\0\0\0\0"
    assert encode_frames([b"abc"]) == [
        length + masked_crc(length) + b"abc" + masked_crc(b"abc")
    ]


def test_detects_bit_flips_and_truncation():
    frame, empty_frame = encode_frames([b"payload", b""])
    assert [bytes(payload) for payload in decode_frames(frame + empty_frame)] == [
        b"payload",
        b"",
    ]
    for offset in range(len(frame)):
        # Deliberately corrupt the frame by flipping one bit.
        flipped = frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
        for corrupted in (flipped, frame[: offset or 1]):
            with pytest.raises(CorruptRecordError):
                decode_frames(corrupted)


@pytest.mark.parametrize("name, end_id", [(WORDS, 2), (BYTES, 70_000)])
def test_round_trip_in_id_order(spark, tmp_path, name, end_id):
    rng = random.Random(1)
    rows = [
        (rng.randrange(-50, 10**12), random_text(rng, rng.randrange(40)))
        for _ in range(60)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "one"),
        (7, "two"),
        *[(8, "same")] * 40,
    ]
    rows.append((9, random_text(rng, 20_000)))
    output_dir = tmp_path / "with space"

    write_token_records(
        create_text_df(spark, rows),
        str(output_dir),
        Encoder(spark, tokenizer_file(name), end_id, name == WORDS),
    )

    records = read_token_records(spark, str(output_dir)).collect()
    pairs = [(row.doc_id, row.tokens) for row in records]
    assert sorted(pairs, key=str) == sorted(
        reference_token_ids(name, rows, end_id), key=str
    )
    assert [doc_id for doc_id, _ in pairs] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in records] == [
        0,
        *accumulate(len(row.tokens) for row in records),
    ][:-1]

    files = sorted((output_dir / "records").iterdir())
    decoded = [
        parse_payload(payload)
        for file in files
        for payload in decode_frames(file.read_bytes())
    ]
    assert (
        len(files) > 1
        and [(doc_id, tokens.tolist()) for doc_id, tokens in decoded] == pairs
    )

    shuffled = read_token_records(spark, str(output_dir), shuffle_seed=5).collect()
    assert (
        shuffled != records and sorted(shuffled, key=lambda row: row.start) == records
    )


def test_read_ignores_unindexed_files_and_fails_on_corruption(spark, tmp_path):
    encoder = Encoder(spark, tokenizer_file(WORDS), 2)
    docs_df = create_text_df(spark, [(1, "a")])
    write_token_records(docs_df, str(tmp_path), encoder)
    [file] = (tmp_path / "records").iterdir()
    (tmp_path / "records" / "part-000000-lost.records").write_bytes(
        b"left by a lost executor"
    )
    assert read_token_records(
        spark, str(tmp_path), packed=True
    ).first().tokens == struct.pack("<2I", 320, 2)
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, str(tmp_path), encoder)
    file.write_bytes(b"")
    with pytest.raises(Exception, match="lacks records"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_token_records(
        create_text_df(spark, []),
        str(tmp_path),
        Encoder(spark, tokenizer_file(WORDS), 2),
    )
    assert read_token_records(spark, str(tmp_path)).collect() == []


def test_word_cache_overflow_does_not_change_encoding(spark, monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_KNOWN_WORDS", 5)
    word_encoder, text_encoder = (
        Encoder(spark, tokenizer_file(WORDS), 2, by_word) for by_word in (True, False)
    )
    for seed in range(3):
        texts = pa.array(
            [random_text(random.Random(seed), 50, 30), *EDGE_CASE_TEXTS[1:]]
        )
        assert word_encoder.encode(texts) == text_encoder.encode(texts)


def test_by_word_requires_tokenizer_that_drops_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        Encoder(spark, tokenizer_file(BYTES), 2, by_word=True)
