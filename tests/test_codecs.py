import gzip
import io
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.functions import decoders, payloads
from loadbay.functions.encoders import ENCODERS
from loadbay.functions.payloads import CODECS
from loadbay.jobs.payloads import compress_and_verify
from loadbay.operators.compression import compress
from loadbay.operators.messages import decode, measure, message_lines
from loadbay.reports.sketches import payload_size_quantiles
from loadbay.streaming.loaders import load_packed_messages
from loadbay.streaming.runner import DRAIN_TRIGGER
from tests import rules
from tests.awkward import NOON, message_line, packed
from tests.support import assert_rows, sha256

VECTORS = [
    ("five_bit", "hello", "84158C78"),
    ("five_bit", "HELLO", "94158C78"),
    ("five_bit", "Hi", "940120"),
    ("five_bit", "aBc", "80F42180"),
    ("five_bit", "a é", "80EFE1D480"),
    ("five_bit", "aaaa", "808421"),
    ("five_bit", "", "80"),
    ("huffman", "aaaa", "A2D87F"),
    ("huffman", "ab", "A2EEC362"),
    ("huffman", "aabbb", "A02986B167"),
    ("plain", "hi", "6869"),
]
TEXTS = st.text(st.characters(codec="utf-8") | st.sampled_from("aAbBzZ  ,"))
thorough_settings = settings(max_examples=500, deadline=None, database=None)


def outcome(reader):
    try:
        return True, b"".join(reader()).decode("utf-8", "replace")
    except decoders.CorruptPayloadError:
        return False, None


def unpack_as_batch(values):
    readers = payloads.make_readers(pa.array(values, pa.binary()))
    return [
        outcome(reader or (lambda: [value]))
        for value, reader in zip(values, readers, strict=True)
    ]


def unpacked(payload):
    """Decode a payload to (ok, text), asserting that single and batched decoding agree."""
    (single_result,) = unpack_as_batch([payload])
    assert unpack_as_batch([payload] * 32) == [single_result] * 32
    return single_result


@pytest.mark.parametrize(("codec", "text", "payload"), VECTORS)
def test_codecs_match_hand_computed_vectors(codec, text, payload):
    assert packed(text, codec) == bytes.fromhex(payload)
    assert unpacked(bytes.fromhex(payload)) == (True, text)


@thorough_settings
@given(st.lists(TEXTS, min_size=1, max_size=4), st.sampled_from(CODECS))
def test_batch_encoding_round_trips_and_reports_exact_sizes(texts, codec):
    encoder = ENCODERS[codec](pa.array(["left out", *texts])[1:])
    for text, size, payload in zip(
        texts, encoder.sizes, encoder.payloads().to_pylist(), strict=True
    ):
        assert (size, payload) == (len(payload), packed(text, codec))
        assert unpacked(payload) == rules.decode(payload) == (True, text)


@thorough_settings
@given(TEXTS)
def test_five_bit_matches_reference_encoder(text):
    assert packed(text, "five_bit") == rules.encode_five_bit(text)


@thorough_settings
@given(TEXTS.filter(bool))
def test_huffman_codes_are_optimal(text):
    assert rules.decode_huffman(packed(text, "huffman"))[
        1:
    ] == rules.compute_optimal_code_size(text)


@thorough_settings
@given(st.integers(0x80, 0xBF), st.binary(max_size=12))
def test_decoder_matches_reference_on_arbitrary_bytes(tag, body):
    assert unpacked(bytes([tag]) + body) == rules.decode(bytes([tag]) + body)


@thorough_settings
@given(TEXTS.filter(bool), st.sampled_from(CODECS), st.data())
def test_decoder_matches_reference_on_corrupted_payloads(text, codec, data):
    payload = bytearray(packed(text, codec))
    payload[data.draw(st.integers(0, len(payload) - 1))] ^= data.draw(
        st.sampled_from([0, 1, 4, 32])
    )
    corrupted = bytes(payload[: len(payload) - data.draw(st.integers(0, 3))])
    assert unpacked(corrupted) == rules.decode(corrupted)


@pytest.mark.parametrize("codec", ["five_bit", "huffman"])
def test_payloads_in_a_batch_decode_independently(codec):
    rng = random.Random(12)
    values = [packed("one long Text, é" * 30_000, codec)]
    lengths = (
        rng.choice([1, 2, 5, 30, 30, 30 * rng.randint(1, 9)]) for _ in range(6000)
    )
    texts = pa.array(
        ["".join(rng.choices("aaabZZ ,é🪁", k=length)) for length in lengths]
    )
    for payload in ENCODERS[codec](texts).payloads().to_pylist():
        truncated = payload[: rng.randint(1, len(payload))]
        values.append(
            rng.choice(
                [payload, truncated, truncated + rng.randbytes(rng.randint(1, 4))]
            )
        )
    assert unpack_as_batch(values) == list(map(rules.decode, values))


def test_decodes_long_huffman_codes():
    text = "".join(chr(65 + i) * round(2 * 1.7**i) for i in range(22))
    encoder = ENCODERS["huffman"](pa.array([text]))
    assert (encoder.lengths.max(), unpack_as_batch(encoder.payloads().to_pylist())) == (
        21,
        [(True, text)],
    )
    payload_with_49_bit_code = "A04000000000001FFFFFFFFFFFFB0FFFFFFFFFFFFF"
    assert unpacked(bytes.fromhex(payload_with_49_bit_code)) == (True, "a")


@pytest.mark.parametrize("codec", CODECS[1:])
def test_reader_peak_memory_stays_below_decoded_size(codec):
    (reader,) = payloads.make_readers(pa.array([packed("a" * 1_000_000, codec)]))
    tracemalloc.start()
    decoded_size, (_, peak_memory) = (
        sum(map(len, reader())),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert peak_memory < decoded_size == 1_000_000


def test_gzip_members_are_concatenated():
    assert (
        b"".join(decoders.inflate_blocks(io.BytesIO(gzip.compress(b"ab") * 20_000)))
        == b"ab" * 20_000
    )


def test_compress_picks_smallest_payload_unless_codec_is_specified(spark):
    texts_df = spark.createDataFrame(
        [("a",), ("aaaa",), ("a" * 12,), ("",)], "text string"
    )
    assert [row.payload.hex() for row in compress(texts_df, "text").collect()] == [
        "61",
        "808421",
        "a2d87fff",
        "",
    ]
    gzip_rows = compress(texts_df, "text", "gzip").collect()
    assert all(
        (rules.codec(row.payload), *rules.decode(row.payload))
        == ("gzip", True, row.text)
        for row in gzip_rows
    )
    with pytest.raises(ValueError, match="unknown codec"):
        compress(texts_df, "text", "zip")


def test_highly_compressed_payload_is_processed_in_full(spark, site):
    body = "\n".join([message_line(extra=f',"note":"{"x" * 300}"')] * 100_000)
    site.deliver(site.packed, [(1, NOON, None, None, None, packed(body, "gzip"))])
    load_packed_messages(
        spark, site.packed, site.table, audit=False, trigger=DRAIN_TRIGGER
    ).awaitTermination()
    assert (len(site.loaded()), site.rejected()) == (100_000, [])

    messages_df = spark.read.parquet(site.packed)
    assert payload_size_quantiles(messages_df).where(
        "pct = 100"
    ).first().text_bytes == len(body)
    verification_table = compress_and_verify(
        decode(messages_df).select("message_id", "body"), f"{site.table}_again"
    )
    assert verification_table.read().select("decoded_sha256", "ok").collect() == [
        (sha256(body), True)
    ]


def test_large_payload_lines_and_digests_match_reference(spark):
    repeats, rng = 300_000, random.Random(13)
    mixed = b"".join(
        rng.choices(
            [b"x" * 200, b"\r", b"\n", b"\r\n", b"\xc3", "🪁".encode() * 50], k=20_000
        )
    )
    bodies = [
        mixed,
        b"\r\n" * repeats,
        b"x" * repeats + b"\r",
        b"a\r" + b"\r\n" * repeats,
        b"\n" * 2 * repeats + b"z\n",
    ]
    values = [b"\xbf" + gzip.compress(body) for body in bodies] + [
        b"\xbf" + gzip.compress(mixed)[:-1]
    ]
    messages_df = spark.createDataFrame(
        enumerate(values), "message_id int, payload binary"
    )
    texts = dict(enumerate(body.decode("utf-8", "replace") for body in bodies))
    lines = [
        (i, *line)
        for i, text in texts.items()
        for line in enumerate(rules.split_message_lines(text), 1)
    ]
    assert_rows(
        message_lines(messages_df).select("message_id", "line_no", "line_text"),
        [*lines, (5, None, None)],
    )
    expected_metrics = [(len(text.encode()), sha256(text)) for text in texts.values()]
    assert_rows(
        measure(messages_df).select("text_bytes", "text_sha256"),
        [*expected_metrics, (0, None)],
    )


def test_rejects_only_values_exceeding_row_size_limit(monkeypatch):
    monkeypatch.setattr(payloads, "MAX_VALUE_BYTES", 20_000_000)
    one_line, multiline = payloads.make_readers(
        pa.array([packed(text * 11_000_000, "gzip") for text in ("ab", "a\n")])
    )
    assert "too large for one row" in payloads._read_full_payload(multiline)[1]
    assert [
        error for _, _, error in payloads.iter_line_blocks(multiline) if error
    ] == []
    assert "a line is too large" in next(payloads.iter_line_blocks(one_line))[2]


def test_rows_stay_aligned_when_decompression_splits_a_batch(spark):
    rows = [(i, b"\xbf" + gzip.compress(b"a" * (9_000_000 + i))) for i in range(6)] + [
        (6, None)
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "place int, payload binary").coalesce(1)
    )
    base_sizes = decoded_df.select(F.octet_length("body") - F.col("place")).collect()
    assert [row[0] for row in base_sizes] == [9_000_000] * 6 + [None]
