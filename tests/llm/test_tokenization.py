import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from loadbay.llm import piece_model as kinds
from loadbay.llm.piece_model import PieceModel
from loadbay.llm.tokenization import PieceCodec
from tests.llm.corpus import create_df, collect_sorted_by_id, generate_text, texts

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a ",
    " a",
    "a  b   c" + " " * 40,
    "\n\t\r\0",
    "<s></s><unk><0x41>",
    "🪁 日本語 é",
    "1234 ↁ x",
]


@pytest.fixture(scope="module")
def bpe_model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def codec(spark, bpe_model):
    return PieceCodec(spark, bpe_model)


def encode_protobuf_field(field_number, value):
    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def make_unigram_model(
    byte_fallback=True, normaliser=b"", algorithm=kinds.UNIGRAM, symbols=()
):
    """Build a serialized SentencePiece model with a hand-written vocabulary and synthetic scores."""
    rng = random.Random(1)
    pieces = [
        ("<unk>", 0.0, kinds.UNKNOWN),
        ("<s>", 0.0, kinds.CONTROL),
        ("</s>", 0.0, kinds.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, kinds.BYTE) for byte in range(256 * byte_fallback)
    ]
    subwords = "▁ a b c s < > 0 x 4 1 ▁a ▁b ab bc ca abc ▁ab bca cab ▁cab é".split()
    pieces += [(text, -rng.uniform(1, 9), kinds.NORMAL) for text in subwords]
    pieces += [(text, 0.0, kinds.USER_DEFINED) for text in symbols]
    entries = b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        entries
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, algorithm)
            + encode_protobuf_field(35, int(byte_fallback)),
        )
        + normaliser
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, codec, bpe_model):
    rng = random.Random(2)
    values = EDGE_CASE_TEXTS * 2 + [
        generate_text(0, 200_000),
        "x" * 50_000,
        *(generate_text(seed, 30, "cc") for seed in range(20)),
    ]
    values += [
        "".join(rng.choices("ab  \né", k=rng.randint(1, 12))) for _ in range(2000)
    ]
    encoded_df = codec.encode(texts(spark, values))
    rows = collect_sorted_by_id(codec.decode(encoded_df, output="again"))
    assert [row.token_ids for row in rows] == SentencePieceProcessor(
        model_proto=bpe_model
    ).encode(values)
    assert [row.again for row in rows] == values
    assert all(
        row.parity and row.round_trip and row.n_tokens == len(row.token_ids)
        for row in rows
    )


def test_literal_metaspace_fails_round_trip_check(spark, codec, bpe_model):
    values = ["a▁ b", "▁ ▁", "a ▁b▁"]
    rows = collect_sorted_by_id(codec.encode(texts(spark, values)))
    assert [row.token_ids for row in rows] == SentencePieceProcessor(
        model_proto=bpe_model
    ).encode(values)
    assert {(row.parity, row.round_trip) for row in rows} == {(True, False)}


def test_incorrectly_rebuilt_model_fails_parity_check(spark, monkeypatch):
    monkeypatch.setattr(
        PieceModel, "_normaliser", lambda _: kinds.normalizers.Replace("a", "▁a")
    )
    rows = collect_sorted_by_id(
        PieceCodec(spark, make_unigram_model()).encode(texts(spark, ["a", "b"]))
    )
    assert [row.parity for row in rows] == [True, False]


def test_incorrect_pretokenization_fails_parity_check(spark, monkeypatch):
    # This model adds no leading space, so splitting into words drops the spaces even though each word encodes correctly.
    monkeypatch.setattr(PieceModel, "encodes_words_alone", True)
    codec = PieceCodec(
        spark,
        make_unigram_model(
            normaliser=encode_protobuf_field(
                3, encode_protobuf_field(3, 0) + encode_protobuf_field(4, 0)
            )
        ),
    )
    assert [
        row.parity
        for row in collect_sorted_by_id(codec.encode(texts(spark, ["ab", "a b"])))
    ] == [True, False]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"byte_fallback": False},
        {"symbols": ["[x]"]},
        {"symbols": ["[x]"], "algorithm": kinds.BPE, "byte_fallback": False},
        {"normaliser": encode_protobuf_field(3, encode_protobuf_field(4, 0))},
        {
            "normaliser": encode_protobuf_field(
                3, encode_protobuf_field(3, 0) + encode_protobuf_field(4, 0)
            )
        },
        {
            "normaliser": SentencePieceNormalizer(
                rule_name="nmt_nfkc"
            ).serialized_model_proto()
        },
    ],
)
def test_rebuilt_tokenizer_respects_model_options(spark, options):
    serialized = make_unigram_model(**options)
    reference = SentencePieceProcessor(model_proto=serialized)
    rebuilt = PieceModel.parse(serialized).tokenizer()

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.sampled_from([*"aabbc  é\tａ🪁", "<s>", "<0x41>", "<unk>", "[x]"])
        ).map("".join)
    )
    def assert_matches_reference(text):
        assert rebuilt.encode(text).ids == reference.encode(text)

    assert_matches_reference()
    model_codec = PieceCodec(spark, serialized)
    values = [" abc  cab ", "ａb🪁c"]
    rows = collect_sorted_by_id(
        model_codec.decode(model_codec.encode(texts(spark, values, 1)))
    )
    expected = [(ids, reference.decode(ids)) for ids in reference.encode(values)]
    assert [(row.token_ids, row.text) for row in rows] == expected


def test_decodes_arbitrary_token_ids(spark, codec, bpe_model):
    rng = random.Random(3)
    reference = SentencePieceProcessor(model_proto=bpe_model)
    sequences = [
        [500, *(rng.randrange(rng.choice([300, 32_000])) for _ in range(8))]
        for _ in range(500)
    ]
    edge_cases = {
        None: None,
        (): "",
        (1, 2): "",
        (500, None, -1, 10**10): reference.decode([500, 0, 0, 0]),
    }
    tokens_df = create_df(
        spark, enumerate([*sequences, *edge_cases]), "id int, token_ids array<bigint>"
    )
    assert [row.text for row in collect_sorted_by_id(codec.decode(tokens_df))] == [
        *reference.decode(sequences),
        *edge_cases.values(),
    ]


def test_handles_nulls_conflicting_columns_and_empty_tables(spark, codec):
    docs_df = create_df(
        spark, [(None, None)] * 2, "doc_id bigint, text string"
    ).withColumn("n_tokens", F.lit("stale"))
    assert [row.asDict() for row in codec.encode(docs_df).collect()] == 2 * [
        {
            "doc_id": None,
            "text": None,
            "n_tokens": 0,
            "token_ids": None,
            "parity": True,
            "round_trip": True,
        }
    ]
    assert codec.decode(codec.encode(docs_df.limit(0))).collect() == []


@pytest.mark.parametrize(
    "serialized",
    [b"", b"\xff\xff", make_unigram_model()[:-9], make_unigram_model(algorithm=3)],
)
def test_rejects_malformed_or_unsupported_models(serialized):
    with pytest.raises(ValueError):
        PieceModel.parse(serialized)
