"""Tests that token IDs round-trip losslessly through encoded blocks and shards."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import tokenizing
from footfall.llm.batches import sizes_to_offsets
from footfall.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from footfall.llm.token_files import ShardReader, read_token_files, write_token_files
from footfall.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenizer_file,
)
from tests.support import collect_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    " ",
    "\x1c",
    "́",
    "e",
    "'s",
    "'",
    "ΑΣ",
    "İ",
    "12",
    "<|endoftext|>",
    "한",
]


@pytest.fixture(scope="module")
def encoders():
    paths = map(tokenizer_file, (WORD_BPE, BYTE_BPE))
    return [(TextEncoder(path, 1), Tokenizer.from_file(path)) for path in paths]


def _encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None)
@given(
    runs=st.lists(st.tuples(st.integers(0, 32), st.integers(0, 400)), max_size=6),
    percentile=st.sampled_from([0, 50, 95, 100]),
)
def test_blocks_round_trip(runs, percentile):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [[], *(rng.integers(0, 2**bits, size) for bits, size in runs)]
    )
    encoded, sizes = encode_blocks(values.astype(np.uint32), percentile)
    decoded = decode_blocks(encoded, sizes_to_offsets(sizes)[:-1])
    assert decoded[: len(values)].tolist() == values.tolist()


def test_outlier_does_not_increase_block_bit_width():
    values = np.arange(BLOCK_SIZE, dtype=np.uint32) % 8 + 40_000
    values[77] = 2**32 - 1
    header_bytes = 7
    bit_plane_bytes = 3 * 32
    exception_bytes = 1 + 4
    assert encode_blocks(values, 95)[1].tolist() == [
        header_bytes + bit_plane_bytes + exception_bytes
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    for encoder, tokenizer in encoders:
        token_ids, counts = encoder.encode([text.encode() for text in texts])
        ids_per_text = [
            chunk.tolist()
            for chunk in np.split(token_ids, sizes_to_offsets(counts)[1:-1])
        ]
        assert ids_per_text == [_encode_with_eos(tokenizer, text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    encoder, tokenizer = encoders[0]
    for text in (generate_text(seed, 200, 300) for seed in range(4)):
        assert encoder.encode([text.encode()])[0].tolist() == _encode_with_eos(
            tokenizer, text
        )


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, as_if_large, encoders, tmp_path
):
    encoder, tokenizer = encoders[0]
    rows = [
        (50 - 3 * i, generate_text(i, 5 * i)) for i in range(40)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "with space 100%")
    manifest_df = write_token_files(
        documents(spark, rows), output_dir, encoder, shard_tokens=1000
    )
    stored_rows = sorted(
        collect_rows(read_token_files(spark, output_dir)), key=lambda row: row[1]
    )
    assert manifest_df.count() > 6
    sorted_doc_ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row[0] for row in stored_rows] == sorted_doc_ids
    assert [row[1] for row in stored_rows] == sizes_to_offsets(
        [len(row[3]) for row in stored_rows]
    )[:-1].tolist()
    expected = [(row[0], _encode_with_eos(tokenizer, row[1])) for row in rows]
    assert sorted(((row[0], row[3]) for row in stored_rows), key=repr) == sorted(
        expected, key=repr
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, encoder)


def test_shard_supports_random_access_reads(spark, encoders, tmp_path):
    encoder, tokenizer = encoders[1]
    write_token_files(
        documents(spark, [(1, generate_text(1, 400))]), str(tmp_path / "out"), encoder
    )
    (shard_path,), token_ids = (tmp_path / "out").glob("*.tokens"), _encode_with_eos(
        tokenizer, generate_text(1, 400)
    )
    reader = ShardReader(pa.BufferReader(shard_path.read_bytes()))
    for start, stop in [(0, 0), (0, 1), (255, 257), (256, 512), (300, len(token_ids))]:
        assert reader.tokens(start, stop).tolist() == token_ids[start:stop]
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(shard_path.read_bytes()[:-1]))


def test_handles_empty_input(spark, encoders, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "out"), encoders[0][0])
    assert collect_rows(read_token_files(spark, str(tmp_path / "out"))) == []


def test_plain_words_are_cached_case_insensitively_without_resplitting(monkeypatch):
    path = tokenizer_file(WORD_BPE)
    text = "Footfall footfall FOOTFALL Größe"
    monkeypatch.setattr(
        TextEncoder, "_encode_together", lambda *_: pytest.fail("split again")
    )
    encoder = TextEncoder(path, 1)
    assert encoder.encode([text.encode()])[0].tolist() == _encode_with_eos(
        Tokenizer.from_file(path), text
    )
    assert list(encoder._memo) == [b"footfall ", "größe ".encode()]


@pytest.mark.parametrize(
    "text",
    [
        "A <|ENDOFTEXT|> B",
        "A<|endoftext|>B",
        "J\u030c W\u030a I\u0307",
        "IT'S \u212a \xc9A",
    ],
)
def test_uppercase_encoding_matches_full_text_tokenization(encoders, text):
    for encoder, tokenizer in encoders:
        assert encoder.encode([text.encode()])[0].tolist() == _encode_with_eos(
            tokenizer, text
        )
