import struct
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokehouse.llm import bpe, texts
from spokehouse.llm.arrays import RaggedArray
from spokehouse.llm.byte_pairs import Vocabulary
from spokehouse.llm.queries import resolve_tokenizer_path
from spokehouse.llm.transducer import Transducer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"' 's t re ve ll m d A 1 ½ ! é 漢 😀 <|endoftext|> <| |>".split(),
    *"  \n\t\xa0\x1c\0",
]
EDGE_CASE_TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text()
)
WORDS = st.lists(st.sampled_from([0, 97, 255]), max_size=5).map(bytes)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path()))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(resolve_tokenizer_path())


def make_ragged_array(strings: list) -> RaggedArray:
    return RaggedArray.from_binary(pa.array(strings, pa.binary()))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_encoding_matches_reference_tokenizer(library, vocabulary, strings):
    transducer = bpe._compile_transducer(vocabulary, pa.array([b"'s", b" re", b"red"]))
    ids = bpe._encode_block(vocabulary, transducer, make_ragged_array(strings))
    assert [row.tolist() for row in ids] == [
        encode_with_reference(library, text) for text in strings
    ]


def test_pre_tokenization_matches_reference_for_all_characters(library, vocabulary):
    text = "".join(texts.all_characters().to_pylist())
    words, _ = vocabulary.split(make_ragged_array([text]))
    expected = [len(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)]
    assert RaggedArray.from_binary(words).lengths.tolist() == expected


@settings(deadline=None, database=None)
@given(st.text("aeht", min_size=40, max_size=120))
def test_merge_matches_reference_for_long_words(library, vocabulary, word):
    assert vocabulary.merge(make_ragged_array([word]))[
        0
    ].tolist() == encode_with_reference(library, word)


@settings(deadline=None, database=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_accepts_and_translates_only_compiled_words(entries, extra_words):
    words = [*extra_words, *entries]
    accepted, ids = Transducer.compile(entries).translate(make_ragged_array(words))
    assert accepted.tolist() == [word in entries for word in words]
    assert [row.tolist() for row in ids] == [
        entries[word] for word in words if word in entries
    ]


def test_transducer_shares_common_suffixes():
    prefixes = {b"w": 1, b"t": 2, b"st": 3}
    suffixes = {b"alk": [4], b"alked": [4, 5], b"alks": [4, 6]}
    entries = {p + s: [prefixes[p], *suffixes[s]] for p in prefixes for s in suffixes}
    # Four arcs for the prefixes, three for "alk", three for "ed" and "s", and two accepting arcs.
    assert len(Transducer.compile(entries).keys) == 12


@pytest.mark.parametrize(
    "max_words, packed", [(1 << 17, False), (30, True), (0, False)]
)
def test_edge_case_rows_round_trip_for_any_lexicon_size(
    spark, library, max_words, packed
):
    docs = add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    lexicon = bpe.compile_lexicon(docs, resolve_tokenizer_path(), max_words)
    encoded = bpe.encode(docs, lexicon, packed=packed)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = encode_with_reference(library, text)
        stored_ids = struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        expected.append((doc_id, len(ids), stored_ids, text or ""))
    decoded = bpe.decode(encoded, lexicon, keep=encoded.columns)
    assert to_sorted_tuples(decoded.collect()) == to_sorted_tuples(expected)


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    lexicon = bpe.compile_lexicon(
        make_documents_df(spark, [(1, generate_text(1))]), resolve_tokenizer_path()
    )
    rng = np.random.default_rng(0)
    rows = [
        *enumerate(rng.integers(90, 260, (40, 6)).tolist()),
        (40, [50256, 99999, 64]),
    ]
    expected = [(n, library.decode(ids, skip_special_tokens=False)) for n, ids in rows]
    rows, expected = [*rows, (41, None), (42, [None, 64])], [
        *expected,
        (41, ""),
        (42, "a"),
    ]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert to_sorted_tuples(bpe.decode(encoded, lexicon).collect()) == to_sorted_tuples(
        expected
    )


def test_passthrough_token_ids_are_sent_to_decoder_once(spark, library):
    lexicon = bpe.compile_lexicon(
        make_documents_df(spark, [(1, generate_text(1))]), resolve_tokenizer_path()
    )
    doc_ids = range(3 * texts.BLOCK_ROWS)
    rows = [
        (n, encode_with_reference(library, f"no. {n}") if n % 7 else None)
        for n in doc_ids
    ]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(
        1
    )
    with patch.object(texts, "map_batches", wraps=texts.map_batches) as map_batches:
        decoded = bpe.decode(encoded, lexicon, keep=encoded.columns)
    expected = [(n, ids, f"no. {n}" if ids else "") for n, ids in rows]
    assert to_sorted_tuples(decoded.collect()) == to_sorted_tuples(expected)
    assert map_batches.call_args.args[0].schema.simpleString().count("array<int>") == 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(resolve_tokenizer_path().with_name("word_bpe_49k.json"))
