import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.llm.tokens import Codec, traits
from tests.llm.corpora import (
    token_ids_to_bytes,
    reference_token_ids,
    library_tokenizer,
    tokenizer_path,
)

# Fragments that the split regex treats specially, and characters easily mistaken for whitespace.
TEXT_FRAGMENTS = [
    *" \n\t\r'sa1.é中😀\x00\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)


@cache
def codec_of(name: str = "byte_bpe_50k.json") -> Codec:
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    return Codec(tokenizer_json, *traits(tokenizer_json))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.none() | EDGE_CASE_TEXT | st.text(max_size=20), max_size=8))
def test_encoding_matches_reference_tokenizer_and_round_trips(texts):
    token_ids = codec_of().encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        token_ids_to_bytes(reference_token_ids(text)) for text in texts
    ]
    assert codec_of().decode(token_ids).to_pylist() == [text or "" for text in texts]


def test_bpe_backends_agree_on_character_classes():
    texts = [
        f"so a{chr(c)}'s 1{chr(c)}1 .{chr(c)}.  {chr(c)}{chr(c)}x on"
        for c in range(0x600)
    ]
    expected = [token_ids_to_bytes([*reference_token_ids(text), 2]) for text in texts]
    assert codec_of().encode(pa.array(texts), end_id=2).to_pylist() == expected


def test_decoding_unknown_ids_and_partial_utf8_matches_reference_tokenizer():
    token_ids = [*reference_token_ids("a😀")[:-1], 60_000, 50_256]
    expected = library_tokenizer().decode(token_ids, skip_special_tokens=False)
    assert codec_of().decode(
        pa.array([token_ids_to_bytes(token_ids), None])
    ).to_pylist() == [expected, ""]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (lambda config: None, (True, True)),
        (lambda config: config["model"]["merges"].reverse(), (True, False)),
        (lambda config: config["added_tokens"][0].update(rstrip=True), (False, False)),
        (
            lambda config: config.update(normalizer={"type": "Lowercase"}),
            (False, False),
        ),
    ],
)
def test_fast_paths_are_enabled_only_when_exact(change, expected):
    config = json.loads(Path(tokenizer_path()).read_text("utf-8"))
    change(config)
    assert traits(json.dumps(config)) == expected
