"""Token ids against tiktoken and the tokenizers library, and exact round trips."""

import base64
import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm import bpe
from tests.llm.samples import ODD_TEXTS, by_id, odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def definition():
    return bpe.tokenizer_from_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


def test_ids_and_round_trip(spark, reference, definition):
    got = by_id(bpe.token_digests(odd_documents(spark), definition))
    for doc_id, text in ODD_TEXTS:
        ids = reference.encode_ordinary(text or "")
        row = got[doc_id]
        assert row.n_tokens == len(ids), doc_id
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


spaced = st.text(st.sampled_from(list("aZé'st1!. \n\t\r  　\x1c\x85日👩")), max_size=40)


@settings(max_examples=1500, deadline=None)
@given(spaced | st.text(max_size=30))
def test_any_text(reference, definition, text):
    own = bpe.codec(definition)
    ids = own.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
    assert own.decode(ids).decode() == text


def test_offsets_cover_split_characters(definition):
    text = "ab 👩 é"
    own = bpe.codec(definition)
    ids = own.encode(text)
    offsets = own.offsets(text, ids)
    assert offsets[0, 0] == 0 and offsets[-1, 1] == len(text)
    for number, (first, end) in zip(np.frombuffer(ids, "<u4"), offsets.tolist()):
        assert own.bytes_by_id[number] in text[first:end].encode()


def test_no_documents(spark, definition):
    assert bpe.token_digests(odd_documents(spark, []), definition).count() == 0
