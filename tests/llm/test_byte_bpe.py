import os
import random

import numpy as np
import pytest
import tiktoken

from basketflow.llm import byte_bpe
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_strings_match_the_library(ranks, library):
    rng, encoder = random.Random(5), byte_bpe.Encoder(ranks)
    parts = ["a", "aa", "ing", " ", "  ", "\n", "\r\n", "\t", "é", "ß", "　", "\xa0", "日本", "\U0001f600", "07", "'s", "'", "!!", "The"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(40)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode_ordinary(text)


def test_whole_documents_and_round_trip(spark, ranks, library):
    texts = ODD_TEXTS + [prose(i, 200) for i in range(20)] + ["<|endoftext|>", "ab" * 3000]
    encoded = byte_bpe.encode_documents(documents(spark, texts), ranks)
    assert "text" not in encoded.columns and "token_ids" in encoded.columns
    got = {r.doc_id: list(r.token_ids) for r in encoded.collect()}
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts, 1)}
    decoded = {r.doc_id: bytes(r.bytes) for r in byte_bpe.decode_documents(encoded, ranks).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(texts, 1)}
    assert byte_bpe.encode_documents(spark.createDataFrame([], SCHEMA), ranks).count() == 0
