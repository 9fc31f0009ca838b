"""Token ids against the tokenizers library, and decoding."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoppulse.llm.tokens import WordBpe, decoded_text, encode_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def own(path):
    return WordBpe(path)


odd = st.sampled_from(["<|endoftext|>", "<|startoftext|>", "aaaaa", "haha", "'s", "'LL", "Σ", "ΑΣ", "İ", "é", "\x1c", "\x85", "　", "​", "🙂", "ﬁ", "Å", "  "])


@settings(max_examples=400, deadline=None)
@given(st.lists(odd | st.text(max_size=6), max_size=12).map("".join))
def test_ids_and_decoded_text_equal_the_library(own, library, text):
    expected = library.encode(text, add_special_tokens=False)
    (ids,) = own.encode_batch([text])
    assert np.frombuffer(ids, "<u4").tolist() == expected.ids
    assert own.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_whole_table(docs, no_docs, by_id, path, library):
    encoded = encode_documents(docs.withColumn("token_ids", F.lit("old")), path)
    assert encoded.columns == [*docs.columns, "token_ids"]
    rows = encoded.select("doc_id", "token_ids", decoded_text(F.col("token_ids"), path).alias("back")).collect()
    assert len(rows) == len(by_id)
    for r in rows:
        expected = library.encode(by_id[r["doc_id"]], add_special_tokens=False)
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == expected.ids
        assert r["back"] == library.decode(expected.ids, skip_special_tokens=False)
    assert encode_documents(no_docs, path).count() == 0
