"""BPE ids equal those of the tokenizers library; decoding restores the text."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from labtally.llm import bpe
from tokenizers import Tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TABLE = bpe.vocabulary(bpe.read_vocabulary(PATH))
LIBRARY = Tokenizer.from_file(PATH)


def ids(text):
    return np.frombuffer(TABLE.encode(text), np.int32).tolist()


# Texts made up for the test: contractions at slice ends, runs of white space, long runs.
ODD = [
    "",
    "a",
    "I'll we've  they're 'tis   \n\n x",
    "<|endoftext|>a<|endoftext|>",
    "naïve ßtraße 東京 🙂🙂 ́",
    "a" * 9000 + " " + "ab" * 7000,
    ("the cat's 12345 !!! " * 9000)[:140_001],
    " " * 70_000 + "x",
    "thndere" * 3000,
]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_ids_equal_library(text):
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert ids(text) == expected
    assert TABLE.decode(np.array(expected, np.int32)) == LIBRARY.decode(expected, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab th'sl\n\t 1é🙂.<|"), max_size=200))
def test_any_text(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet=st.sampled_from("a 'lrest\n\t1."), max_size=300), st.integers(1, 40))
def test_slices_do_not_change_pre_tokens(text, size):
    assert [p for batch in bpe.pre_tokens(text, size) for p in batch] == bpe.PRE_TOKEN.findall(text)


@pytest.mark.parametrize("seed", range(20))
def test_window_does_not_change_merges(seed):
    text = "".join(random.Random(seed).choices("ainrestohdlg"[: 2 + seed % 11], k=9000))
    assert TABLE.merge(text.encode()) == TABLE._merge_window(text.encode())


def test_bulk_merging():
    texts = ["", *ODD, "aaaa aaaaa aaaaaa", "éé  ñ\x85\xa0x", "x", "\x1c\x1c a"]
    assert TABLE.encode_many(texts) == [np.array(LIBRARY.encode(t, add_special_tokens=False).ids, np.int32).tobytes() for t in texts]
    words = ["".join(random.Random(k).choices("ab therinos", k=1 + k % 40)) for k in range(3000)]
    assert TABLE.merge_many(words) == [np.array(TABLE.merge(w.encode()), np.int32).tobytes() for w in words]


def test_columns(spark):
    rows = [(1, "hello world", "x"), (1, "hello world", "x"), (None, None, None), (2, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    out = bpe.decode(bpe.encode(docs, PATH), PATH).orderBy("doc_id").collect()
    assert [(r.doc_id, len(r.token_ids), r.decoded) for r in out] == [(None, 0, ""), (1, 2, "hello world"), (1, 2, "hello world"), (2, 0, "")]
    assert bpe.encode(docs.limit(0), PATH).count() == 0
