"""Counts after edits equal those of encoding the edited text.  All texts are made up for the test."""

import os
import random

from labtally.llm import bpe, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TABLE = bpe.vocabulary(bpe.read_vocabulary(PATH))
PARTS = ["the ", "cat", "'s", "'", "ll", "  ", "\n\n", " ", "12", "!?", "é", "🙂", "wandering ", "x" * 30, " " * 90, "a b c d e " * 30]


def n_tokens(text):
    return len(TABLE.encode(text)) // 4


def test_edits_equal_encoding_again():
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 120)))
        tree = token_counts.TokenTree(token_counts.leaves_of(TABLE, [bpe.split(text)])[0])
        for _ in range(4):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 3, 50, 900]))
            text, tree, encoded = token_counts.edited(TABLE, text, tree, start, end, "".join(rng.choices(PARTS, k=rng.choice([0, 1, 5]))))
            assert (tree.chars[1], tree.tokens[1]) == (len(text), n_tokens(text))
            stored = token_counts.TokenTree.stored(tree.chars, tree.tokens)
            assert stored.n_leaves == tree.n_leaves


def test_added_tokens_count_as_one():
    rng = random.Random(5)
    parts = [*PARTS, "<|endoftext|>", "<|endoftext|>", "<|endof", "text|>", "<", "|>"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 250)))
        tree = token_counts.TokenTree(token_counts.leaves_of(TABLE, [TABLE.split(text)])[0])
        assert tree.tokens[1] == n_tokens(text)
        for _ in range(4):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 3, 50, 900]))
            text, tree, _ = token_counts.edited(TABLE, text, tree, start, end, "".join(rng.choices(parts, k=rng.choice([0, 1, 5]))))
            assert (tree.chars[1], tree.tokens[1]) == (len(text), n_tokens(text))


def test_small_edits_encode_little():
    text = "one more plain sentence. " * 4000
    tree = token_counts.TokenTree(token_counts.leaves_of(TABLE, [bpe.split(text)])[0])
    _, _, encoded = token_counts.edited(TABLE, text, tree, 50_000, 50_004, "word")
    assert encoded < 2000


def test_columns(spark):
    rows = [
        (1, "hello wide world", [(6, 10, "small"), (0, 5, "bye")]),
        (1, "hello wide world", None),
        (2, None, [(0, 5, "new text")]),
        (3, "", []),
        (4, "one<|endoftext|>two <|endof", [(27, 27, "text|>")]),
        (None, "abc", [(1, 99, None), (None, 2, "x"), (2, 3, "y")]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    got = token_counts.after_edits(token_counts.with_trees(docs, PATH), PATH).collect()
    assert [r.text for r in got] == ["bye small world", "hello wide world", "new text", "", "one<|endoftext|>two <|endoftext|>", "ay"]
    assert [r.n_tokens for r in got] == [n_tokens(r.text) for r in got]
    assert token_counts.with_trees(docs.limit(0), PATH).count() == 0
