"""Tokenising and packing against the plain encoder and the limits, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from cadence.llm.packing import pack_examples
from cadence.llm.word_tokens import encode_words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n ", "don't STOP it's ' s '' 's. a'll 12,345 3.14", "x<|endoftext|>y <|ENDOFTEXT|> <| endoftext |>", "áb 1⃣ ΑΣ ΣΑΣ. İ ǅ",
       "\x01 a\x01b \x1c x\x85y z　", "a_b__c --- .'s ''ve x'.ve! 'S", "|'s '|s x|y||z", "ﬁ ½ ²3 ٣٤ 漢字かな", "\x00\x7f ok\x0bok\r\n", "word " * 3000]


def test_ids_equal_those_of_the_plain_encoder(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame(list(enumerate([*ODD, *ODD])), "doc_id long, text string").repartition(2)
    for row in encode_words(docs, TOKENIZER, end_id=1).collect():
        assert row.token_ids == [*plain.encode([*ODD, *ODD][row.doc_id] or "", add_special_tokens=False).ids, 1]


def packed(spark, examples, **limits):
    """Pack examples (tokens and loss marks), check that each token is in one piece, and return the sequences."""
    frame = spark.createDataFrame([(i, t, m, "x") for i, (t, m) in enumerate(examples)],
                                  "doc_id long, token_ids array<int>, marks array<boolean>, length string").repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_examples(frame, loss_col="marks", **limits).collect():
        tokens, marks = examples[row.doc_id]
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert len(ids) == row.length > 0 and row.example_tokens == len(tokens)
        pieces[row.doc_id].append((row.start, ids))
        sequences[row.sequence_id].append((row.offset, row.length, sum((marks or [True] * len(tokens))[row.start:row.start + row.length])))
    for i, (tokens, _) in enumerate(examples):
        assert [x for _, ids in sorted(pieces[i]) for x in ids] == (tokens or [])
    for sequence in sequences.values():
        sequence.sort()
        assert [at for at, _, _ in sequence] == np.cumsum([0, *(n for _, n, _ in sequence[:-1])]).tolist()
    return list(sequences.values())


@pytest.fixture(scope="module")
def examples():
    """Prompts without loss before answers with it, some examples empty, all answer or far too long."""
    rng = random.Random(6)
    made = [(None, None), ([], None), ([], []), ([7] * 3, None)]
    for _ in range(900):
        prompt, answer = rng.randrange(60), rng.choice([0, 3, 30, 90, 700])
        tokens = [rng.randrange(50_000) for _ in range(prompt + answer)]
        made.append((tokens, rng.choice([None, [False] * prompt + [True] * answer])))
    return made


def test_all_limits_hold_at_once(spark, examples):
    for cut in (True, False):
        sequences = packed(spark, examples, capacity=256, segments=4, loss_tokens=100, cut=cut)
        for sequence in sequences:
            assert sum(n for _, n, _ in sequence) <= 256 and len(sequence) <= 4 and sum(loss for _, _, loss in sequence) <= 100


def test_cutting_leaves_no_padding(spark, examples):
    sizes = [sum(n for _, n, _ in s) for s in packed(spark, examples, capacity=256, segments=200)]
    assert all(n & n - 1 == 0 for n in sizes)
    assert sum(n < 256 for n in sizes) <= 3 * 8


def test_examples_that_fit_stay_whole_without_cutting(spark):
    rng = random.Random(7)
    examples = [([1] * rng.randint(1, 256), None) for _ in range(600)]
    sequences = packed(spark, examples, capacity=256, cut=False)
    assert sum(map(len, sequences)) == 600
    total = sum(len(t) for t, _ in examples)
    assert len(sequences) <= 1.03 * total / 256 + 3


def test_an_empty_table_has_no_sequences(spark):
    assert pack_examples(spark.createDataFrame([], "doc_id long, token_ids array<int>")).collect() == []
