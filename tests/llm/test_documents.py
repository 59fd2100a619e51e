"""Document operators against brute force on small made-up texts with odd rows."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.llm.byte_bpe import SPLIT_PATTERN, decode_tokens, encode_texts
from cadence.llm.jaccard_join import jaccard_classes
from cadence.llm.mixing import mix_to_weights
from cadence.llm.quality_rules import apply_quality_rules
from cadence.llm.repeated_spans import remove_repeats
from cadence.llm.sharding import shuffle_into_shards

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Names that the operators also use for their own columns.
SCHEMA = ("doc_id long, text string, kept string, token_ids string, shard string, tokens long, n_bytes string, "
          "_source string, _text string, text_key string, _text_key string, _spans string")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 8))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (1, 3, 5, 6, 8, 30, 90, 90, 300, 2000)]
    near = []
    for text in base[4:]:
        for edits in (1, 1, 2, 4, 9):
            own = text.split()
            for _ in range(edits):
                own[rng.randrange(len(own))] = rng.choice(words)
            near.append(" ".join(own))
    passage = " ".join(rng.choices(words, k=60))
    shared = [f"{' '.join(rng.choices(words, k=40))} {passage} {' '.join(rng.choices(words, k=n))}" for n in range(20, 26)]
    return [None, "", " \n\t ", "a" * 900, "one  two\n\n three", *base, *near, *shared, *[base[6]] * 30, None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x", 1, *["x"] * 6) for i, t in enumerate(texts)], SCHEMA).repartition(5)


def test_encoding_equals_the_reference_encoder_and_decodes_exactly(docs):
    import tiktoken
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoder = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in decode_tokens(encode_texts(docs, RANKS), RANKS).collect():
        assert row.token_ids == encoder.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_similar_texts_share_a_class(docs, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    rows = {r.doc_id: r for r in jaccard_classes(docs).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == label
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_texts_are_compared_whatever_their_ids(spark):
    rng = random.Random(4)
    rows, pairs = [], range(1, 13)
    for i in pairs:  # a text with an id of its own, and a near copy whose id is null or that of others too
        text = [f"w{rng.randrange(10 ** 6)}" for _ in range(100 + i)]
        rows += [(i, " ".join(text)), (None if i % 2 else 99, " ".join([*text[:-1], "end"]))]
    found = jaccard_classes(spark.createDataFrame(rows * 2, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r.component_id, r.n_shingles) for r in found) == {(i, 96 + i): 4 for i in pairs}


def test_repeated_bytes_are_cut_wherever_they_occur(docs, texts):
    length = 60
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rows = {r.doc_id: r for r in remove_repeats(docs, length).collect()}
    for n, d in enumerate(data):
        gone = {j for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1 for j in range(i, i + length)}
        assert bytes(rows[n].kept_bytes) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert (rows[n].n_bytes, rows[n].n_removed) == (len(d), len(gone))
        assert rows[n].n_spans == sum(i - 1 not in gone for i in gone)


def test_quality_counts_and_verdicts(spark):
    good = " ".join(f"word{chr(97 + i)} and" for i in range(20))
    cases = {good: (40, True), "too short": (2, False), good.upper(): (40, False), good.replace(" ", "%% "): (40, False),
             "the same five words again " * 8: (40, False), good.replace(" ", "! "): (40, False), None: (0, False), "": (0, False)}
    df = spark.createDataFrame([(t, "x") for t in cases], "text string, kept string")
    rows = {r.text: r for r in apply_quality_rules(df, sample_fraction=1.0).collect()}
    assert {t: (rows[t].n_words, rows[t].kept) for t in cases} == cases
    lines = apply_quality_rules(spark.createDataFrame([("a b\n\na b\n \n\na $b\na b",)], "text string")).first()
    assert (lines.n_dup_lines, lines.n_symbols, lines.word_chars) == (2, 1, 9)


def test_shards_are_even_and_keep_every_row(docs, texts):
    rows = shuffle_into_shards(docs, 7, bucket_bytes=4000).collect()
    assert Counter(r.text for r in rows) == Counter(texts)
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(own == list(range(len(own))) for own in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))] != sorted(r.doc_id for r in rows)


def test_shortages_go_to_siblings_before_other_branches(spark):
    # Tokens held: a/x 1000, a/y 100, b/z 4000; half of all, 2550, is split evenly between a and b.
    rows = [("a", "x", 10)] * 100 + [("a", "y", 10)] * 10 + [("b", "z", 10)] * 400 + [(None, None, 0), ("b", "z", None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, top string, leaf string, tokens long")
    levels = {"top": F.col("top"), "leaf": F.col("leaf")}
    got = Counter()
    for r in mix_to_weights(df, levels, {}, F.col("tokens"), share=0.3).collect():
        got[r.leaf] += r.tokens
    assert abs(got["y"] - 100) <= 10 and abs(got["x"] - 665) <= 10 and abs(got["z"] - 765) <= 10
    twice = mix_to_weights(df, levels, {"top": {"a": 9.0}}, F.col("tokens"), share=0.4, epochs=2).collect()
    assert max(Counter(r.id for r in twice).values()) == 2


def test_empty_tables(docs):
    none = docs.where("false")
    assert jaccard_classes(none).count() == remove_repeats(none).count() == apply_quality_rules(none).count() == 0
    assert shuffle_into_shards(none, 3).count() == encode_texts(none, RANKS).count() == 0
    assert mix_to_weights(none, {"a": F.col("shard")}, {}, F.col("tokens")).count() == 0


def test_sets_that_fill_few_partitions_share_a_signature_too():
    import numpy as np

    from cadence.llm.jaccard_join import Signatures
    signatures = Signatures(80)
    drawn = np.random.default_rng(8).integers(0, 1 << 63, 5000, dtype=np.uint64)
    order, part, _ = signatures._parts(drawn, signatures.band(100))
    crowded = [drawn[order][part == p] for p in range(8)]
    a, b = (np.sort(np.concatenate([x[i:i + 12] for x in crowded])) for i in (0, 1))  # one of 12 differs in each partition
    assert 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    assert set(signatures.of(a).tolist()) & set(signatures.of(b).tolist())


def test_large_groups_near_the_threshold_are_compared_whole(spark, monkeypatch):
    from cadence.llm import jaccard_join
    monkeypatch.setattr(jaccard_join, "SLICE", 16)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(150):  # two such copies share from 0.7 to 0.9 of their word runs
        own = list(base)
        for at in rng.sample(range(0, 150, 8), rng.randint(1, 4)):
            own[at] = f"x{rng.randrange(10 ** 6)}"
        texts.append(own)
    sets = [{tuple(t[i:i + 5]) for i in range(146)} for t in texts]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    assert len(set(label)) > 1
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r.component_id for r in jaccard_classes(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == label
