"""Stages of the corpus pipeline on small made-up documents with repeated rows and null ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_one_row_of_each_class_survives_repeats_and_null_ids(spark, tmp_root):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(5)]
    ids = [[4, 4, 4], [None, None], [None, 9, 7, 7], [4], [None]]  # one id also belongs to two texts
    rows = [(i, text, "en", "web", len(text)) for own, text in zip(ids, texts) for i in own]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    expected = Counter(zip([4, None, 7, 4, None], texts))
    once = corpus_pipeline.near_duplicates(spark, docs, tmp_root)
    assert Counter((r.doc_id, r.text) for r in once.collect()) == expected
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.repeated_passages(spark, once, tmp_root).collect()) == expected
