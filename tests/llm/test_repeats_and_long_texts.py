"""Batches that are entered twice, and texts whose telling passage comes late.  All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import quality
from shelfwise.llm.digest_index import DigestIndex

DOCS = "doc_id bigint, text string"


def test_a_repeated_batch_keeps_the_same_documents(spark):
    index = DigestIndex(spark, "repeated_batches", 4)
    first = spark.createDataFrame([(1, "one"), (2, "two"), (3, "o ne")], DOCS)
    second = spark.createDataFrame([(4, "one"), (5, "five"), (6, None)], DOCS)
    kept = lambda docs, batch: sorted(r.doc_id for r in index.new_documents(docs, batch=batch).collect())
    assert kept(first, "monday") == [2, 3]
    assert kept(second, "tuesday") == kept(second, "tuesday") == [5, 6]
    assert kept(first, "monday") == [2, 3]
    assert spark.table("repeated_batches").count() == 4
    assert kept(second, None) == []


def test_quality_learns_from_passages_late_in_long_texts(spark):
    """Junk starts with 6,000 good characters and ends in symbols."""
    r = random.Random(1)
    good = lambda n: "".join(r.choices("abcdefgh ", k=n))
    rows = [(i, good(6000) + ("#$%&" * 400 if i % 2 else good(1600)), 1 - i % 2) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scored = quality.score_quality(table, quality.train(table, table)).select("quality", "score").collect()
    assert np.mean([(x.score >= 0.5) == x.quality for x in scored]) > 0.95


def test_a_score_does_not_depend_on_the_text_behind():
    model = quality.fit(*quality.cut_chunks([b"good words", b"#$%&" * 90, b""]), np.array([1, 0, 0], np.float32))
    for text in (b"", b"a", b"x" * 127, b"x" * 128, b"y" * 256, b"z" * 700):
        alone, beside = model.probabilities([text])[0], model.probabilities([text, b"#$%&" * 9])[0]
        assert abs(alone - beside) < 1e-6
