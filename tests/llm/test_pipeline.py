"""The stage that drops near-copies, on rows that share ids or have none."""

from __future__ import annotations

import corpus_pipeline

LONG = "the quick brown fox jumps over the lazy dog while seven grey geese watch from the old stone bridge near town"


def test_one_row_of_each_group_stays(spark):
    rows = [(1, LONG, "a"), (1, "an entirely different text about the price of tea in winter", "b"), (2, LONG, "c"),
            (None, LONG, "d"), (None, "a third text that nobody else has ever written down", "e"), (None, "a third text that nobody else has ever written down", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_first_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted({text for _, text, _ in rows})
