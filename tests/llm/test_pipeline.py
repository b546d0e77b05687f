"""The pipeline over small folders: each stage keeps the columns and does its work."""

from __future__ import annotations

import pytest

import corpus_pipeline
from nimbus.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages_in_turn(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = read_table(spark, folder, "documents")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
        assert 0.3 * n < docs.count() <= n
        n = docs.count()
    assert docs.where("n_chars <> length(text)").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0
