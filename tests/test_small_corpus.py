"""Jobs over a corpus too small for any term to qualify."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfwise.plans import stumps, text, training


@pytest.fixture(scope="module")
def small(spark, sf001):
    """The first 60 ratings, and the other tables as they are."""
    folder = tempfile.mkdtemp(prefix="small-")
    for name in os.listdir(sf001):
        if name != "book_ratings.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(folder, name))
    ratings = spark.read.parquet(f"{sf001}/book_ratings.parquet").orderBy("row_index").limit(60)
    ratings.coalesce(1).write.parquet(f"{folder}/book_ratings.parquet")
    return folder


def test_no_term_qualifies(spark, small):
    for job in (text.prepare_corpus, text.fit_vocabulary, text.count_vectorize):
        assert job(spark, small).count() == 0
    exported = text.feature_table_export(spark, small).collect()
    assert exported and not any(part for row in exported for part in row if isinstance(part, list))
    assert text.request_unknown_tokens(spark, small).count() > 0
    assert text.feature_model_roundtrip(spark, small) is not None
    assert stumps.rf_stump_split(spark, small).count() == 1
    with pytest.raises(ValueError, match="vocabulary is empty"):
        training.rf_train(spark, small)
