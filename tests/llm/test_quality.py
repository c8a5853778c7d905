"""Features of the quality network."""

import numpy as np
import pyarrow as pa

from demandseries.llm.quality import DIMENSIONS, ROWS, PooledTexts, fit_quality, score_quality


def test_variety_covers_the_whole_text():
    varied = [f"word{i}" for i in range(2000)]
    texts = [" ".join(varied), " ".join(varied * 3), " ".join(varied + ["again"] * 4000), "again again", ""]
    variety = PooledTexts(np.zeros((ROWS, DIMENSIONS)))(pa.record_batch([pa.array(texts)], ["text"]))[:, -1]
    assert variety[0] > 0.9 and np.isclose(variety[1], variety[0])
    assert np.isclose(variety[2], (variety[0] * 2000 + 2) / 6000) and variety[3] == 0.5 and variety[4] == 0


def test_without_labels_or_documents_nothing_is_judged(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r["score"] for r in score_quality(docs, *fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), *fit_quality(docs.limit(0), labels)).count() == 0
