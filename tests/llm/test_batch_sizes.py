"""Tests that Arrow batches sent to Python workers stay small regardless of text length."""

import pyarrow as pa
import pytest

from reeltally.llm.corpus import id_and_text
from reeltally.llm.language import train_language_model
from tests.support import column

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("operator", [id_and_text, train_language_model])
def test_arrow_batch_size_is_capped_for_long_texts(spark, operator):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    session = spark.newSession()
    docs = session.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id",
        "repeat('word ', 2000) AS text",
        "if(id = 0, 'en', NULL) AS lang",
    )
    operator(docs)
    batch_sizes = column(docs.mapInArrow(measure_batch_sizes, "size long"), "size")
    assert sum(batch_sizes) > 20_000_000
    assert max(batch_sizes) < 3_000_000


def test_user_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_CONF, "9m")
    id_and_text(session.sql("SELECT 1 AS doc_id, 'word' AS text"))
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "9m"
