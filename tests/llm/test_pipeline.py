"""End-to-end tests for the corpus pipeline on synthetic documents."""

import pytest

import corpus_pipeline
from reeltally.llm.pieces import Vocabulary, decode_pieces
from reeltally.llm.queries import PIECE_MODEL
from tests.llm.corpora import (
    count_rows_by,
    documents,
    make_edge_case_documents,
    generate_text,
    tokenizer_path,
)
from tests.support import make_dataframe

QUESTION = generate_text("question", 20)
CLEAN_DOCUMENTS = [(n, generate_text(n, 100)) for n in range(100, 130)]
DIRTY_DOCUMENTS = [
    (200, "1234 5678 ..."),
    (201, CLEAN_DOCUMENTS[0][1].replace(" ", "", 3)),
    (202, CLEAN_DOCUMENTS[1][1] + " with a new ending"),
    (
        203,
        f"{generate_text('before', 50)} {QUESTION.upper()} {generate_text('after', 50)}",
    ),
]
RETAINED_EDGE_CASE_DOCUMENTS = [
    make_edge_case_documents()[n] for n in (3, 7, 8, 10, 12, 13, 14, 15)
]


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [
        (
            CLEAN_DOCUMENTS + DIRTY_DOCUMENTS + make_edge_case_documents(),
            CLEAN_DOCUMENTS + RETAINED_EDGE_CASE_DOCUMENTS,
        ),
        ([], []),
    ],
    ids=["planted", "empty"],
)
def test_pipeline_filters_dirty_documents_and_output_decodes(
    spark, tmp_path, rows, survivors
):
    docs = documents(spark, rows).selectExpr("*", "if(doc_id > 0, 'aa', NULL) AS lang")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = make_dataframe(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    decoded = decode_pieces(encoded, Vocabulary.load(tokenizer_path(PIECE_MODEL)))
    assert count_rows_by(decoded, "doc_id", "text") == dict.fromkeys(survivors, 1)
