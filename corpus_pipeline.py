"""Training corpus pipeline: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last filter rows and preserve
the schema of ``docs``. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.exact_duplicates import drop_exact_duplicates
from reeltally.llm.language import filter_by_language_score, train_language_model
from reeltally.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from reeltally.llm.pieces import Vocabulary, encode_pieces
from reeltally.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from reeltally.session import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a single language accounts for more than half of the text.

    The model is trained on the ``lang`` column. Null texts and texts without letters are dropped,
    as are all rows if none has a ``lang``. A row is not filtered on its own ``lang`` or id, even
    if these are null or duplicated.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null texts are treated as empty, and null ids sort last.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or a null id are never clustered. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole ``benchmark`` item or ten consecutive words of one.

    Null and empty texts count as uncontaminated. Identical rows are deduplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``piece_ids`` and a ``lossless`` round-trip flag.

    Null text yields null ``piece_ids``; empty text yields an empty array.
    """
    return encode_pieces(docs, Vocabulary.load(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
