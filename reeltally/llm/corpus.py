"""What the operators share on the Spark side: reading, measuring and filtering documents."""

import pickle
from collections.abc import Callable
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    struct,
    translate,
    xxhash64,
)

from reeltally.operators.keyed import BLOOM_WORDS, split_by_bloom_filter, stack
from reeltally.session import (
    configure,
    materialize,
    create_scratch_folder,
    temporary_scratch,
)

# With more ids a Bloom filter stops under half of the other rows, too few to pay for a second scan.
SIFTED_IDS = 32 * BLOOM_WORDS


def id_and_text(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and ``text``, in the types that the tasks expect."""
    configure(docs.sparkSession)
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def sanitized_text() -> Column:
    """The text with U+FFFD for bytes that are no UTF-8, so that Python can decode it."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Tells apart documents that share an id or have none. As a struct, it joins even on nulls."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("hash")
    )


def corpus_bytes(docs: DataFrame, per_row: int) -> int:
    """The size of all texts in UTF-8, with ``per_row`` bytes more for each."""
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + per_row
    return docs.agg(F.sum(size)).first()[0] or 0


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with the code of its class."""

    class Parcel:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(Parcel())


def drop_rows(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """One row of ``docs``, the longest, for each ``key`` that is not among ``dropped.key``.

    A key is a struct with the document's ``id`` as a field. Texts whose id is neither dropped nor
    repeated go around the shuffle, and a task sends at most one row for each of the other keys.
    The columns are those of ``docs``, whatever their names.
    """
    own_id = col("doc_id").cast("bigint").alias("id")
    repeated = docs.groupBy(own_id).count().filter("count > 1").select("id")
    disputed = materialize(stack(dropped.select("key.id", "key"), repeated), "disputed")

    rows = docs.select(own_id, key.alias("key"), struct("*").alias("row"))
    undisputed = rows.limit(0)
    if disputed.count() <= SIFTED_IDS:
        rows, undisputed = split_by_bloom_filter(rows, disputed, "id")

    # A dropped key joins its rows as a null that takes the first place from them.
    precedence = Window.partitionBy("key").orderBy(
        isnotnull("row"), length("row.text").desc_nulls_last(), xxhash64("row.text")
    )
    winners = (
        stack(rows, disputed.filter("key IS NOT NULL"))
        .withColumn("place", row_number().over(precedence))
        .filter("place = 1 AND row IS NOT NULL")
    )
    return undisputed.select("row.*").union(winners.select("row.*"))


def leaves_only_its_result[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Store an operator's result in the shared folder and remove its intermediate tables."""

    @wraps(operator)
    def stored(*arguments: P.args, **options: P.kwargs) -> DataFrame:
        with temporary_scratch():
            result = operator(*arguments, **options)
            folder = create_scratch_folder(result.sparkSession, operator.__name__)
            result.write.parquet(folder.root)
        folder.remove_on_exit()
        return result.sparkSession.read.schema(result.schema).parquet(folder.root)

    return stored
