"""Finding benchmark passages in documents with a prefix-filtered set join, in built-in functions.

Items are cut into windows, and a window into shingles. With shingles ordered by how rare they are
in the corpus, a document that has ``k`` of a window's ``n`` shingles has one of its first
``n - k + 1`` (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins", ICDE
2006). Containment needs all of them, so only the rarest is joined. Its offset in the window fixes
where the window would lie; if that is inside the document, the words there are compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.corpus import (
    ascii_lower,
    drop_rows,
    id_and_text,
    leaves_only_its_result,
    row_key,
)
from reeltally.operators.keyed import split_by_bloom_filter, join_skewed, stack
from reeltally.session import materialize

# Words are parted by any ASCII character but a letter or digit. Java looks listed characters up
# in a table, which is more than twice as fast as testing ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 3
) -> DataFrame:
    """For every row: ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and the sorted ``item_ids``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of a ``benchmark``
    text, or of a whole text that is shorter. Spans are half-open ranges of word numbers. Words are
    compared with A-Z lower-cased and without ASCII punctuation. ``shingle`` affects only the cost.

    A null text has no words, and an item without words hits nothing. An ``item_id`` is listed once,
    as a string; an item without one hits but is not listed. Each row of ``docs`` is judged by its
    own text, so null ids and repeated rows pass through.
    """
    docs = id_and_text(docs)
    windows = _build_benchmark_windows(benchmark, window)
    found = _occurrences(docs, windows, window, shingle)
    by_item = join_skewed(
        found.select("key", "window").distinct(), windows, ["window"], ["key"]
    )
    hits = (
        stack(by_item.select("key", "item_id"), _merge_spans(found))
        .groupBy("key")
        .agg(
            F.sum(col("span.end") - col("span.start")).alias("n_hit"),
            sort_array(collect_list("span")).alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_words = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("bigint")
    return (
        docs.select("doc_id", row_key().alias("key"), n_words.alias("n_words"))
        .join(hits, "key", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("hit_spans", array()).alias("hit_spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 3
) -> DataFrame:
    """The rows, unchanged, in which ``benchmark_overlap`` hits no word. Repeats stay once."""
    found = _occurrences(
        id_and_text(docs), _build_benchmark_windows(benchmark, window), window, shingle
    )
    return drop_rows(docs, row_key(), found.select("key").distinct())


def _words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD), 0)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each ``item_id`` with each of its windows, as words with one space between them."""
    windows = (
        benchmark.select(
            col("item_id").cast("string"), _words(col("text")).alias("words")
        )
        .select("*", posexplode("words").alias("place", "word"))
        .filter(col("place") <= greatest(size("words") - window, lit(0)))
        .select(
            "item_id",
            array_join(F.slice("words", col("place") + 1, window), " ").alias("window"),
        )
    )
    return materialize(windows.distinct(), "item-windows")


def _explode_shingles(rows: DataFrame, widths: Column, widest: int) -> DataFrame:
    """A row for each ``place`` in ``words`` and each width that fits there, with its ``token``."""
    place, width = col("place"), col("width")
    following = [
        when(width > step, get("words", place + step)) for step in range(1, widest)
    ]
    return (
        rows.select("*", posexplode_outer("words").alias("place", "word"))
        .withColumn("width", explode(widths))
        .filter(place + width <= size("words"))
        .withColumn("token", xxhash64("word", *following))
    )


@leaves_only_its_result
def _occurrences(
    docs: DataFrame, windows: DataFrame, window: int, shingle: int
) -> DataFrame:
    """The document ``key`` and the words from ``start`` to ``end`` wherever a ``window`` occurs."""
    if min(window, shingle) < 1:
        raise ValueError("Windows and shingles need at least one word")
    distinct = (
        windows.select("window").distinct().withColumn("words", split("window", " "))
    )
    wanted = materialize(
        _explode_shingles(
            distinct, array(least(size("words"), lit(shingle))), shingle
        ).selectExpr(
            "window", "size(words) AS length", "width", "place AS offset", "token"
        ),
        "item-shingles",
    )
    widths = [row.width for row in wanted.select("width").distinct().collect()] or [
        shingle
    ]
    worded = docs.select(row_key().alias("key"), _words(col("text")).alias("words"))
    in_corpus = _explode_shingles(worded, lit(widths), shingle)

    frequencies = (
        split_by_bloom_filter(in_corpus, wanted, "token")[0].groupBy("token").count()
    )
    rarity = struct(
        coalesce("count", lit(0)).alias("row_count"), "token", "offset", "length"
    )
    prefixes = materialize(
        wanted.join(frequencies, "token", "left")
        .groupBy("window")
        .agg(F.min(rarity).alias("rarest"))
        .select("window", "rarest.*")
        .filter("row_count > 0"),
        "prefixes",
    )

    # A candidate takes along only the words that a window around it could cover.
    first = greatest(col("place") - window + 1, lit(0))
    candidates = split_by_bloom_filter(in_corpus, prefixes, "token")[0].select(
        "key",
        "token",
        "place",
        first.alias("first"),
        F.slice("words", first + 1, 2 * window - 1).alias("nearby"),
    )
    counts = prefixes.select("token", "row_count").distinct()
    return (
        join_skewed(candidates, prefixes, ["token"], ["key", "place"], "inner", counts)
        .withColumn("start", col("place") - col("offset"))
        .filter("start >= 0 AND start + length <= first + size(nearby)")
        .filter(
            "array_join(slice(nearby, greatest(start - first, 0) + 1, length), ' ') <=> window"
        )
        .selectExpr(
            "key", "window", "bigint(start) AS start", "bigint(start + length) AS end"
        )
    )


def _merge_spans(found: DataFrame) -> DataFrame:
    """Each document's occurrences, with those that overlap or touch joined into one ``span``."""
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("after_gap", col("start") > reached)
        .withColumn("number", count_if("after_gap").over(in_order))
        .groupBy("key", "number")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .drop("number")
    )
