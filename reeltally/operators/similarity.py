"""Exact text similarity join using the Jaccard index of character trigrams.

Each text's trigrams are sorted by ascending frequency. Similar texts differ in only a few
trigrams, so their first shared trigrams fall in both prefixes, and only texts with overlapping
prefixes are compared. This is the prefix and positional filtering of Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection" (WWW 2008). It has no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from reeltally.operators.keyed import join_salted, join_skewed
from reeltally.session import materialize

# A trigram in more texts than this is too common to be a join key, so it is paired with another.
_FREQUENT_TRIGRAM_THRESHOLD = 16

# Hot keys have high fan-out in a pairwise join, so salt buckets are kept small.
PAIRED_ROWS_PER_SLICE = 2_000

# Sketches of unrelated texts differ in only about half their bits, as can those of long, similar
# texts. Texts with more trigrams than this therefore get a wide sketch as well as a narrow one.
_LONG_TEXT_THRESHOLD = 64
_NARROW_WORDS, _WIDE_WORDS = 2, 16


def distinct_trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) in ``text``."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...)).")))


def find_similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of distinct ``text`` values with a similarity of at least ``threshold``.

    Each unordered pair appears once, as ``text_a`` and ``text_b``, with its exact ``similarity``.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0.5 and at most 1, not {threshold}"
        )
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )

    indexed_texts = (
        texts.select("text").distinct().withColumn("id", monotonically_increasing_id())
    )
    indexed_texts = materialize(indexed_texts, "texts")
    candidates = _find_candidate_pairs(indexed_texts, numerator, denominator)
    for suffix in "ab":
        aliased_texts = indexed_texts.selectExpr(
            f"id AS id_{suffix}", f"text AS text_{suffix}"
        )
        candidates = candidates.join(aliased_texts, f"id_{suffix}")
    # Trigram arrays are much larger than their text, so compute them after the last shuffle.
    return (
        candidates.withColumns(
            {
                "pieces_a": distinct_trigrams("text_a"),
                "pieces_b": distinct_trigrams("text_b"),
            }
        )
        .selectExpr(
            "text_a",
            "text_b",
            "bigint(size(array_intersect(pieces_a, pieces_b))) AS shared",
            "bigint(size(pieces_a) + size(pieces_b)) AS sizes",
        )
        .filter(_meets_similarity_threshold("shared", "sizes", numerator, denominator))
        .selectExpr("text_a", "text_b", "shared / (sizes - shared) AS similarity")
    )


def _find_candidate_pairs(
    indexed_texts: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Return the ``id_a``, ``id_b`` pairs that share a signature and pass the sketch filters."""
    signatures = _build_prefix_signatures(
        materialize(
            _build_trigram_profiles(indexed_texts, numerator, denominator), "profiles"
        ),
        numerator,
        denominator,
    )

    def alias_signatures(suffix: str) -> DataFrame:
        columns = [name for name in signatures.columns if name != "signature"]
        return signatures.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in columns}
        )

    def build_sketch_filter(sketch: str, num_words: int) -> str:
        hamming_distance = " + ".join(
            f"bit_count({sketch}_a.w{n} ^ {sketch}_b.w{n})" for n in range(num_words)
        )
        max_overlap = f"((size_a + size_b - ({hamming_distance})) div 2)"
        return _meets_similarity_threshold(
            max_overlap, "size_a + size_b", numerator, denominator
        )

    # Spark underestimates the size of exploded data, so hint a merge join to prevent a broadcast.
    signature_matches = join_salted(
        alias_signatures("a"),
        alias_signatures("b").filter(
            _meets_similarity_threshold("reach_b", "2 * size_b", numerator, denominator)
        ),
        ["signature"],
        ["id_a"],
        "inner",
        rows_per_slice=PAIRED_ROWS_PER_SLICE,
        hint="merge",
    )
    return (
        signature_matches.filter("size_a > size_b OR (size_a = size_b AND id_a > id_b)")
        .filter(
            _meets_similarity_threshold(
                "least(reach_a, reach_b)", "size_a + size_b", numerator, denominator
            )
        )
        .filter(build_sketch_filter("narrow", _NARROW_WORDS))
        .filter(
            f"size_b <= {_LONG_TEXT_THRESHOLD} OR {build_sketch_filter('wide', _WIDE_WORDS)}"
        )
        .select("id_a", "id_b")
        .distinct()
    )


def _build_trigram_profiles(
    indexed_texts: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Compute each text's ``size``, ``rarest`` trigrams, and ``narrow`` and ``wide`` XOR sketches.

    Each of a text's trigrams flips one bit, so shared trigrams always cancel out, and every bit
    that differs between two sketches implies a trigram found in only one of the texts.
    """
    occurrences = indexed_texts.select(
        "id", explode(distinct_trigrams("text")).alias("piece")
    ).select("id", xxhash64("piece").alias("piece"))
    counts = occurrences.groupBy("piece").agg(count("*").alias("row_count"))
    counts = materialize(counts, "piece-counts")

    def build_sketch(num_words: int) -> Column:
        word_index = f"pmod(piece >> 6, {num_words})"
        bit_mask = "shiftleft(1L, int(piece & 63))"
        xor_exprs = (
            f"bit_xor(if({word_index} = {n}, {bit_mask}, 0L)) AS w{n}"
            for n in range(num_words)
        )
        return struct(*map(expr, xor_exprs))

    return (
        join_skewed(occurrences, counts, ["piece"], spread_by=["id"], counts=counts)
        .groupBy("id")
        .agg(
            expr("count(*) AS size"),
            expr("sort_array(collect_list(struct(row_count, piece))) AS ordered"),
            build_sketch(_NARROW_WORDS).alias("narrow"),
            when(count("*") > _LONG_TEXT_THRESHOLD, build_sketch(_WIDE_WORDS)).alias(
                "wide"
            ),
        )
        .selectExpr(
            "* EXCEPT (ordered)",
            f"slice(ordered, 1, int({_max_missing_ngrams(numerator, denominator)}) + 2) AS rarest",
        )
    )


def _build_prefix_signatures(
    profiles: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Return one row per prefix signature on which a text could first overlap a similar text.

    ``signature`` hashes the first shared trigram and, if that one is frequent, the second as well.
    ``reach`` is the upper bound on the size of an overlap that starts with that signature.
    """
    return (
        profiles.selectExpr(
            "*",
            f"explode(sequence(0, int({_max_missing_ngrams(numerator, denominator)}))) AS first",
        )
        .selectExpr(
            "*",
            f"""explode(if(rarest[first].row_count > {_FREQUENT_TRIGRAM_THRESHOLD} AND size > 1,
                sequence(first + 1, size(rarest) - 1), array(first))) AS second""",
        )
        .selectExpr(
            "id",
            "size",
            "narrow",
            "wide",
            "xxhash64(rarest[first].piece, rarest[second].piece) AS signature",
            "size - second + if(second > first, 1, 0) AS reach",
        )
    )


def _meets_similarity_threshold(
    overlap: str, total_size: str, numerator: int, denominator: int
) -> str:
    """Build the SQL predicate for Jaccard threshold t: ``overlap >= total_size * t / (1 + t)``."""
    return f"{overlap} * {numerator + denominator} >= ({total_size}) * {numerator}"


def _max_missing_ngrams(numerator: int, denominator: int) -> str:
    """Return SQL for the maximum number of a text's trigrams that a similar text can lack."""
    return f"(size * {denominator - numerator} div {denominator})"
