"""Predict which movies the metadata service will find."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    split,
    stddev_pop,
    struct,
    when,
)

from reeltally import states
from reeltally.functions.text import normalized_title
from reeltally.operators.keyed import join_skewed
from reeltally.session import materialize

_RELEASE_SIZE_FEATURES = {
    "takings": "log1p(greatest(double(sum(revenue)), 0))",
    "reach": "log1p(greatest(max(theaters), 0))",
    "records": "log1p(count(*))",
}

# Patterns suggesting that a title differs from its catalog spelling.
_TITLE_PATTERNS = {
    "stray_space": r"(?U)\A\s|\s\s|\s\z",
    "one_case": r"\A(?:\P{Lu}*+|\P{Ll}*+)\z",
    "has_addition": r"[(:]| - ",
}

# Number of hash buckets for title words. Bounds the model size regardless of the vocabulary.
_NUM_WORD_FEATURES = 2**16

_MAX_ITERATIONS = 500


def predict_lookup_success(
    control_df: DataFrame, revenue_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict match probability for waiting movies and a holdout set of recent resolved ones.

    The logistic regression uses release size and the title's words and formatting, which indicate
    re-releases and typos. No lookup columns are used as features.
    """
    examples_df = materialize(
        _build_examples(control_df, revenue_df), "lookup-examples"
    )
    is_train = isnotnull("was_found") & (col("first_revenue_date") < cutoff)
    return _fit_and_predict(
        examples_df.filter(is_train), examples_df.filter(~is_train)
    ).selectExpr(
        "source_movie_id",
        "if(was_found IS NULL, 'waiting', 'check') AS row_kind",
        "was_found",
        "prediction AS match_probability",
    )


def _build_examples(control_df: DataFrame, revenue_df: DataFrame) -> DataFrame:
    releases_df = revenue_df.groupBy(col("title").alias("source_title")).agg(
        *(expr(agg_sql).alias(name) for name, agg_sql in _RELEASE_SIZE_FEATURES.items())
    )
    title = col("source_title")
    status = col("status")
    is_resolved = status.isin(states.SUCCEEDED, states.NOT_FOUND)
    movies_df = control_df.filter(is_resolved | status.isin(*states.WAITING_STATUSES))
    return (
        join_skewed(
            movies_df, releases_df, ["source_title"], spread_by=["source_movie_id"]
        )
        .fillna(0, list(_RELEASE_SIZE_FEATURES))
        .select(
            "source_movie_id",
            "first_revenue_date",
            when(is_resolved, status == states.SUCCEEDED).alias("was_found"),
            split(normalized_title(title), " ").alias("words"),
            *_RELEASE_SIZE_FEATURES,
            *(
                title.rlike(pattern).alias(name)
                for name, pattern in _TITLE_PATTERNS.items()
            ),
        )
    )


def _fit_and_predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit and score, falling back to the smoothed match rate if ``train_df`` lacks either class."""
    aggs = (struct(avg(name), stddev_pop(name)) for name in _RELEASE_SIZE_FEATURES)
    row_count, positives, *stats = train_df.agg(
        count("*"), count_if("was_found"), *aggs
    ).first()
    if positives in (0, row_count):
        return scoring_df.withColumn(
            "prediction", lit((positives + 1) / (row_count + 2))
        )

    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="word_flags",
        numFeatures=_NUM_WORD_FEATURES,
        binary=True,
    )
    input_cols = [*_RELEASE_SIZE_FEATURES, *_TITLE_PATTERNS, "word_flags"]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    scaled_cols = {
        name: (col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(_RELEASE_SIZE_FEATURES, stats, strict=True)
    }

    def encode_features(df: DataFrame) -> DataFrame:
        labeled_df = df.withColumns(
            scaled_cols | {"label": col("was_found").cast("double")}
        )
        return assembler.transform(hashing_tf.transform(labeled_df))

    # Spark adds the penalty to the mean loss; this value acts as a tight Gaussian prior per weight.
    # Standardization is disabled because it would leave the rarest words almost unregularized.
    model = LogisticRegression(
        regParam=4 / row_count, standardization=False, maxIter=_MAX_ITERATIONS, tol=1e-4
    ).fit(encode_features(train_df))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The lookup model has not converged in {_MAX_ITERATIONS} steps"
        )
    # Clear the summary: it references the session, which is not serializable after an Observation.
    model._java_obj.setSummary(scoring_df.sparkSession._jvm.scala.Option.empty())
    predictions_df = model.transform(encode_features(scoring_df))
    return predictions_df.withColumn(
        "prediction", vector_to_array(col("probability"))[1]
    )
