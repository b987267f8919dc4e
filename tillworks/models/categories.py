"""Predicts product categories from product names with multinomial naive Bayes.

The model is a sparse table of word counts rather than a dense matrix, so neither the vocabulary
nor the label set has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from tillworks.datasets import PRODUCTS
from tillworks.functions.text import is_blank
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import first_row_per_group, running_total
from tillworks.operators.rules import ARRIVAL_COLUMNS
from tillworks.plans.retail import staged
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source

_SMOOTHING = 0.1


def _explode_words() -> Column:
    return explode(
        regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}]+"), 0)
    ).alias("word")


def predict_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to the products. Names with no in-vocabulary word get the most frequent class."""
    word_counts = materialize(
        train_df.select("category", _explode_words())
        .groupBy("category", "word")
        .count()
    )
    class_counts = train_df.groupBy("category").agg(count("*").alias("products"))
    majority_class = class_counts.orderBy(desc("products"), "category").first()
    vocabulary = word_counts.select("word").distinct()

    # ``miss`` is the negative log-likelihood of a word unseen in a class. It is subtracted for every word, and
    # ``earned`` corrects for the words that were seen in the class.
    unseen_penalty = log(F.sum("count") / _SMOOTHING + vocabulary.count()).alias("miss")
    class_stats = (
        word_counts.groupBy("category")
        .agg(unseen_penalty)
        .join(class_counts, "category")
    )
    names = products.select("product_name").distinct()
    known_words = lookup(
        names.select("*", _explode_words()).distinct(), vocabulary, "word", "left_semi"
    )
    match_scores = (
        lookup(known_words, word_counts, "word", "inner")
        .groupBy("product_name", "category")
        .agg(F.sum(log1p(col("count") / _SMOOTHING)).alias("earned"))
        .join(
            known_words.groupBy("product_name").agg(count("*").alias("words")),
            "product_name",
        )
    )
    log_posterior = F.round(
        log("products") + col("earned") - col("words") * col("miss"), 9
    )
    best_matches = first_row_per_group(
        lookup(match_scores, class_stats, "category"),
        ["product_name"],
        [log_posterior.desc(), "category"],
    )
    predictions = lookup(
        products,
        best_matches.select("product_name", col("category").alias("guess")),
        "product_name",
    )
    fallback = lit(majority_class.category if majority_class else None)
    return predictions.withColumn(
        "predicted_category", coalesce("guess", fallback)
    ).drop("guess")


def impute_categories(products: DataFrame) -> DataFrame:
    """Predict categories for unlabelled products and for a holdout set of the latest 20% of labelled products."""
    is_labelled = ~is_blank("category")
    numbered = running_total(
        products, ARRIVAL_COLUMNS, is_labelled.cast("int"), "place"
    )
    num_labelled = numbered.filter(is_labelled).count()
    role = when(~is_labelled, "missing").when(
        col("place") > num_labelled - num_labelled // 5, "holdout"
    )
    split_df = materialize(
        numbered.select("product_id", role.alias("role"), "category", "product_name")
    )
    predictions = predict_categories(
        split_df.filter(col("role").isNull()), split_df.filter(col("role").isNotNull())
    )
    return predictions.filter(col("predicted_category").isNotNull()).drop(
        "product_name"
    )


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories for staged products, including holdout predictions for measuring accuracy."""
    return impute_categories(staged(open_source(spark, data_dir), PRODUCTS))
