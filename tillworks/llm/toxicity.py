"""Grades text toxicity using cumulative-link ordinal regression on word and word-prefix features.

Spark counts all features in the labelled texts and selects those significantly associated with higher grades. Texts
with the same selected features and grade are aggregated into one weighted example, and the reduced problem is fitted
on the driver. Scoring is a single pass over whole texts, with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, desc, try_divide, xxhash64

from tillworks.llm.arrays import (
    factorize,
    find,
    make_list_array,
    offsets_to_group_ids,
    sorted_unique,
    make_struct_array,
)
from tillworks.llm.ordinal import exceedance_probabilities, fit_ordinal
from tillworks.llm.tables import deduplicate_by_id, read_table
from tillworks.llm.tasks import map_shards, make_text_udf
from tillworks.llm.words import NON_ALPHANUMERIC, Words, hash_strings
from tillworks.operators.joins import broadcast_if_few
from tillworks.scratch import materialize, scratch_scope

MAX_LABELLED = 50_000
MAX_FEATURES = 1000
# Prefixes of these lengths let inflections and compounds unseen in training share the weight of their stem.
STEM_LENGTHS = range(3, 10)
# A feature's value is the number of distinct words that have it, capped so that length alone doesn't raise the score.
MAX_TERM_FREQUENCY = 3
# Minimum chi-square statistic for a feature's association with higher grades, roughly p < 0.001.
MIN_CHI_SQUARE = 11.0
REGULARIZATION_PENALTY = 0.5
_PREDICTION_SCHEMA = "expected_severity double, grade int, toxic boolean"


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes with their weights, ascending grades, and a threshold between each adjacent grade pair."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text, word) index pairs and a matrix with one row of feature hashes per word."""
    words = Words.split(texts, NON_ALPHANUMERIC)
    codes, vocabulary = words.encoded
    vocabulary = pc.utf8_lower(vocabulary)
    stem_hashes = (
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, length), seed=1)
        for length in STEM_LENGTHS
    )
    pairs = sorted_unique((offsets_to_group_ids(words.bounds) << 32) | codes)
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.column_stack((hash_strings(vocabulary), *stem_hashes)),
    )


def _text_feature_pairs(
    texts: np.ndarray, word_ids: np.ndarray, feature_ids: np.ndarray, max_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text, feature) pairs, repeated once per word that has the feature, up to ``max_count`` times.

    ``feature_ids`` holds the features of each word, with -1 for excluded features.
    """
    feature_ids = np.where(np.diff(feature_ids, prepend=-1) != 0, feature_ids, -1)
    has_features = (feature_ids >= 0).any(axis=1)[word_ids]
    features = feature_ids[word_ids[has_features]]
    pairs = np.sort(((texts[has_features, None] << 32) | features)[features >= 0])
    pairs = np.delete(
        pairs, max_count + np.flatnonzero(pairs[max_count:] == pairs[:-max_count])
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_features(cuts: np.ndarray, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Count the texts containing each feature, in total and above each grade cutoff."""
    texts, word_ids, hashes = _word_features(shard["text"])
    feature_ids, unique_hashes = factorize(hashes.ravel())
    texts, features = _text_feature_pairs(
        texts, word_ids, feature_ids.reshape(hashes.shape), 1
    )
    grades = shard["grade"].to_numpy()[texts]
    count = partial(np.bincount, minlength=len(unique_hashes))
    exceedance_counts = {
        f"above_{index}": count(features[grades > cutoff])
        for index, cutoff in enumerate(cuts)
    }
    return pa.record_batch(
        {"feature": unique_hashes, "texts": count(features), **exceedance_counts}
    )


def _extract_known_features(known: np.ndarray, shard: pa.Array) -> pa.ListArray:
    texts, word_ids, hashes = _word_features(shard)
    texts, features = _text_feature_pairs(
        texts,
        word_ids,
        find(known, hashes.ravel()).reshape(hashes.shape),
        MAX_TERM_FREQUENCY,
    )
    return make_list_array(np.searchsorted(texts, np.arange(len(shard) + 1)), features)


def _select_features(
    train_df: DataFrame, grades: np.ndarray, counts: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the features most significantly associated with exceeding any grade, using a chi-square test."""
    total = int(counts.sum())
    count_cols = [f"above_{index}" for index in range(len(grades) - 1)]
    schema = ", ".join(f"{name} long" for name in ("feature", "texts", *count_cols))
    counts_df = map_shards(train_df, partial(_count_features, grades[:-1]), schema)
    doc_frequency = F.sum("texts")

    def signed_chi_square(count_col: str, base_rate: float) -> Column:
        residual = F.sum(count_col) - base_rate * doc_frequency
        return try_divide(
            residual * F.abs(residual),
            base_rate * (1 - base_rate) * doc_frequency * (1 - doc_frequency / total),
        )

    max_chi_square = array_max(
        array(
            *map(
                signed_chi_square, count_cols, (1 - np.cumsum(counts) / total).tolist()
            )
        )
    )
    significant_df = (
        counts_df.groupBy("feature")
        .agg(max_chi_square.alias("evidence"))
        .filter(col("evidence") >= MIN_CHI_SQUARE)
    )
    return np.sort(
        significant_df.orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    max_labelled: int = MAX_LABELLED,
    max_features: int = MAX_FEATURES,
    penalty: float = REGULARIZATION_PENALTY,
) -> SeverityModel:
    """Fit a model on the documents that have an integer ``grade_col`` in ``labels``, where 0 is non-toxic.

    Uses at most ``max_labelled`` documents, sampled by id hash, and at most ``max_features`` features. Null ids and
    grades are ignored, and an id with several grades takes the highest. With fewer than two distinct grades, the
    model always predicts the only grade, or 0 if there is none.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    grades_df = labels.select(
        "doc_id", col(grade_col).cast("int").alias("grade")
    ).dropna()
    grades_df = (
        grades_df.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id")
    )
    with scratch_scope(spark):
        sample_df = materialize(
            grades_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
        )
        train_df = materialize(
            docs.join(broadcast_if_few(sample_df), "doc_id").select("text", "grade")
        )
        grades, counts = np.array(
            sorted(train_df.groupBy("grade").count().collect()) or [(0, 0)]
        ).T
        if len(grades) < 2:
            return SeverityModel(
                np.zeros(0, np.int64), np.zeros(0), grades, np.zeros(0)
            )
        features = _select_features(train_df, grades, counts, max_features)
        feature_ids = make_text_udf(
            spark, partial(_extract_known_features, features), "array<int>"
        )("text")
        weighted_examples = (
            train_df.select(feature_ids.alias("held"), "grade")
            .groupBy("held", "grade")
            .count()
            .toArrow()
        )
    weights, thresholds = fit_ordinal(
        pc.list_parent_indices(weighted_examples["held"].combine_chunks()).to_numpy(),
        pc.list_flatten(weighted_examples["held"]).to_numpy(),
        len(features),
        np.searchsorted(grades, weighted_examples["grade"].to_numpy()),
        weighted_examples["count"].to_numpy(),
        penalty,
    )
    return SeverityModel(
        features[weights > 0], weights[weights > 0], grades, thresholds
    )


def _predict_shard(model: SeverityModel, texts: pa.Array) -> pa.Array:
    feature_ids = _extract_known_features(model.features, texts)
    scores = np.bincount(
        offsets_to_group_ids(feature_ids.offsets.to_numpy()),
        model.weights[feature_ids.values.to_numpy()],
        len(texts),
    )
    exceedance_probs = exceedance_probabilities(scores[:, None], model.thresholds)
    median = model.grades[(exceedance_probs > 0.5).sum(axis=1)]
    return make_struct_array(
        expected_severity=model.grades[0] + exceedance_probs @ np.diff(model.grades),
        grade=median,
        toxic=median > 0,
    )


def _prediction_column(docs: DataFrame, model: SeverityModel) -> Column:
    return make_text_udf(
        docs.sparkSession, partial(_predict_shard, model), _PREDICTION_SCHEMA
    )("text")


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each row, returning ``doc_id``, ``expected_severity``, the median ``grade`` and ``toxic`` (grade > 0).

    Null or empty text has no features and gets the minimum severity. Ties resolve to the lower grade.
    Duplicate rows and rows with null ids are scored like any other.
    """
    return docs.select(
        "doc_id", _prediction_column(docs, model).alias("graded")
    ).select("doc_id", "graded.*")


def drop_toxic(docs: DataFrame, model: SeverityModel, max_grade: int = 0) -> DataFrame:
    """Keep the rows whose median grade is at most ``max_grade``, leaving all columns unchanged."""
    return docs.filter(_prediction_column(docs, model).grade <= max_grade)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the labelled documents and predict the expected severity of every document."""
    docs = read_table(spark, data_dir, "documents")
    return grade_severity(
        docs, fit_severity_model(docs, read_table(spark, data_dir, "labels"))
    )
