"""Queries on the labelled examples and their encoding."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hourbook.learning import encoding, monitoring
from hourbook.learning.encoding import CATEGORIES, TERM, TERMS, Encoder
from hourbook.operators import examples
from hourbook.operators.events import ATTENDEE_COLUMNS, EVENT_KEY
from hourbook.operators.examples import (
    EXAMPLE_KEY,
    split_train_test,
    with_recency,
    with_split,
)
from hourbook.plans.shared import (
    load_all_examples,
    load_examples_with_folds,
    load_pending_events,
    load_train_test,
)
from hourbook.sources.inputs import Inputs


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled examples, marking the latest per owner and project as held out."""
    return with_recency(load_all_examples(Inputs(spark, data_dir))).select(
        *EXAMPLE_KEY,
        "start_tm",
        "creator",
        "summary",
        "description",
        "event_type",
        "color_id",
        *ATTENDEE_COLUMNS,
        "attendee_list",
        "attendee_cnt",
        "start_hour",
        "event_text",
        "duration",
        "label",
        "event_order",
        "event_count",
        "split",
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation fold of each training example."""
    train_df, _ = split_train_test(load_examples_with_folds(Inputs(spark, data_dir)))
    return train_df.select(*EXAMPLE_KEY, "label", "fold")


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meeting titles that the same owner has logged to multiple projects."""
    return examples.find_conflicting_labels(load_all_examples(Inputs(spark, data_dir)))


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term in the training text with its index, frequencies and inverse document frequency."""
    train_df, _ = load_train_test(Inputs(spark, data_dir))
    terms = Encoder.fit(train_df, TERMS).numbered().inputs
    return terms.selectExpr(
        "token AS term", "index AS term_index", "doc_freq", "total_count", "idf"
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each example's text as term counts and L2-normalized TF-IDF weights."""
    examples_df = with_split(load_all_examples(Inputs(spark, data_dir)))
    train_df, _ = split_train_test(examples_df)
    encoded_df = Encoder.fit(train_df, TERMS).encode(
        examples_df, [*EXAMPLE_KEY, "split"]
    )
    return encoded_df.selectExpr(
        *EXAMPLE_KEY, "token AS term", "split", "count AS term_count", "value AS weight"
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values of each categorical feature in the training set."""
    train_df, _ = load_train_test(Inputs(spark, data_dir))
    values = Encoder.fit(train_df, CATEGORIES).numbered().inputs
    return values.selectExpr(
        "feature",
        "token AS category",
        "position AS category_index",
        "doc_freq AS example_count",
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each example's categorical features."""
    examples_df = with_split(load_all_examples(Inputs(spark, data_dir)))
    train_df, _ = split_train_test(examples_df)
    return (
        Encoder.fit(train_df, CATEGORIES)
        .numbered()
        .slots(examples_df, [*EXAMPLE_KEY, "split"])
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse feature matrix for scoring pending events, using encoders fitted on the training set."""
    inputs = Inputs(spark, data_dir)
    train_df, _ = load_train_test(inputs)
    encoded_df = (
        Encoder.fit(train_df).numbered().encode(load_pending_events(inputs), EVENT_KEY)
    )
    features_df = encoded_df.withColumn(
        "block", when(col("feature") == TERM, "text").otherwise("category")
    )
    return features_df.selectExpr(
        *EVENT_KEY, "index AS feature_index", "block", "value AS feature_value"
    )


def approx_feature_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the vocabulary and of each one-hot block, for sizing a model before training."""
    train_df, _ = load_train_test(Inputs(spark, data_dir))
    return encoding.estimate_feature_widths(train_df)


def project_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-weighted terms in each project's training text."""
    train_df, _ = load_train_test(Inputs(spark, data_dir))
    return monitoring.project_keywords(train_df)
