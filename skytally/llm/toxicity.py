"""Toxicity classifier: mean-pooled subword embeddings fed to a linear softmax (Joulin et al., 2017).

Each word is represented as a bag of character n-grams, so an unseen misspelling shares most of its vectors with
the original word. Feature selection and sparse vectorisation run in Spark. Only the resulting vectors, which are
bounded in number and size, are collected to the driver for training.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from skytally.functions.columns import ColumnOrName
from skytally.llm.arrays import lengths_to_offsets, parent_indices, slice_by_text_bytes
from skytally.llm.frames import materialize_with_metrics, sanitize_text
from skytally.llm.subwords import BUCKETS, SubwordBags
from skytally.operators.latest import top_n_per_key
from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

THRESHOLD = 0.3
MAX_EXAMPLES = 30_000
VOCABULARY_SIZE = 2048
DIMENSIONS = 8
# Chi-squared critical value at the 5% significance level with one degree of freedom.
MIN_G_STATISTIC = 3.84
STEPS = 200
LEARNING_RATE = 0.05
SPARSITY = 0.3
DECAY = 0.05
# One toxic word is about a thousandth of a page's subwords. Scaling the mean keeps the embeddings near unit size.
GAIN = 1000.0
TRAINING_SLICE_BYTES = 1 << 19
SCORING_SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. `embeddings` has one row per hash bucket in `buckets`; other subwords embed to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Mean pooling and the output layer are both linear, so each embedding only needs to be projected once.
        bucket_log_odds = np.zeros(BUCKETS, np.float32)
        bucket_log_odds[self.buckets] = (
            GAIN * self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        )
        for texts in batches:
            log_odds = np.full(len(texts), self.bias[1] - self.bias[0])
            for chunk in slice_by_text_bytes(texts, SCORING_SLICE_BYTES):
                log_odds[chunk] += SubwordBags(texts[chunk]).means(bucket_log_odds)
            yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def toxicity_probability(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text is scored using only the bias."""

    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.probabilities(batches)

    return arrow_udf(toxicity, "double")(sanitize_text(text))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    vocabulary: int = VOCABULARY_SIZE,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Up to `max_examples` labelled ids are sampled by hash, and up to `vocabulary` subwords get an embedding.
    Null ids and labels are ignored. Repeated ids are deduplicated, keeping the text that sorts first, and count
    as toxic if any of their labels is 1. With no toxic examples, the model classifies everything as non-toxic.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") == 1).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_texts = documents.select(
        "doc_id", sanitize_text("text").alias("text")
    ).join(broadcast(sampled_labels), "doc_id")
    examples, class_counts = materialize_with_metrics(
        top_n_per_key(labelled_texts, ["doc_id"], ["text"]),
        toxic=count_if("toxic"),
        clean=count_if(~col("toxic")),
    )

    buckets = _select_feature_buckets(
        examples, class_counts["toxic"], class_counts["clean"], vocabulary
    )
    bag_schema = f"{examples.drop('text').schema.toDDL()}, entries array<int>, shares array<float>"
    bags = (
        examples.mapInArrow(partial(_sparse_bags, buckets), bag_schema)
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityModel(buckets, *_train(bags, len(buckets), dimensions, seed))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if the score is at least `threshold`, otherwise 0)."""
    scored = documents.withColumn("score", toxicity_probability("text", model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. No shuffle is required."""
    return documents.filter(toxicity_probability("text", model) < threshold)


def _select_feature_buckets(
    examples: DataFrame, num_toxic: int, num_clean: int, vocabulary: int
) -> np.ndarray:
    """Select the subword buckets most significantly overrepresented in toxic examples, ranked by the G-test."""
    counts = examples.mapInArrow(
        _count_texts_per_bucket, "bucket int, in_clean int, in_toxic int"
    )
    in_clean = F.sum("in_clean")
    in_toxic = F.sum("in_toxic")

    def sum_x_log_x(*values: Column | int) -> Column:
        return sum(lit(x) * log(greatest(lit(x), lit(1))) for x in values)

    cell_terms = sum_x_log_x(
        in_toxic,
        in_clean,
        num_toxic - in_toxic,
        num_clean - in_clean,
        num_toxic + num_clean,
    )
    marginal_terms = sum_x_log_x(
        in_toxic + in_clean,
        num_toxic + num_clean - in_toxic - in_clean,
        num_toxic,
        num_clean,
    )
    g_statistic = when(
        in_toxic * num_clean > in_clean * num_toxic, 2 * (cell_terms - marginal_terms)
    )
    significant_buckets = (
        counts.groupBy("bucket")
        .agg(g_statistic.alias("evidence"))
        .filter(col("evidence") >= MIN_G_STATISTIC)
    )
    return (
        significant_buckets.orderBy(desc("evidence"), "bucket")
        .limit(vocabulary)
        .toArrow()["bucket"]
        .to_numpy()
    )


def _count_texts_per_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["text"], TRAINING_SLICE_BYTES):
            text_indices, bucket_ids, _ = SubwordBags(batch["text"][chunk]).shares()
            labels = batch["toxic"][chunk].cast(pa.int64()).to_numpy()
            np.add.at(
                counts.ravel(), labels[text_indices] * BUCKETS + bucket_ids, np.int32(1)
            )
    seen_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "in_clean": counts[0, seen_buckets],
            "in_toxic": counts[1, seen_buckets],
        }
    )


def _sparse_bags(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with vocabulary indices (`entries`) and their frequencies among all its subwords (`shares`)."""
    bucket_to_index = np.full(BUCKETS, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    in_vocabulary = bucket_to_index >= 0
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["text"], TRAINING_SLICE_BYTES):
            rows = batch[chunk].drop_columns("text")
            text_indices, bucket_ids, frequencies = SubwordBags(
                batch["text"][chunk]
            ).shares(in_vocabulary)
            offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(rows)))
            rows = rows.append_column(
                "entries",
                pa.ListArray.from_arrays(offsets, bucket_to_index[bucket_ids]),
            )
            yield rows.append_column(
                "shares",
                pa.ListArray.from_arrays(offsets, frequencies.astype(np.float32)),
            )


def _train(
    bags: pa.Table, vocabulary: int, dimensions: int, seed: int
) -> list[np.ndarray]:
    """Jointly fit embeddings, weights and bias with Adam, using cross-entropy and a group lasso on embedding rows."""
    labels = bags["toxic"].cast(pa.int64()).to_numpy()
    entries, shares = (bags[name].combine_chunks() for name in ("entries", "shares"))
    text_indices = parent_indices(entries.value_lengths().to_numpy())
    feature_indices = entries.flatten().to_numpy().astype(np.int64)
    feature_values = GAIN * shares.flatten().to_numpy().astype(np.float64)

    def sparse_matmul(
        dense: np.ndarray,
        col_indices: np.ndarray,
        row_indices: np.ndarray,
        num_rows: int,
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(row_indices, feature_values * column[col_indices], num_rows)
                for column in dense.T
            ],
            axis=1,
        )

    embeddings = np.zeros((vocabulary, dimensions))
    weights = np.random.default_rng(seed).normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [1, 0.01])
    parameters = [embeddings, weights, bias]
    one_hot_labels = np.eye(2)[labels]
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, STEPS + 1):
        logits = (
            sparse_matmul(
                embeddings @ weights, feature_indices, text_indices, len(labels)
            )
            + bias
        )
        logit_gradients = (
            np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:])) - one_hot_labels
        )
        feature_gradients = sparse_matmul(
            logit_gradients, text_indices, feature_indices, vocabulary
        )
        row_norms = np.sqrt(np.square(embeddings).sum(axis=1, keepdims=True) + 1e-6)
        gradients = [
            feature_gradients @ weights.T + (SPARSITY / row_norms + DECAY) * embeddings,
            embeddings.T @ feature_gradients + weights,
            logit_gradients.sum(axis=0),
        ]
        learning_rate = LEARNING_RATE * (1 - step / (STEPS + 1))
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            parameter -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return parameters
