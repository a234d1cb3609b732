from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from skytally.llm import queries, recipe
from skytally.llm.subwords import BUCKETS, SubwordBags
from skytally.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_corpus_views,
    generate_words,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
WORDS = generate_words(200, 0)
# These toxic words are made up for the tests.
TOXIC_WORDS = ("gruzzlewick", "vyxhammer")


@pytest.fixture(scope="module")
def labelled(spark):
    toxic_word_by_id = {doc_id: TOXIC_WORDS[doc_id % 2] for doc_id in range(0, 300, 5)}
    rows = [
        (
            doc_id,
            f"{generate_text(WORDS, 30, doc_id)} {toxic_word_by_id.get(doc_id, '')}",
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id in toxic_word_by_id)) for doc_id in range(300)] + [
        (0, 0),
        (300, 0),
        (301, None),
        (None, 1),
    ]
    edge_cases = [(300, None), (301, "unlabelled"), (None, "no id"), *[rows[1]] * 100]
    return spark.createDataFrame(
        rows + edge_cases, DOCUMENTS_SCHEMA
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def subwords_of(text):
    padded = [f" {word} " for word in (text or "").lower().split()]
    ngrams = [
        word[i : i + size]
        for word in padded
        for size in range(3, 8)
        for i in range(len(word) - size + 1)
    ]
    return Counter(ngrams + [word for word in padded if len(word) > 7])


def test_subword_bags_contain_ngrams_and_whole_long_words():
    texts = ["a Banana banana", None, "né 😀 bandanas", "", "x" * 20_000]
    bags = SubwordBags(pa.array(texts))
    text_indices, buckets, frequencies = bags.shares()
    for i, expected in enumerate(map(subwords_of, texts)):
        assert sorted(
            frequencies[text_indices == i] * expected.total()
        ) == pytest.approx(sorted(expected.values()))
    assert len(set(buckets)) == len(sum(map(subwords_of, texts), Counter()))

    mask = np.arange(BUCKETS) % 2 == 0
    assert np.array_equal(
        bags.shares(mask),
        np.array([text_indices, buckets, frequencies])[:, mask[buckets]],
    )
    assert bags.means(mask) == pytest.approx(
        np.bincount(text_indices, frequencies * mask[buckets])
    )


def test_detects_unseen_misspellings(spark, model):
    variants = [
        "",
        "hammock",
        "GRUZZLEWICK!",
        "gruzzzlewick",
        "gruzzlewicks",
        "vyxhammmer",
        "vyxhammerz",
    ]
    rows = [
        (doc_id, f"{generate_text(WORDS, 20, 1000 + doc_id)} {word}")
        for doc_id, word in enumerate(variants)
    ]
    scored = score_toxicity(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), model)
    assert [
        predicted for _, predicted in collect_sorted_rows(scored, "doc_id", "predicted")
    ] == [0, 0, 1, 1, 1, 1, 1]


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    text_with_toxic_suffix = (
        generate_text(WORDS, 400_000, 1) + f" {TOXIC_WORDS[0]}" * 20_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "... \n"),
        (None, WORDS[0]),
        (4, text_with_toxic_suffix),
        *[(5, TOXIC_WORDS[1])] * 2,
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'own' AS score"
    )

    scored = collect_sorted_rows(
        score_toxicity(documents, model), "doc_id", "score", "predicted"
    )
    assert [predicted for _, _, predicted in scored] == [0, 0, 0, 0, 1, 1, 1]
    assert (
        all(0 <= score <= 1 for _, score, _ in scored)
        and scored[1][1] == scored[2][1] == scored[3][1]
    )
    assert collect_sorted_rows(drop_toxic(documents, model), "doc_id", "score") == [
        (doc_id, "own") for doc_id in (None, 1, 2, 3)
    ]


def test_fit_respects_limits_and_is_partition_independent(labelled):
    documents, labels = labelled
    model_a, model_b = (
        fit_toxicity(documents.repartition(n), labels, max_examples=100, vocabulary=20)
        for n in (1, 5)
    )
    assert model_a.embeddings.shape == (20, 8) and np.array_equal(
        model_a.embeddings, model_b.embeddings
    )


def test_empty_labels_drop_nothing_and_empty_input_returns_no_rows(spark, labelled):
    documents, _ = labelled
    untrained_model = fit_toxicity(documents, spark.createDataFrame([], LABELS_SCHEMA))
    assert drop_toxic(documents, untrained_model).count() == documents.count()
    assert score_toxicity(documents.limit(0), untrained_model).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    actual = collect_sorted_rows(queries.toxicity_scores(spark, sample_dir))
    labels = dict(
        create_corpus_views(sample_dir)
        .sql("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    eval_pairs = np.array(
        [
            (labels[doc_id], predicted)
            for doc_id, held_out, _, predicted in actual
            if held_out and doc_id in labels
        ]
    )
    assert len(actual) == 1000 and (eval_pairs[:, 0] == eval_pairs[:, 1]).mean() > 0.94
    assert eval_pairs[eval_pairs[:, 0] == 1, 1].mean() > 0.6

    flipped = when(recipe.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    altered_labels = recipe.read_corpus_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped
    )
    altered_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == actual
