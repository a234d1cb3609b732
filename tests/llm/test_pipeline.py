from collections import Counter

import pytest

import corpus_pipeline
from skytally.llm.frames import stored
from tests.llm.corpus import generate_words, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, source string, score string, fingerprint int"
)
WORDS = generate_words(300, 0)
TOXIC_DOC_IDS = range(0, 200, 5)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    # The toxic word is made up for the test.
    texts = {
        doc_id: generate_text(WORDS, 40, doc_id)
        + " gruzzlewick" * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(200)
    }
    texts |= {
        200: texts[1],
        201: texts[2].upper(),
        202: None,
        203: "",
        204: generate_text(WORDS, 3000, 204),
        None: "no id",
    }
    rows = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3], "own", 1)
        for doc_id, text in texts.items()
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows + rows[:10], DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(150)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(stored(stage(spark, tables[-1], data_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])

    raw, filtered, deduplicated, mixed = (
        Counter(row.doc_id for row in table.collect()) for table in tables[:-1]
    )
    assert set(raw - filtered) == set(TOXIC_DOC_IDS) and not set(filtered) & set(
        TOXIC_DOC_IDS
    )
    assert deduplicated == Counter(set(filtered) - {200, 201, 203})
    assert set(mixed) <= set(deduplicated) and set(mixed.values()) == {1, 2}
    assert (
        Counter(piece.doc_id for piece in tables[-1].filter("start = 0").collect())
        == mixed
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
