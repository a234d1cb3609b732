"""Default corpus preparation settings, shared by the queries and the pipeline."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit

from skytally.errors import JobError, failing_as
from skytally.llm.frames import word_count
from skytally.llm.mixing import MixPlan, mix_sources
from skytally.llm.quotas import Source
from skytally.llm.tokens import Vocabulary
from skytally.llm.toxicity import ToxicityModel, fit_toxicity
from skytally.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    with failing_as(f"read {table_path(data_dir, name)}"):
        return spark.read.parquet(table_path(data_dir, name))


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise JobError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}.")
    return Vocabulary.from_file(
        os.path.join(directory, TOKENIZER_FILE), END_OF_DOCUMENT, word_by_word=True
    )


def held_out() -> Column:
    """Return a predicate for the 25% of document ids held out from training for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def plan_word_mix(documents: DataFrame) -> MixPlan:
    """Plan a weighted source mix with a budget of 1.5x the corpus word count, using each document at most twice."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(
        documents,
        array("source"),
        word_count("text"),
        assign_weights,
        MIX_SCALE,
        MAX_EPOCHS,
    )
