"""Build training sequences from raw documents: toxicity filtering, near-deduplication, source mixing and packing.

Each stage takes a session, the previous stage's output and the data directory. Each result is written as Parquet
to the cluster's shared storage and read back, so losing an executor recomputes at most part of one stage.
All stages but the last preserve the input columns, regardless of their names. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import recipe
from skytally.llm.frames import stored
from skytally.llm.packing import pack_by_retrieval
from skytally.llm.simhash import drop_near_copies
from skytally.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents in `sf_dir`. Null text is scored as empty."""
    return drop_toxic(docs, recipe.train_toxicity_model(spark, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id per group. Null and blank texts form one group."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Null counts as a separate source."""
    return recipe.plan_word_mix(docs).rows()


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into sequences. Return the chunks with their token ids and positions."""
    return pack_by_retrieval(docs, recipe.load_bpe_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the `documents` table in `sf_dir`."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
