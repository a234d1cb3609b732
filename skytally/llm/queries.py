"""Queries that run each corpus operator on a full table in a data directory, using the default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    zeroifnull,
)

from skytally.functions.columns import explode_records, make_struct
from skytally.llm import recipe
from skytally.llm.embedding_dedup import cluster_embeddings
from skytally.llm.frames import stored, sanitize_text, word_count
from skytally.llm.hamming_search import find_nearest_codes, sign_code
from skytally.llm.packing import pack_by_retrieval
from skytally.llm.recipe import read_corpus_table
from skytally.llm.sharding import (
    assign_shards,
    build_uniform_layout,
    compute_placement,
    assign_slots,
)
from skytally.llm.simhash import simhash_components
from skytally.llm.toxicity import score_toxicity
from skytally.llm.url_rules import apply_url_rules
from skytally.operators.reuse import prepare_lookup

SHARDS = 24
# Bytes each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8
NEIGHBOURS, QUERY_EVERY = 10, 20
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = pack_by_retrieval(
        read_corpus_table(spark, data_dir, "documents"),
        recipe.load_bpe_vocabulary(tokenizer_dir),
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "likeness",
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard documents by id and return each one's shard, slot, and shard after one more shard is opened."""
    sharded = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), build_uniform_layout(SHARDS)
    )
    text_bytes = sanitize_text("text").cast("binary")
    manifest = sharded.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        compute_placement("doc_id", build_uniform_layout(SHARDS + 1))["shard"].alias(
            "grown_shard"
        ),
        "region",
        "rack",
    )
    with_slots = assign_slots(stored(manifest), ["doc_id", "text_crc32"])
    return with_slots.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 20th embedding's 10 nearest neighbours by sign-code Hamming distance, including self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = stored(
        embeddings.select(
            col("vec_id").alias("id"), sign_code("embedding").alias("code")
        )
    )
    neighbours = find_nearest_codes(
        codes, codes.filter(col("id") % QUERY_EVERY == 0), NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    mix = recipe.plan_word_mix(read_corpus_table(spark, data_dir, "documents"))
    copies = array_size("drawn_for").alias("copies")
    sampled = mix.with_draws().select(
        "doc_id", word_count("text").alias("size"), copies, col("source").cast("string")
    )
    report = prepare_lookup(
        mix.report.withColumnRenamed("source", "name"), zeroifnull(octet_length("name"))
    )
    return sampled.join(report, col("source").eqNullSafe(col("name"))).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its component, and whether it is kept."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings")).members


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate component."""
    components = simhash_components(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the matching rule from `URL_RULES`. Unmatched pages are allowed."""
    structs = (
        make_struct(host=lit(host), path=lit(path), verdict=lit(verdict))
        for host, path, verdict in URL_RULES
    )
    rules = spark.range(1, numPartitions=1).select(explode_records(*structs))
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        recipe.train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", recipe.held_out().alias("held_out"), "score", "predicted"
    )
