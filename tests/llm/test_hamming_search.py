import random

from skytally.llm import queries, statements
from skytally.llm.hamming_search import find_nearest_codes, sign_code
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql

CODES_SCHEMA = "id long, code binary"


def brute_force_knn(rows, query_rows, k):
    def hamming_distance(left, right):
        return (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()

    def get_distinct_valid_rows(input_rows):
        return {
            (code_id, code)
            for code_id, code in input_rows
            if code_id is not None and code
        }

    neighbours = []
    for query_id, query in get_distinct_valid_rows(query_rows):
        ranked = sorted(
            (hamming_distance(query, code), code_id)
            for code_id, code in get_distinct_valid_rows(rows)
            if len(code) == len(query)
        )
        neighbours += [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbours)


def test_search_is_exact_across_shards_with_ties_duplicates_and_invalid_rows(
    spark, as_if_large
):
    rng = random.Random(3)
    repeated_code = rng.randbytes(8)
    codes = [rng.randbytes(8) for _ in range(300)] + [repeated_code] * 200
    codes += [
        (int.from_bytes(repeated_code) ^ 1 << rng.randrange(64)).to_bytes(8)
        for _ in range(60)
    ]
    codes += [rng.randbytes(3) for _ in range(40)] + [
        b"\x00" * 4,
        b"\xff" * 4,
        None,
        b"",
    ]
    rng.shuffle(codes)
    rows = [*enumerate(codes), *enumerate(codes[:30]), (None, repeated_code)]
    query_rows = [
        row for row in rows if not row[0] or row[0] % 7 == 0 or len(row[1] or b"") < 8
    ] + [(900, b"\x01")]

    df = spark.createDataFrame(rows, CODES_SCHEMA).selectExpr(
        "*", "1 AS distance", "2 AS query"
    )
    result = find_nearest_codes(
        df,
        spark.createDataFrame(query_rows, CODES_SCHEMA),
        k=5,
        codes_per_shard=150,
        queries_per_block=40,
    )
    assert collect_sorted_rows(result) == brute_force_knn(rows, query_rows, 5)


def test_sign_code_packs_most_significant_bit_first(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), float("inf"), 2.0, -0.0, 3.0],),
        ([],),
        (None,),
    ]
    encoded = spark.createDataFrame(vectors, "vector array<float>").select(
        sign_code("vector").alias("code")
    )
    assert collect_sorted_rows(encoded, "hex(code)") == [(None,), ("",), ("8680",)]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_nearest_codes(
            spark.createDataFrame([], CODES_SCHEMA),
            spark.createDataFrame([(1, b"ab")], CODES_SCHEMA),
        ).collect()
        == []
    )
    assert (
        find_nearest_codes(
            spark.createDataFrame([], CODES_SCHEMA),
            spark.createDataFrame([], CODES_SCHEMA),
        ).collect()
        == []
    )


def test_nearest_sign_codes_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_sign_codes(spark, sample_dir),
        statements.NEAREST_SIGN_CODES,
        sample_dir,
    )
