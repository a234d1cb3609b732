import math
import os
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm import queries, recipe, tokens
from skytally.llm.bm25 import InvertedIndex, TermStatistics
from skytally.llm.lexicon import Lexicon
from skytally.llm.packing import (
    SHARD_SHIFT,
    _rank_candidates,
    assemble_sequences,
    pack_by_retrieval,
)
from skytally.llm.tokens import TRAILING_PUNCTUATION, PLAIN_LETTERS, Vocabulary
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_corpus_views,
    generate_words,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return recipe.load_bpe_vocabulary()


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def group_pieces(pieces, key_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


def unpack_token_ids(pieces):
    return np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()


def encode_texts(vocabulary, texts):
    batches = vocabulary.encode(iter([pa.array(texts, pa.string())]))
    return [
        np.frombuffer(ids, vocabulary.id_type).tolist()
        for batch in batches
        for ids in batch.to_pylist()
    ]


EDGE_CASE_STRINGS = st.sampled_from(
    [
        " ",
        "\n",
        "\t\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "́",
        "'s",
        "Σ",
        "İ",
        "ab",
        "<|endoftext|>",
    ]
)


@settings(max_examples=10, deadline=None)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_STRINGS | st.text(max_size=5)).map("".join),
        min_size=30,
        max_size=60,
    )
)
def test_word_by_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    assert encode_texts(vocabulary, texts) == [plain_ids(text) for text in texts]


def test_plain_letter_encoding_matches_full_tokenizer(vocabulary, plain_ids):
    rng = random.Random(0)
    words = [f"{letter}a{letter}" for letter in PLAIN_LETTERS]
    words += ["".join(rng.choices(PLAIN_LETTERS, k=3)) for _ in range(3000)]
    texts = [
        word
        + rng.choice(
            ["", "..", "$%!", "'s", ".'", "<|endoftext|>", *TRAILING_PUNCTUATION]
        )
        for word in words
    ]
    assert encode_texts(vocabulary, texts) == [plain_ids(text) for text in texts]


def test_tokenized_words_are_cached_across_batches(vocabulary, plain_ids, monkeypatch):
    tokenized_words = []
    by_model = tokens._Encoder._by_model
    monkeypatch.setattr(
        tokens._Encoder,
        "_by_model",
        lambda self, words: tokenized_words.extend(words.to_pylist())
        or by_model(self, words),
    )
    texts = [generate_text(generate_words(200, 0), 300, seed) for seed in range(4)]
    batches = vocabulary.encode(pa.array([text]) for text in texts)
    actual = [
        np.frombuffer(ids, vocabulary.id_type).tolist()
        for batch in batches
        for ids in batch.to_pylist()
    ]
    assert actual == [plain_ids(text) for text in texts]
    assert sorted(tokenized_words) == sorted(set(" ".join(texts).split()))


@pytest.mark.parametrize("capacity", [1, 64, 4096])
def test_lexicon_distinguishes_similar_words_at_any_load_factor(capacity):
    rng = random.Random(capacity)
    lexicon = Lexicon(np.dtype("u1"), capacity)
    words = [
        "a" * size + suffix
        for size in range(20)
        for suffix in ("", "\0", "\0\0", "b", "é", "\x10", "\x11")
    ]
    for _ in range(100):
        texts = [
            " ".join(rng.choices(words, k=rng.randrange(12)))
            for _ in range(rng.randrange(5))
        ]
        chunks = lexicon.encode(
            pa.array(texts, pa.string()), lambda new_words: new_words.cast(pa.binary())
        )
        actual = [
            text_ids.tobytes()
            for ids, lengths in chunks
            for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [text.replace(" ", "").encode() for text in texts]


@pytest.mark.parametrize("distinct", [1, 5, 200])
def test_candidates_are_ranked_by_score_with_duplicates_last(distinct):
    rng = np.random.default_rng(distinct)
    text_keys = rng.integers(distinct, size=100)
    scores = rng.integers(9, size=100) / 2
    candidates = np.arange(1, 100)
    by_score = sorted(candidates, key=lambda doc: -scores[doc])
    duplicates = [
        doc
        for rank, doc in enumerate(by_score)
        if text_keys[doc] in text_keys[[0, *by_score[:rank]]]
    ]
    expected = [doc for doc in by_score if doc not in duplicates] + duplicates
    assert (
        list(_rank_candidates(candidates, scores[candidates], text_keys, seed=0))
        == expected
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    byte_vocabulary = Vocabulary.from_file(path, end_id=70_000)
    texts = ["two  spaces\n\nand lines ", ""]
    assert encode_texts(byte_vocabulary, texts) == [
        [*Tokenizer.from_file(path).encode(text).ids, 70_000] for text in texts
    ]


def test_index_computes_bm25_with_corpus_wide_statistics(spark):
    corpus = [[1, 2, 2, 3], [2, 4], [3, 3, 3, 5, 1, 6], [7], [1, 7, 7]]
    corpus_df = spark.createDataFrame(
        [(np.array(ids, "<u2").tobytes(),) for ids in corpus], "ids binary"
    )
    statistics = TermStatistics.of(corpus_df, len(corpus), 8, np.dtype("<u2"))
    shard = corpus[:4]
    index = InvertedIndex(
        np.concatenate(shard), np.array([len(ids) for ids in shard]), statistics
    )

    def score_term(term, ids):
        doc_freq = sum(term in document for document in corpus)
        length_norm = 1.2 * (0.25 + 0.75 * len(ids) / (16 / 5))
        return (
            math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
            * ids.count(term)
            * 2.2
            / (ids.count(term) + length_norm)
        )

    assert index.likeness(0, 32) == pytest.approx(
        [sum(score_term(term, ids) for term in (1, 2, 3)) for ids in shard]
    )
    assert index.likeness(0, 1) == pytest.approx([score_term(2, ids) for ids in shard])


def test_packs_each_token_once_and_spreads_duplicates_across_shards(
    spark, as_if_large, vocabulary, plain_ids
):
    words = generate_words(300, 0)
    rows = [(doc_id, generate_text(words, doc_id, doc_id)) for doc_id in range(60)]
    rows += [
        (100, None),
        (101, " \n"),
        (None, "no id"),
        (102, generate_text(words, 5000, 1)),
        *[(103, "a repeated row")] * 200,
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS ids", "2 AS shard", "3 AS `start.x`"
    )
    packed = pack_by_retrieval(documents, vocabulary, window=64, shard_tokens=8000)
    pieces = packed.collect()

    occurrences = group_pieces(pieces, "occurrence", "start").values()
    reassembled = [
        (group[0].doc_id, group[0].doc_tokens, *unpack_token_ids(group))
        for group in occurrences
    ]
    assert Counter(reassembled) == Counter(
        (doc_id, len(ids := plain_ids(text)), *ids) for doc_id, text in rows
    )
    sequences = group_pieces(pieces, "sequence_id", "offset")
    shards = {sequence_id >> SHARD_SHIFT for sequence_id in sequences}
    lengths = [len(unpack_token_ids(group)) for group in sequences.values()]
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= len(shards)
    assert (
        max(
            Counter(
                piece.sequence_id >> SHARD_SHIFT
                for piece in pieces
                if piece.doc_id == 103
            ).values()
        )
        < 60
    )

    for row in assemble_sequences(packed, pad_id=9, window=64).collect():
        group = sequences.pop(row.sequence_id)
        assert (unpack_token_ids([row]), row.lengths) == (
            (unpack_token_ids(group) + [9] * 64)[:64],
            [piece.length for piece in group],
        )
    assert not sequences


def test_windows_group_by_topic_and_avoid_duplicates(spark, vocabulary):
    topics = [generate_words(12, topic) for topic in range(8)]
    rows = [
        (doc_id, generate_text(topics[doc_id % 8], 12, doc_id)) for doc_id in range(400)
    ]
    documents = spark.createDataFrame(rows + rows[:40], DOCUMENTS_SCHEMA)
    pieces = pack_by_retrieval(
        documents, replace(vocabulary, word_by_word=False), window=128
    ).collect()

    windows = [
        [piece.doc_id for piece in group]
        for group in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert sum(
        len({doc_id % 8 for doc_id in window}) == 1 for window in windows
    ) > 0.85 * len(windows)
    assert sum(len(set(window)) < len(window) for window in windows) <= 1


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert (
        pack_by_retrieval(
            spark.createDataFrame([], DOCUMENTS_SCHEMA), vocabulary
        ).collect()
        == []
    )


def test_sample_documents_are_packed_with_correct_checksums(
    spark, sample_dir, plain_ids
):
    texts = (
        create_corpus_views(sample_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    tokens_by_doc = {doc_id: plain_ids(text) for doc_id, text in texts}
    pieces = queries.retrieval_packing(spark, sample_dir).collect()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())
    end_offsets = {
        doc_id: group[-1].start + group[-1].length
        for doc_id, group in group_pieces(pieces, "doc_id", "start").items()
    }
    assert end_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert len(group_pieces(pieces, "sequence_id", "offset")) == math.ceil(
        sum(end_offsets.values()) / 4096
    )
