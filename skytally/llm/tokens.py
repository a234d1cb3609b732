"""Encode text as token ids using a `tokenizers` vocabulary file."""

import os
import string
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from skytally.functions.columns import ColumnOrName
from skytally.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    slice_by_text_bytes,
    unpack_lists,
)
from skytally.llm.frames import sanitize_text
from skytally.llm.lexicon import Encoded, Lexicon
from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TEXT_CHUNK_BYTES = 1 << 26
WORDS_PER_BATCH = 1 << 16
# Latin, Greek and Cyrillic letters that normalise to a single letter regardless of context.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if letter.lower().isalpha() and unicodedata.is_normalized("NFC", letter)
)
# A run of these after a word forms one pre-token. The apostrophe is excluded because it may start a suffix.
TRAILING_PUNCTUATION = string.punctuation.replace("'", "")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialised with each task, so only the driver needs the file.

    Set `word_by_word` only if the tokenizer drops whitespace, normalises per character and treats each run of letters
    or of punctuation as one pre-token. Each distinct pre-token is then encoded only once, which is many times faster.
    """

    definition: str
    size: int
    end_id: int
    word_by_word: bool

    @classmethod
    def from_file(
        cls, path: str, end_id: int, word_by_word: bool = False
    ) -> "Vocabulary":
        definition = Path(path).read_text(encoding="utf-8")
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, size, end_id, word_by_word)

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode each text as its token ids followed by `end_id`, packed as the bytes of an `id_type` array."""
        return _Encoder(self).encode(batches)


def token_ids(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode the full text in the binary format of `Vocabulary.encode`. Null is treated as an empty string."""
    # A Python worker reuses its copy of a broadcast variable across tasks, which preserves the encoder's word cache.
    worker_cache = SparkSession.active().sparkContext.broadcast({})

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = _Encoder(vocabulary)
        return worker_cache.value["encoder"].encode(batches)

    return arrow_udf(encode_batches, "binary")(sanitize_text(text))


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Cache both raw words and the normalised pre-tokens that many of them share.
        self._words = Lexicon(vocabulary.id_type)
        self._pieces = Lexicon(vocabulary.id_type)

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = self.by_word if self._vocabulary.word_by_word else self.by_text
        for texts in batches:
            for chunk in slice_by_text_bytes(texts, TEXT_CHUNK_BYTES):
                for ids, lengths in encode(texts[chunk]):
                    yield self._packed(
                        np.insert(
                            ids,
                            lengths_to_offsets(lengths)[1:],
                            self._vocabulary.end_id,
                        ),
                        lengths + 1,
                    )

    def by_text(self, texts: pa.Array) -> Iterator[Encoded]:
        encode = self._tokenizer.encode_batch_fast
        yield _flatten_token_ids(
            encode([text.as_py()], add_special_tokens=False)[0].ids for text in texts
        )

    def by_word(self, texts: pa.Array) -> Iterator[Encoded]:
        return self._words.encode(texts, self._of_words)

    def _of_words(self, words: pa.Array) -> pa.Array:
        stems = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
        # Encode ASCII words separately from accented ones, because `str.translate` is much faster on pure ASCII.
        categories = 2 * np.asarray(pc.ascii_is_alpha(stems)).astype(np.int8)
        categories[categories == 0] = np.asarray(
            pc.match_substring_regex(
                stems.filter(categories == 0), f"^[{PLAIN_LETTERS}]+$"
            )
        )
        encoders = (self.by_text, self._by_model, self._by_model)
        encoded_groups = [
            self._packed(*encoded)
            for category, encode in enumerate(encoders)
            for encoded in encode(words.filter(categories == category))
        ]
        return pa.concat_arrays(encoded_groups).take(
            pc.rank(pa.array(categories), tiebreaker="first").to_numpy() - 1
        )

    def _by_model(self, plain_words: pa.Array) -> Iterator[Encoded]:
        """Encode plain words with the model directly, skipping the offset tracking that dominates tokenizer runtime."""
        stems = pc.ascii_rtrim(plain_words, TRAILING_PUNCTUATION)
        punctuation = pc.utf8_ltrim(plain_words, PLAIN_LETTERS)
        space, newline, empty = (
            pa.scalar(separator, stems.type) for separator in (" ", "\n", "")
        )
        line_bytes, _ = unpack_lists(
            pc.binary_join_element_wise(stems, space, punctuation, newline, empty),
            np.uint8,
        )
        normalised_text = pa.array(
            [line_bytes.tobytes().decode().translate(self._spellings)]
        )
        normalised_words = pc.ascii_rtrim(
            pc.split_pattern(normalised_text, "\n").flatten()[:-1], " "
        )
        return self._pieces.encode(normalised_words, self._of_pieces)

    def _of_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        ids = array("I")
        lengths = array("q")
        get_id = attrgetter("id")
        for start in range(0, len(pre_tokens), WORDS_PER_BATCH):
            # Unlike `to_pylist`, `to_numpy` avoids creating an Arrow scalar per element.
            batch = pre_tokens[start : start + WORDS_PER_BATCH].to_numpy(
                zero_copy_only=False
            )
            for tokens in map(self._tokenizer.model.tokenize, batch):
                ids.extend(map(get_id, tokens))
                lengths.append(len(tokens))
        return self._packed(np.asarray(ids), np.asarray(lengths))

    def _packed(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pack_lists(ids.astype(self._vocabulary.id_type, copy=False), lengths)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """A translation table from each character to the normalised form that the tokenizer's model receives."""
        normalise = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(character): pre_tokenize(normalise(character))[0][0]
            for character in PLAIN_LETTERS + TRAILING_PUNCTUATION
        }


def _flatten_token_ids(sequences: Iterable[list[int]]) -> Encoded:
    ids, lengths = array("I"), array("q")
    for sequence in sequences:
        ids.fromlist(sequence)
        lengths.append(len(sequence))
    return np.asarray(ids), np.asarray(lengths)
