"""Broadcast a ``tokenizers`` file to the executors and tokenize each distinct word once."""

import os
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from lossbook.llm.memory import release_memory
from lossbook.llm.words import WordCache, EncodedTexts, lengths_to_offsets, split_words
from lossbook.sources.filesystem import SharedPath

DEFAULT_FILE = "word_bpe_49k.json"

_WORDS_PER_CALL = 500

Worker = TypeVar("Worker")


def distribute_tokenizer(
    spark: SparkSession, path: str | None, factory: Callable[[str], Worker]
) -> Callable[[], Worker]:
    """Broadcast a tokenizer file and return a task-side getter for ``factory(file_content)``.

    ``path`` is a local file or a URI that Spark can read; it defaults to ``DEFAULT_FILE`` under
    ``TOKENIZER_DIR``. The instance is built lazily and cached on the broadcast value, so the tasks
    of one job share it and its internal caches within each Python worker.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    broadcast = spark.sparkContext.broadcast(
        {"file": SharedPath(spark, uri).read_text()}
    )

    def get_or_create() -> Worker:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["file"])
            release_memory()
        return broadcast.value["built"]

    return get_or_create


def load(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer discards whitespace, so words can be encoded independently."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    sample_text = " one two,\tit's\n\n3\v4\f.\r. "
    return encode(sample_text) == [
        token for word in sample_text.split() for token in encode(word)
    ]


def unsplit(texts: pa.Array) -> EncodedTexts:
    """Dictionary-encode each text as a single word, for whitespace-sensitive tokenizers."""
    encoded = texts.dictionary_encode()
    return EncodedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.arange(len(texts) + 1)
    )


class Encoder:
    """Encodes texts to the same token ids as the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = load(tokenizer_json)
        if drops_white_space(self._tokenizer):
            # Words never contain a newline, so it can serve as a special token that delimits them.
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
            self._split, self._ids_of = split_words, WordCache(self._encode_words)
        else:
            self._split, self._ids_of = unsplit, WordCache(self._encode_texts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets where each text starts."""
        words = self._split(texts)
        ids = self._ids_of(words.vocabulary).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_texts(self, texts: list[str]) -> pa.Array:
        return pa.array(map(self._ids, texts), pa.list_(pa.uint32()))

    def _encode_words(self, words: list[str]) -> pa.Array:
        id_batches = [
            np.array(
                self._ids("\n".join(words[i : i + _WORDS_PER_CALL]) + "\n"), np.uint32
            )
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *id_batches])
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        lengths = np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), ids[~is_delimiter]
        )
