"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Token ids are serialized to binary with this dtype; read with ``np.frombuffer(ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 64 << 20

# Target text size per encode call, to amortize the full scan of the word cache on each call.
BYTES_PER_CALL = 8 << 20

_IDS_ARROW_TYPE = pa.list_(pa.uint32())
_CACHE_ENTRY_SCHEMA = pa.schema({"word": pa.string(), "ids": _IDS_ARROW_TYPE})
_MAX_CHUNKS = 1024
_TEXTS_PER_REQUEST = 256
_WHITESPACE_PROBE = (
    " It's  A\ttest ,\n\n12 3\v(x) \f-- \r\n\u00e9 \u0301e 's \u4e2d \u6587 . "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._definition = spark.sparkContext.broadcast(definition)
        self._end = np.array(end_id, ID_TYPE).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each text."""
        ids = _get_worker_tokenizer(self._definition.value).encode(texts)
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_pylist()
        return [
            values[start:end].tobytes() + self._end for start, end in pairwise(offsets)
        ]


class CachingTokenizer:
    """Wraps a tokenizer and caches token ids per word when that does not change the output.

    If a tokenizer discards whitespace, a text's encoding is the concatenation of its words'
    encodings. Most words in a corpus repeat, so a cache lookup is several times faster than
    re-encoding them.
    """

    def __init__(self, definition: str, max_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_bytes = max_bytes
        self._entries = _CACHE_ENTRY_SCHEMA.empty_table()
        self.encodes_by_word = self._drops_white_space()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self.encodes_by_word:
            return self._ask_library(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if (
            self._entries.nbytes > self._max_bytes
            or self._entries["ids"].num_chunks > _MAX_CHUNKS
        ):
            self._entries = _CACHE_ENTRY_SCHEMA.empty_table()
        # Build the hash table from the requested words, which are far fewer than the cached ones.
        match_indices = pc.index_in(self._entries["word"], value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = self._entries["ids"].filter(match_indices.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._ask_library(new_words)
        # Append new entries as a separate chunk to avoid copying the existing ones.
        new_entries = pa.table([new_words, new_ids], schema=_CACHE_ENTRY_SCHEMA)
        self._entries = pa.concat_tables([self._entries, new_entries])
        input_order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(input_order)

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _IDS_ARROW_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_REQUEST):
            batch = texts.slice(start, _TEXTS_PER_REQUEST).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _IDS_ARROW_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _drops_white_space(self) -> bool:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(token.split() != [token] for token in added):
            return False
        ids = self._ask_library(
            pa.array([_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()])
        )
        return ids[:1].flatten() == ids[1:].flatten()


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> CachingTokenizer:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)
