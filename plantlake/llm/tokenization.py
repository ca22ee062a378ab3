"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import AddedToken, Tokenizer

from plantlake.llm.columns import text_or_empty
from plantlake.llm.words import chunk_by_bytes, lengths_to_offsets

# Each Python worker resets its word cache once the cached words exceed this many bytes.
MAX_REMEMBERED_BYTES = 32 << 20

_CHUNK_BYTES = 6 << 20
_BYTES_PER_CALL = 64 << 10
_WORDS_PER_SEQUENCE = 128


@dataclass(frozen=True)
class Tokens:
    """A DataFrame of ``doc_id`` and ``ids``, with token ids packed as binary in NumPy ``dtype``."""

    rows: DataFrame
    dtype: np.dtype


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike[str],
    end_id: int,
    by_word: bool = False,
) -> Tokens:
    """Encode each text without truncation or special tokens, and append ``end_id``.

    With ``by_word``, each worker caches token ids per word, which is several times faster. The
    output is identical provided the tokenizer drops whitespace and no token spans it.

    Null or empty text yields only ``end_id``. Rows are independent; other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(*Tokenizer.from_str(definition).get_vocab().values(), end_id)
    # Reserve one extra id in case the word separator token needs it.
    dtype = np.dtype("<u2" if max_id + 1 < 1 << 16 else "<u4")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    encode = partial(_encode_batches, broadcast_state, end_id, by_word, dtype)
    return Tokens(texts.mapInArrow(encode, "doc_id bigint, ids binary"), dtype)


def pack_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack ``ids`` into a binary array with one value per pair of consecutive ``bounds``."""
    offsets = pa.array(bounds * ids.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)]
    )


def _encode_batches(
    shared: Broadcast,
    end_id: int,
    by_word: bool,
    dtype: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers cache broadcast values, so an encoder stored in one is reused across tasks.
    state = shared.value
    if "encoder" not in state:
        state["encoder"] = (_WordEncoder if by_word else _Encoder)(
            state["definition"], dtype
        )
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES)
    ):
        ids, offsets = state["encoder"].encode(docs["text"])
        packed = pack_ids(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": docs["doc_id"], "ids": packed})
        pa.default_memory_pool().release_unused()


class _Encoder:
    def __init__(self, definition: str, dtype: np.dtype) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Each task gets one core, and every extra thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encoded.ids, self.dtype)
            for chunk in chunk_by_bytes(texts, _BYTES_PER_CALL)
            for encoded in encode(texts[chunk].to_pylist())
        ]
        return np.concatenate([np.zeros(0, self.dtype), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


class _WordEncoder(_Encoder):
    """Encoder that tokenizes only uncached words, batched with a separator token after each."""

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        super().__init__(definition, dtype)
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.known = self._entries(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        vocab = words.dictionary.cast(pa.string())
        vocab_idx = pc.index_in(self.known["word"], vocab)
        cache_hits = vocab_idx.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(vocab)), cache_hits)

        new_entries = self._entries(vocab.take(cache_misses))
        batch_entries = pa.concat_tables(
            [self.known.filter(vocab_idx.is_valid()), new_entries]
        )
        is_cache_full = self.known["word"].nbytes > MAX_REMEMBERED_BYTES
        self.known = (
            batch_entries
            if is_cache_full
            else pa.concat_tables([self.known, new_entries])
        )

        entry_idx = np.argsort(np.concatenate([cache_hits, cache_misses]))[
            words.indices.to_numpy()
        ]
        ids = batch_entries["ids"].combine_chunks().take(entry_idx)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _entries(self, words: pa.Array) -> pa.Table:
        offsets = [*range(0, len(words), _WORDS_PER_SEQUENCE), len(words)]
        groups = pa.ListArray.from_arrays(offsets, words)
        ids, _ = super().encode(
            pc.binary_join_element_wise(pc.binary_join(groups, "\n"), "", "\n")
        )
        is_separator = ids == self.tokenizer.token_to_id("\n")
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        ids_per_word = pa.ListArray.from_arrays(np.append(0, ends), ids[~is_separator])
        return pa.table({"word": words, "ids": ids_per_word})
