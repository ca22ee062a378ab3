"""Text statistics used by the quality rules and the weak labellers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from plantlake.llm.columns import apply_text_udf
from plantlake.llm.words import Words

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?"

# The most frequent function words of each language.
STOP_WORDS = {
    "de": "das den der die ein für ist mit nicht und von zu",
    "en": "a and as for in is it of on that the to was with",
    "es": "con de el en es la los no para por que se y",
    "fr": "dans de des du en est et la le les pour que un",
}

SIGNALS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_upper_words bigint, n_stop_words bigint, n_sentences bigint"
)


def text_signals(text: Column | str = "text") -> Column:
    """Return a struct of counts over the full text. Words are split on ASCII whitespace.

    ``word_chars``      code points in words
    ``n_symbols``       characters in ``SYMBOLS``
    ``n_lines``         non-blank lines; ``n_dup_lines`` of them duplicate an earlier line
    ``n_repeat_words``  words in a repeated trigram, including its first occurrence
    ``n_upper_words``   words whose letters are all uppercase
    ``n_sentences``     words that end in one of ``SENTENCE_ENDS``

    All counts are 0 for null or empty text.
    """
    return apply_text_udf(_count_signals, SIGNALS_SCHEMA, text)


def in_repeated_trigram(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    starts = words.window_starts(3)
    bigram_ids = _factorize(word_ids[starts] * len(words) + word_ids[starts + 1])
    trigram_keys = bigram_ids * len(words) + word_ids[starts + 2]
    doc_trigram_ids = _factorize(
        trigram_keys * len(words.counts) + words.owners()[starts]
    )
    repeated_starts = starts[np.bincount(doc_trigram_ids)[doc_trigram_ids] > 1]
    mask = np.zeros(len(words), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _count_signals(texts: Sequence[bytes]) -> pa.StructArray:
    words = Words(texts)
    word_ids, vocab = words.numbered()
    lines_per_doc = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    last_bytes = np.frombuffer(words.spaced, np.uint8)[words.offsets[1:] - 2]
    stop_words = pa.array(" ".join(STOP_WORDS.values()).split(), vocab.type)

    def sum_per_doc(vocab_values: pa.Array) -> np.ndarray:
        return words.total(vocab_values.to_numpy(zero_copy_only=False)[word_ids])

    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_doc(pc.utf8_length(vocab)),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": words.total(in_repeated_trigram(words, word_ids)),
        "n_upper_words": sum_per_doc(pc.utf8_is_upper(vocab)),
        "n_stop_words": sum_per_doc(pc.is_in(vocab, stop_words)),
        "n_sentences": words.total(
            np.isin(last_bytes, list(SENTENCE_ENDS), kind="sort")
        ),
    }
    columns = [pa.array(values, pa.int64()) for values in counts.values()]
    return pa.StructArray.from_arrays(columns, list(counts))


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense zero-based integer codes; equal keys get the same code."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
