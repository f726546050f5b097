"""Tokenization with a pretrained vocabulary, encoding each distinct word only once per batch of texts."""

import os
from array import array
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from starcast.functions.columns import ColumnOrName
from starcast.llm.tasks import map_batches, split_by_bytes

ID_LIST_TYPE = pa.list_(pa.int32())
ID_BYTES = 4

_SPLIT_BYTES = 2 << 20
_TEXTS_PER_CALL = 256
# The stem must end in a Latin-1 letter: some other letters normalise to a mark that would merge with the punctuation.
_STEM_AND_PUNCTUATION = r"^(\pL*[A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?]+)$"
# Used to check whether a tokenizer gives the same ids when lowercased words and punctuation are encoded separately.
_PROBE_TEXT = "It's  3.5\tCafé's, no!?\n\n (x) -- \u0301a ΟΔΟΣ. <|endoftext|> 12 \r\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_by_part(
    texts: pa.StringArray,
    split: Callable[[pa.StringArray], pa.ListArray],
    encode: Callable[[pa.StringArray], pa.ListArray],
) -> pa.ListArray:
    """Split each text into parts and return their concatenated token ids. Each distinct part is encoded only once.

    To limit memory use, texts are split one chunk at a time and each chunk is kept only in dictionary-encoded form.
    """
    chunks = [
        (parts.offsets.to_numpy().copy(), pc.dictionary_encode(parts.values))
        for parts in map(split, split_by_bytes(texts, _SPLIT_BYTES))
    ]
    distinct_parts = pc.dictionary_encode(
        pa.concat_arrays([parts.dictionary for _, parts in chunks])
    )
    pa.default_memory_pool().release_unused()
    ids = encode(distinct_parts.dictionary)
    indices = distinct_parts.indices
    output_ids = array("i")
    output_offsets = array("i", [0])
    for offsets, parts in chunks:
        part_ids = ids.take(indices.take(parts.indices))
        output_offsets.extend(
            len(output_ids) + part_ids.offsets.to_numpy()[offsets[1:]]
        )
        output_ids.frombytes(part_ids.values.to_numpy().tobytes())
        indices = indices[len(parts.dictionary) :]
    return pa.ListArray.from_arrays(np.asarray(output_offsets), np.asarray(output_ids))


def _encode_in_batches(
    texts: pa.StringArray, encode: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    chunks = [
        encode(texts[start : start + _TEXTS_PER_CALL])
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    ]
    return pa.chunked_array(chunks, ID_LIST_TYPE).combine_chunks()


def _split_trailing_punctuation(words: pa.StringArray) -> pa.ListArray:
    return pc.split_pattern(
        pc.replace_substring_regex(words, _STEM_AND_PUNCTUATION, r"\1 \2"), " "
    )


class _Encoder:
    """Per-task tokenizer. Encodes word by word if the tokenizer marks word ends and ignores case and whitespace."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocab.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    @cached_property
    def _works_by_word(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return self._ends_word.any() and self._by_word(probe).equals(self._each(probe))

    def _each(self, texts: pa.StringArray) -> pa.ListArray:
        def encode(batch: pa.StringArray) -> pa.ListArray:
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

        return _encode_in_batches(texts, encode)

    def _as_one_text(self, words: pa.StringArray) -> pa.ListArray:
        """Encode the words as one string and split the ids after each end-of-word token.

        This requires one such token per word, so it falls back to encoding words separately if the counts differ.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words.to_numpy(False))], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        offsets = np.flatnonzero(np.append(True, self._ends_word[ids])).astype(np.int32)
        return (
            pa.ListArray.from_arrays(offsets, ids)
            if len(offsets) == len(words) + 1
            else self._each(words)
        )

    def _stems_and_rests(self, parts: pa.StringArray) -> pa.ListArray:
        is_stem = pc.utf8_is_alpha(parts)
        stems = pc.dictionary_encode(pc.ascii_lower(parts.filter(is_stem)))
        stem_ids = _encode_in_batches(stems.dictionary, self._as_one_text).take(
            stems.indices
        )
        combined_ids = pa.concat_arrays(
            [self._each(parts.filter(pc.invert(is_stem))), stem_ids]
        )
        return combined_ids.take(pc.subtract(pc.rank(is_stem, tiebreaker="first"), 1))

    def _by_word(self, texts: pa.StringArray) -> pa.ListArray:
        encode_words = partial(
            encode_by_part,
            split=_split_trailing_punctuation,
            encode=self._stems_and_rests,
        )
        return encode_by_part(texts, pc.ascii_split_whitespace, encode_words)

    def __call__(self, texts: pa.StringArray) -> pa.BinaryArray:
        id_lists = self._by_word(texts) if self._works_by_word else self._each(texts)
        offsets = id_lists.offsets.to_numpy() * ID_BYTES
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.Array.from_buffers(
            pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


def token_ids(text: ColumnOrName, tokenizer_path: str) -> Column:
    """Tokenize each text into packed little-endian uint32 ids, without truncating or adding special tokens.

    Null texts yield no ids. The ``tokenizers`` JSON file is read on the driver and serialised with the UDF.
    """
    return map_batches(
        text, _Encoder(Path(tokenizer_path).read_text(encoding="utf-8")), pa.binary()
    )
