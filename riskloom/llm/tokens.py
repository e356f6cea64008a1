"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.batches import Words, sizes_to_offsets, slice_batches

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Token ids are passed between operators serialized as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

_SLICE_BYTES = 1 << 22
_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 512
_SEPARATOR = "\n"

# Latin-1 letters, and a probe text that exercises those letters, punctuation and whitespace.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = " ".join(
    [
        " One  two's\t3,\n45\r\nété\x0b-\x0c-",
        _LETTERS,
        *(f"End{m}{m}" for m in string.punctuation),
    ]
)

# The concatenated token ids of a batch of texts, and the offsets that delimit each text.
_Encoded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is shipped to executors, and its end-of-document id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: str | None = None, end_id: int = END_ID) -> "Vocabulary":
        """Load a tokenizer file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        return cls(file.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the largest token id that can appear in an encoded document."""
        return max(self.end_id, *self._tokenizer().get_vocab().values())

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with the token ids of its ``text`` column and per-row offsets.

        The only special token added is ``end_id``, so an empty text encodes to just that id.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = _select_encoder(self._tokenizer())
        eos = np.array([self.end_id], ID_TYPE)
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = encode(batch["text"])
            parts = [
                part
                for start, stop in pairwise(offsets)
                for part in (ids[start:stop], eos)
            ]
            yield batch, np.concatenate(parts, dtype=ID_TYPE), offsets + np.arange(
                len(offsets)
            )

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _select_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], _Encoded]:
    """Use word-level encoding if it matches the tokenizer on the probe, else full-text encoding."""
    encode_by_text = partial(_encode_full_texts, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    encode_by_word = _WordEncoder(tokenizer).encode
    return (
        encode_by_word
        if np.array_equal(encode_by_word(probe)[0], encode_by_text(probe)[0])
        else encode_by_text
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> _Encoded:
    encoded = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        for text in texts.to_pylist()
    ]
    return np.concatenate([np.empty(0, np.uint32), *encoded]), sizes_to_offsets(
        list(map(len, encoded))
    )


class _WordEncoder:
    """Word-level encoder for tokenizers that ignore case and whitespace and split off punctuation.

    Most words are Latin letters with optional trailing punctuation. The letters need no splitting
    or normalization beyond lowercasing, so they are batched directly to the tokenizer's model.
    Everything else uses the full tokenizer. Both paths cache the ids of each distinct part.
    """

    def __init__(self, tokenizer: Tokenizer):
        bare = Tokenizer(tokenizer.model)
        bare.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        bare.add_special_tokens([_SEPARATOR])
        self.stems = _WordCache(partial(_encode_stems, bare))
        self.rests = _WordCache(partial(_encode_full_texts, tokenizer))

    def encode(self, texts: pa.Array) -> _Encoded:
        words = Words.of(texts)
        distinct_words = words.vocabulary.cast(pa.string())
        suffixes = pc.utf8_ltrim(distinct_words, _LETTERS)
        is_simple = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        stems = pc.if_else(
            is_simple, pc.ascii_rtrim(distinct_words, string.punctuation), ""
        )
        remainders = pc.if_else(is_simple, suffixes, distinct_words)
        part_tokens = self.stems.ids_of(pc.utf8_lower(stems)), self.rests.ids_of(
            remainders
        )
        interleaved = pa.concat_arrays(part_tokens).take(
            np.arange(2 * len(stems)).reshape(2, -1).ravel("F")
        )
        word_tokens = pa.ListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )
        encoded = word_tokens.take(words.codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)


def _encode_stems(bare: Tokenizer, stems: pa.Array) -> _Encoded:
    batch_offsets = pa.array(
        [*range(0, len(stems), _WORDS_PER_CALL), len(stems)], pa.int32()
    )
    batches = pa.ListArray.from_arrays(
        batch_offsets, pc.binary_join_element_wise(stems, "", _SEPARATOR)
    )
    ids, _ = _encode_full_texts(bare, pc.binary_join(batches, ""))
    is_separator = ids == bare.token_to_id(_SEPARATOR)
    return ids[~is_separator], np.append(
        0, np.flatnonzero(is_separator) - np.arange(len(stems))
    )


class _WordCache:
    """Cache of token ids by word. When full, it evicts the newer half, which tends to be rarer."""

    def __init__(self, encode: Callable[[pa.Array], _Encoded]):
        self.encode = encode
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self.words) > _REMEMBERED_WORDS:
            retained = slice(_REMEMBERED_WORDS // 2)
            self.words, self.ids = self.words[retained], self.ids[retained]
        requested = words.dictionary_encode()
        match_idx = (
            pc.index_in(self.words, value_set=requested.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(requested.dictionary), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)

        misses = requested.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(misses))
        ids, offsets = self.encode(misses)
        new_ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
        self.words = pa.concat_arrays([self.words, misses])
        self.ids = pa.concat_arrays([self.ids, new_ids])
        return self.ids.take(cache_idx[requested.indices.to_numpy()])
