"""Encode text as token ids using a pretrained tokenizer from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewarden.llm.batches import from_byte_buffers, to_byte_buffers

ID_BYTES = 4

_CACHE_BYTES = 32 * 2**20
_SEGMENT_BATCH_SIZE = 2_000

# An optional space, then UTF-8 Latin letters: ASCII, or U+00C0 to U+00FF except the multiplication
# and division signs.
_SINGLE_WORD_PATTERN = r"\A ?(?:[A-Za-z]|\xC3[^\x97\xB7])+\z"

# An added token that is not a word and contains no split points.
_UNSPLITTABLE_MARKER_PATTERN = re.compile(r"[<\[][^\s.,]*")

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = np.isin(np.arange(256), [*range(0x21), *range(0x7F, 0xA1), 0xAD])
_BYTE_TO_UNICODE = np.where(
    _UNPRINTABLE, 0xFF + _UNPRINTABLE.cumsum(), np.arange(256)
).astype("<u2")


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer file from `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Caching encoder that returns the same ids as the tokenizer, without adding special tokens.

    A plain byte-level tokenizer never merges across certain boundaries, such as the end of a word.
    Texts are split at those boundaries, and each distinct segment is encoded once and cached. Other
    tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Import lazily so the other operators work when the package is not installed.
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _is_plain_byte_level(json.loads(tokenizer_json))
        self._known = pa.schema(
            {"stretch": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text, which is 0 for nulls."""
        data, offsets = to_byte_buffers(texts)
        is_split_point = (
            _find_safe_split_points(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, dtype=bool)
        )
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)

        segments = pc.dictionary_encode(from_byte_buffers(data, split_points))
        ids, id_offsets = to_byte_buffers(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view("<u4"),
            np.diff(id_offsets[np.searchsorted(split_points, offsets)]) // ID_BYTES,
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        if self._known.nbytes > _CACHE_BYTES:
            self._known = self._known.schema.empty_table()
        # Use the segments as the value set to avoid building a hash table over the whole cache.
        cache_hits = self._known.filter(pc.is_in(self._known["stretch"], segments))
        cache_misses = segments.filter(
            pc.invert(pc.is_in(segments, cache_hits["stretch"]))
        )
        is_word = pc.and_(
            pc.match_substring_regex(cache_misses, _SINGLE_WORD_PATTERN),
            self._cuts_words,
        )
        tables = [self._known.schema.empty_table()]
        for group, encode in (
            (cache_misses.filter(is_word), self._encode_words),
            (cache_misses.filter(pc.invert(is_word)), self._encode_texts),
        ):
            for start in range(0, len(group), _SEGMENT_BATCH_SIZE):
                batch = group.slice(start, _SEGMENT_BATCH_SIZE)
                ids, token_counts = encode(batch)
                packed_ids = from_byte_buffers(
                    ids.view(np.uint8), np.r_[0, token_counts.cumsum()] * ID_BYTES
                )
                tables.append(pa.table({"stretch": batch, "ids": packed_ids}))
        new_entries = pa.concat_tables(tables).combine_chunks()
        self._known, lookup = (
            pa.concat_tables([cached, new_entries])
            for cached in (self._known, cache_hits)
        )
        return (
            lookup["ids"]
            .take(pc.index_in(segments, lookup["stretch"]))
            .combine_chunks()
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode single words directly with the model, skipping most of the tokenizer overhead."""
        data, offsets = to_byte_buffers(words)
        utf16_bytes = np.insert(
            _BYTE_TO_UNICODE[data], offsets[1:-1], ord(" ")
        ).tobytes()
        tokens_per_word = list(
            map(
                self._tokenizer.model.tokenize,
                utf16_bytes.decode("utf-16-le").split(" "),
            )
        )
        ids = map(attrgetter("id"), chain.from_iterable(tokens_per_word))
        return np.fromiter(ids, "<u4"), np.fromiter(map(len, tokens_per_word), np.int64)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids_per_text = [encoding.ids for encoding in encodings]
        ids = chain.from_iterable(ids_per_text)
        return np.fromiter(ids, "<u4"), np.fromiter(map(len, ids_per_text), np.int64)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)`, set where a split leaves tokens unchanged."""
    # No two-byte UTF-8 whitespace character has a lead byte of 0xC3 or higher.
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    is_newline = data == ord("\n")

    is_split_point = np.zeros(len(data) + 1, dtype=bool)
    is_split_point[1:-1] = is_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_split_point[1:-1] |= (
        is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    )
    is_split_point[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_split_point


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            not _UNSPLITTABLE_MARKER_PATTERN.fullmatch(token["content"])
            or token["lstrip"]
            or token["rstrip"]
            for token in config.get("added_tokens", ())
        )
    )
