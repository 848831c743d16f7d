"""Vectorised sentence splitting and word normalisation for batches of texts."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from spinmart.llm.arrays import sizes_to_offsets, to_binary_array
from spinmart.llm.tasks import chunk_by_size

MAX_SENTENCE_WORDS = 24
MAX_WORD_LENGTH = 32

_OTHER, _LETTER, _SPACE, _LINE_END, _STOP = range(5)
_MAX_LOOKUP_CODE_POINT = 0xFFFF
_CHUNK_CHARS = 1 << 18


@dataclass(frozen=True)
class Sentences:
    """A flat array of UTF-32 words, with each sentence's word offset and source text index."""

    words: pa.Array
    starts: np.ndarray
    texts: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at line breaks, and at ``.``, ``!`` or ``?`` before a space.

    Words are split on whitespace, lower-cased and stripped of non-letters, so ``I.d1-iot`` becomes
    ``idiot``. Three or more consecutive single letters are merged into one word. Overlong words and
    sentences are split rather than truncated. A text without letters yields no sentences.
    """
    lines = [(text or "").lower() + "\n" for text in texts.to_pylist()]
    chunks = chunk_by_size(
        np.array([len(line) for line in lines], np.int64), _CHUNK_CHARS
    )
    parts = [_split_lines(lines[chunk]) for chunk in chunks]
    return Sentences(
        pa.concat_arrays([part.words for part in parts]),
        sizes_to_offsets(np.concatenate([np.diff(part.starts) for part in parts])),
        np.concatenate(
            [part.texts + chunk.start for part, chunk in zip(parts, chunks)]
        ),
    )


def _split_lines(lines: list[str]) -> Sentences:
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    char_classes = _build_char_class_table()[
        np.minimum(code_points, _MAX_LOOKUP_CODE_POINT)
    ]
    ends_sentence = char_classes == _LINE_END
    ends_sentence[1:] |= (char_classes[1:] == _SPACE) & (char_classes[:-1] == _STOP)

    letter_pos = np.flatnonzero(char_classes == _LETTER)
    word_ids = np.cumsum(ends_sentence | (char_classes == _SPACE), dtype=np.int32)[
        letter_pos
    ]
    word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
    sentence_ids = np.cumsum(ends_sentence, dtype=np.int32)
    spelt_out = _is_spelt_out(
        word_starts, len(letter_pos), sentence_ids[letter_pos[word_starts]]
    )
    word_starts = _split_long_runs(
        word_starts[~spelt_out], len(letter_pos), MAX_WORD_LENGTH
    )

    word_pos = letter_pos[word_starts[:-1]]
    starts = np.flatnonzero(np.diff(sentence_ids[word_pos], prepend=-1))
    starts = _split_long_runs(starts, len(word_pos), MAX_SENTENCE_WORDS)
    text_ids = (
        np.searchsorted(
            sizes_to_offsets(list(map(len, lines))), word_pos[starts[:-1]], "right"
        )
        - 1
    )
    return Sentences(
        to_binary_array(code_points[letter_pos], word_starts), starts, text_ids
    )


@cache
def _build_char_class_table() -> np.ndarray:
    characters = np.arange(_MAX_LOOKUP_CODE_POINT + 1, dtype=np.uint32).view("U1")
    char_classes = np.where(np.char.isalpha(characters), _LETTER, _OTHER).astype(
        np.uint8
    )
    char_classes[np.char.isspace(characters)] = _SPACE
    char_classes[list(b".!?")] = _STOP
    char_classes[list(b"\n\r")] = _LINE_END
    return char_classes


def _is_spelt_out(starts: np.ndarray, end: int, sentence_ids: np.ndarray) -> np.ndarray:
    """Flag the words that continue a run of three or more single letters within a sentence."""
    is_single = np.diff(starts, append=end) == 1
    follows_single = np.zeros(len(starts) + 2, bool)
    follows_single[2:-1] = (
        is_single[1:] & is_single[:-1] & (sentence_ids[1:] == sentence_ids[:-1])
    )
    return follows_single[1:-1] & (follows_single[:-2] | follows_single[2:])


def _split_long_runs(starts: np.ndarray, end: int, max_length: int) -> np.ndarray:
    """Split runs longer than ``max_length`` and return the new offsets, including ``end``."""
    num_parts = -(-np.diff(starts, append=end) // max_length)
    part_index = np.arange(num_parts.sum()) - np.repeat(
        sizes_to_offsets(num_parts)[:-1], num_parts
    )
    return np.append(np.repeat(starts, num_parts) + part_index * max_length, end)
