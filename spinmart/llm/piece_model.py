"""SentencePiece model parsing and Viterbi segmentation of words into pieces."""

import math
import struct
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()

# Field numbers and enum values of the SentencePiece model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _MARK_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_VARINT, _FIXED_64, _SIZED, _FIXED_32 = 0, 1, 2, 5

# Viterbi step: (forward score, last piece, its reversed ids, suffix that later pieces can extend).
Step = tuple[float, str, tuple[int, ...], str]
# Suffix match: (negated piece length, piece, its reversed ids, score).
Ending = tuple[int, str, tuple[int, ...], float]
# BPE merge stage of a piece: (first symbol, last symbol, score of the next merge).
Stage = tuple[str, str, float]


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the word boundary marker stored as a space."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    is_bpe: bool
    prefix: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model that uses byte fallback and no text normalisation."""
        model = _read_message(content)
        trainer = _read_last_values(b"".join(model[_TRAINER]))
        normalizer = _read_last_values(b"".join(model[_NORMALIZER]))
        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for piece_id, entry in enumerate(map(_read_last_values, model[_PIECES])):
            piece = entry[_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
            kind = entry.get(_KIND, _NORMAL)
            if kind == _NORMAL:
                ids[piece] = piece_id
                (scores[piece],) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
                surfaces.append(piece.encode())
            elif kind == _BYTE:
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif kind in (_UNKNOWN, _CONTROL):
                surfaces.append(UNKNOWN_SURFACE if kind == _UNKNOWN else b"")
            else:
                raise ValueError(
                    f"user-defined and unused pieces are not supported: {piece!r}"
                )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or len(byte_ids) < 256:
            raise ValueError(
                "only unigram and BPE models with byte fallback are supported"
            )
        collapses_spaces = normalizer.get(_SQUEEZE_SPACES, True)
        if (
            collapses_spaces
            or normalizer.get(_CHARACTER_MAP)
            or trainer.get(_MARK_AS_SUFFIX)
        ):
            raise ValueError(
                "models that normalise text or mark word ends are not supported"
            )
        prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        return cls(ids, scores, byte_ids, surfaces, model_type == _BPE, prefix)

    def split_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word.

        Iterating over sorted words is a depth-first traversal of their trie. ``path`` holds the
        forward score and last piece of each node from the root down, so each shared prefix is
        computed only once.
        """
        path: list[Step] = [(0.0, "", (), "")]
        prev_word = ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(self._best_step(word, end, path))
            yield _backtrack(path)
            prev_word = word

    def _best_step(self, word: str, end: int, path: list[Step]) -> Step:
        """Return the Viterbi step for ``word[:end]``, including its forward score and last piece.

        BPE scores are merge ranks, so maximising their sum does not reproduce the merge result.
        Instead, a piece may follow another only if BPE merging leaves that pair intact. Exactly one
        path through the lattice satisfies this at every step, and it is the BPE encoding.
        """
        suffix, matches = self._endings_of(path[-1][3] + word[end - 1])
        best = None
        for offset, piece, ids, score in matches:
            prev_score, prev_piece, _, _ = path[offset]
            if not self.is_bpe:
                if best is None or prev_score + score > best[0]:
                    best = (prev_score + score, piece, ids, suffix)
            elif self._may_follow(prev_piece, piece):
                return prev_score + score, piece, ids, suffix
        return best

    def _endings(self, text: str) -> tuple[str, tuple[Ending, ...]]:
        """Return the longest suffix of ``text`` that is a piece prefix, and all suffix matches.

        Matches are the pieces that ``text`` ends with, longest first. The last is always a single
        character, using byte fallback if necessary.
        """
        if len(text) > 1 and text not in self._beginnings:
            return self._endings_of(text[1:])
        shorter_matches = self._endings_of(text[1:])[1] if len(text) > 1 else ()
        if text in self.ids:
            return text, (
                (-len(text), text, (self.ids[text],), self.scores[text]),
                *shorter_matches,
            )
        if shorter_matches:
            return text, shorter_matches
        ids = tuple(self.byte_ids[byte] for byte in reversed(text.encode()))
        return text, ((-1, text, ids, self._unknown_score),)

    @cached_property
    def _endings_of(self):
        return lru_cache(maxsize=1 << 16)(self._endings)

    @cached_property
    def _beginnings(self) -> set[str]:
        return {piece[:end] for piece in self.ids for end in range(1, len(piece) + 1)}

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - 10

    @cached_property
    def _may_follow(self):
        return lru_cache(maxsize=1 << 16)(self._merges_into)

    @cached_property
    def _stages_of(self):
        return lru_cache(maxsize=1 << 16)(self._merge_alone)

    def _merges_into(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly those two pieces.

        Merges apply by highest score, then leftmost first. Each piece goes through the same stages
        as in isolation, unless a merge across the boundary takes priority.
        """
        right_stages = self._stages_of(right)
        if not left or not right_stages:
            return bool(right_stages)
        left_stages = self._stages_of(left)
        if not left_stages:
            return False
        get_score, no_merge = self.scores.get, -math.inf
        left_index = right_index = 0
        while True:
            _, last, left_score = left_stages[left_index]
            first, _, right_score = right_stages[right_index]
            boundary_score = get_score(last + first, no_merge)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_index += 1
            elif left_score > no_merge:
                left_index += 1
            else:
                return True

    def _merge_alone(self, piece: str) -> tuple[Stage, ...]:
        """Return the merge stages that build ``piece`` from its characters, or () if none do."""
        symbols, stages = list(piece), []
        while True:
            scores = [
                self.scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            stages.append((sys.intern(symbols[0]), sys.intern(symbols[-1]), best_score))
            if best_score == -math.inf:
                return tuple(stages) if len(symbols) == 1 else ()
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _backtrack(path: list[Step]) -> list[int]:
    ids, end = [], len(path) - 1
    while end:
        _, piece, reversed_ids, _ = path[end]
        ids += reversed_ids
        end -= len(piece)
    ids.reverse()
    return ids


def _read_message(content: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(content):
        tag, offset = _read_varint(content, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(content, offset)
        else:
            if wire_type == _SIZED:
                size, offset = _read_varint(content, offset)
            elif wire_type in (_FIXED_32, _FIXED_64):
                size = 4 if wire_type == _FIXED_32 else 8
            else:
                raise ValueError("this is not a SentencePiece model")
            value = content[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_last_values(content: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _read_message(content).items()
    }


def _read_varint(content: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(content[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("this is not a SentencePiece model")
