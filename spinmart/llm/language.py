"""Language identification by cross-parsing entropy.

Each language has a sample of labelled text, indexed by a suffix automaton. A document is greedily
parsed into the longest phrases that occur in that sample. The phrase count times the logarithm of
the sample length estimates the bits needed to encode the document in that language, and the
language with the lowest cost is predicted. See Ziv and Merhav, "A Measure of Relative Entropy
Between Individual Sequences with Application to Universal Classification", 1993.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from spinmart.llm.arrays import flatten, sizes_to_offsets, concat_ranges
from spinmart.llm.sampling import sample_per_label
from spinmart.llm.tasks import make_arrow_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_EXCERPT_CHARS = 400
# Texts are split into lanes of this many bytes for vectorised parsing; phrases cannot span lanes.
_LANE_LENGTH = 256
_PADDING = 0
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Normalised text samples by language, from which executors build the suffix automata."""

    samples: dict[str, bytes]

    @cached_property
    def _parsers(self) -> list["CrossParser"]:
        return [CrossParser(sample) for sample in self.samples.values()]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted ``lang`` and ``score`` for each text."""
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.samples:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            valid_indices = np.flatnonzero(has_letter)
            lang_indices, scores[valid_indices] = self._compete(
                texts.take(valid_indices)
            )
            langs[valid_indices] = np.array(list(self.samples), object)[lang_indices]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )

    def _compete(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = normalise(texts)
        lanes, text_ids = _build_lane_matrix(content, offsets)
        counts = [
            np.bincount(text_ids, p.count_phrases(lanes), len(texts))
            for p in self._parsers
        ]
        # A phrase is encoded as either a position in the sample or one of 256 literal bytes.
        bits = np.log2([len(sample) + 256 for sample in self.samples.values()])
        costs = np.array(counts) * (bits / bits.max())[:, None]
        min_cost = costs.min(axis=0)
        # The noise in a count is roughly its square root, so scale the cost margins by that.
        confidence = 1 / np.exp(2 * (min_cost - costs) / np.sqrt(min_cost)).sum(axis=0)
        # Penalise unseen scripts, which parse as single bytes; three-byte phrases get full weight.
        match_ratio = 1 - (np.min(counts, axis=0) - 1) / np.diff(offsets)
        return costs.argmin(axis=0), confidence * np.minimum(1.5 * match_ratio, 1)


def fit(
    train_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_bytes: int = 32_000,
) -> LanguageModel:
    """Fit a model on labelled texts, using at most ``sample_bytes`` per language.

    Each sample consists of short excerpts of many texts, taken at hash-derived offsets. Rows with
    no label or no letters are ignored, and duplicates count once. To bound the model size, more
    than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    max_offset = greatest(length(text_col) - _EXCERPT_CHARS, lit(0))
    start = pmod(xxhash64(text_col), max_offset + 1).cast("int") + 1
    excerpts_df = train_df.select(
        col(label_col).alias("label"),
        substring(text_col, start, _EXCERPT_CHARS).alias("text"),
    ).filter(col("text").rlike(r"\p{L}"))
    max_chars = 2 * max(sample_bytes, _EXCERPT_CHARS)
    sampled_df = sample_per_label(excerpts_df, math.ceil(sample_bytes / 32), max_chars)
    sorted_excerpts = sort_array(collect_list(struct(xxhash64("text"), "text")))["text"]
    per_language_df = sampled_df.groupBy("label").agg(array_join(sorted_excerpts, " "))
    languages = per_language_df.orderBy("label").limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} different values")
    return LanguageModel(
        {
            lang: normalise(pa.array([text]))[0][:sample_bytes].tobytes()
            for lang, text in languages
        }
    )


def detect_language(
    df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (0 to 1), computed without truncating the text.

    The score reflects the margin over the other languages, and is near 0 for a text that resembles
    no known language. Ties resolve to the first language by name, with a score of at most 0.5. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Preserves all rows and other columns, and requires no shuffle.
    """
    prediction = _predict_language(df, model, text_col)
    return df.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    df: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = 0.4
) -> DataFrame:
    """Return the rows that :func:`detect_language` scores above ``min_score``, unchanged.

    The default threshold keeps a text that is evenly split between two known languages.
    """
    return df.filter(_predict_language(df, model, text_col)["score"] > min_score)


def _predict_language(df: DataFrame, model: LanguageModel, text_col: str) -> Column:
    model_bc = df.sparkSession.sparkContext.broadcast(LanguageModel(model.samples))
    predict_udf = make_arrow_udf(
        df.sparkSession,
        lambda texts: model_bc.value.predict(texts),
        "lang string, score double",
    )
    return predict_udf(df[text_col])


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-case UTF-8 and text offsets, collapsing ASCII non-letter runs to one space."""
    content, offsets = flatten(pc.utf8_lower(texts))
    content = _LETTER_OR_SPACE[content]
    is_extra_space = np.zeros(len(content) + 1, bool)
    is_extra_space[1:-1] = (content[1:] == _SPACE) & (content[:-1] == _SPACE)
    is_extra_space[offsets] = False
    num_dropped = np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    return content[~is_extra_space[:-1]], offsets - num_dropped


def _build_lane_matrix(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one lane per column, and the index of each lane's source text."""
    sizes = np.diff(offsets)
    lane_counts = -(-sizes // _LANE_LENGTH)
    lane_offsets = sizes_to_offsets(lane_counts)
    padded = np.full(lane_offsets[-1] * _LANE_LENGTH, _PADDING, np.uint8)
    padded[concat_ranges(lane_offsets[:-1] * _LANE_LENGTH, sizes)] = content
    lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_LENGTH).T)
    return lanes, np.repeat(np.arange(len(sizes)), lane_counts)


class CrossParser:
    """A sample's suffix automaton, as a transition table that starts a new phrase on a mismatch.

    The lowest-numbered states mark the start of a phrase, one for each input symbol.
    """

    def __init__(self, sample: bytes):
        edges = build_suffix_automaton(sample)
        alphabet = sorted(edges[0])
        unseen, padding = len(alphabet), len(alphabet) + 1
        self._symbols = np.full(256, unseen, np.uint8)
        self._symbols[alphabet] = range(len(alphabet))
        self._symbols[_PADDING] = padding
        self._unseen = unseen

        start_states = [edges[edges[0][byte]] for byte in alphabet] + [{}]
        states = start_states + edges
        transitions = [
            (state, *edge) for state, out in enumerate(states) for edge in out.items()
        ]
        sources, input_bytes, targets = np.array(transitions, np.int64).reshape(-1, 3).T
        self._table = np.empty(
            (len(states), padding + 1), np.min_scalar_type(len(states))
        )
        self._table[:] = np.arange(padding + 1)
        self._table[:, padding] = len(start_states)
        self._table[sources, self._symbols[input_bytes]] = targets + len(start_states)

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the longest matches in each lane; a byte absent from the sample counts as one."""
        transitions = self._table.ravel()
        width = self._table.shape[1]
        states = np.full(lanes.shape[1], self._unseen)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for symbols in self._symbols[lanes]:
            states = transitions.take(states.astype(np.intp) * width + symbols)
            phrase_counts += states <= self._unseen
        return phrase_counts


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton of ``text`` and return each state's outgoing edges."""
    edges = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(out_edges: dict[int, int], suffix_link: int, depth: int) -> int:
        edges.append(out_edges)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(edges) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    return edges
