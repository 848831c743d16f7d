"""SentencePiece encoding and decoding by shared-prefix Viterbi.

Each task splits its texts into boundary-marked words and traverses the distinct words in trie
order, computing each common prefix once. The ids match those of the ``sentencepiece`` library.
No shuffle is required, and only the vocabulary is broadcast.
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from spinmart.llm.arrays import WordCache, flatten, to_binary_array
from spinmart.llm.piece_model import UNKNOWN_SURFACE, WORD_BOUNDARY_MARKER, PieceModel
from spinmart.llm.tasks import make_arrow_udf

DEFAULT_MODEL = "piece_bpe_32k.model"


class Tokenizer:
    """A SentencePiece tokenizer, loaded by default from the model file in ``TOKENIZER_DIR``.

    Only the driver reads the file. All methods preserve every row, including duplicates, and all
    other columns. Existing output columns are overwritten.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        with open(path, "rb") as file:
            model = PieceModel.parse(file.read())
        self._encoder = _Encoder(spark.sparkContext.broadcast(model), _joinable(model))
        self._decoder = _Decoder(model)

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add the piece ids of each text, without truncation.

        A null text yields null, and an empty text an empty array. Out-of-vocabulary characters use
        byte fallback, and a literal ``<s>`` is treated as ordinary text.
        """
        encode_udf = make_arrow_udf(df.sparkSession, self._encoder, "array<int>")
        return df.withColumn(output_col, encode_udf(df[text_col]))

    def encode_and_verify(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``ids`` and ``round_trip`` (whether they decode back to the text) in one pass."""
        batch_fn = partial(_encode_and_verify, self._encoder, self._decoder)
        encode_udf = make_arrow_udf(
            df.sparkSession, batch_fn, "ids array<int>, round_trip boolean"
        )
        encoded = encode_udf(df[text_col])
        return df.withColumns(
            {"ids": encoded["ids"], "round_trip": encoded["round_trip"]}
        )

    def decode(
        self, df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add the decoded text for each array of ids, or null for a null array.

        This inverts :meth:`encode`, except that SentencePiece treats U+2581 as a space. Control ids
        are skipped, null and unknown ids decode to a question mark, and invalid UTF-8 to U+FFFD.
        """
        decode_udf = make_arrow_udf(df.sparkSession, self._decoder, "string")
        return df.withColumn(output_col, decode_udf(df[ids_col]))


def _joinable(model: PieceModel) -> np.ndarray:
    """Return a mask of the byte pairs that can occur within a piece or a UTF-8 character."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for piece in map(str.encode, model.ids):
        joinable[list(piece[:-1]), list(piece[1:])] = True
    return joinable


class _Encoder:
    def __init__(self, model_bc: Broadcast, joinable: np.ndarray):
        self._model = model_bc
        self._joinable = joinable.ravel()
        self._ids_of = WordCache(partial(_encode_words, model_bc))

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalised = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        prefixed = pc.binary_replace_slice(normalised, 0, 0, self._model.value.prefix)
        content, text_starts = flatten(
            pc.if_else(pc.equal(normalised, ""), normalised, prefixed)
        )

        # Split at positions no piece can span: before a boundary marker and at most punctuation.
        is_word_start = np.ones(len(content) + 1, bool)
        is_word_start[1:-1] = ~self._joinable[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)

        ids = self._ids_of(to_binary_array(content, word_starts))
        id_starts = ids.offsets.take(np.searchsorted(word_starts, text_starts))
        return pa.ListArray.from_arrays(id_starts, ids.values, mask=texts.is_null())


def _encode_words(model_bc: Broadcast, words: pa.Array) -> pa.Array:
    order = pc.sort_indices(words)
    sorted_words = words.take(order).cast(pa.large_string()).to_pylist()
    ids = pa.array(model_bc.value.split_sorted(sorted_words), pa.list_(pa.int32()))
    return ids.take(pc.sort_indices(order))


class _Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array([*model.surfaces, UNKNOWN_SURFACE])
        self._prefix = model.prefix

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        content, starts = flatten(surfaces)
        texts, offset = [], 0
        for size in pc.list_value_length(id_lists).to_pylist():
            if size is None:
                texts.append(None)
                continue
            text_bytes = content[starts[offset] : starts[offset + size]].tobytes()
            texts.append(text_bytes.decode(errors="replace").removeprefix(self._prefix))
            offset += size
        return pa.array(texts, pa.string())


def _encode_and_verify(encode: _Encoder, decode: _Decoder, texts: pa.Array) -> pa.Array:
    ids = encode(texts)
    round_trip_ok = pc.equal(decode(ids), texts).fill_null(True)
    return pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "round_trip"])
