"""Dictionary-encode frequent strings to reduce shuffle size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    length,
    lit,
    substr,
)

from spinmart.frames import has_large_input, create_small_df, get_unique_column_name

MOST_CODES = 10_000
LONGEST_TEXT = 512
SAMPLED_SHARE = 0.02

# Marks values that are not in the dictionary. No code starts with this prefix.
_LITERAL_PREFIX = "="


@dataclass(frozen=True)
class TextCodes:
    """A dictionary encoding of ``texts`` in ``columns``. Other values are kept as literals."""

    columns: Sequence[str] = ()
    texts: Sequence[str] = ()

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "TextCodes":
        """Build a dictionary from the most frequent strings in a sample.

        The selection affects only the encoded size, never the results.
        """
        if not columns or not has_large_input(df):
            return cls()
        sample = df.select(*columns).sample(SAMPLED_SHARE, seed=0)
        texts = sample.select(explode(array(*columns)).alias("text"))
        counts = texts.filter(length("text") <= LONGEST_TEXT).groupBy("text").count()
        most_frequent = (
            counts.orderBy(desc("count"), "text").limit(MOST_CODES).collect()
        )
        return (
            cls(columns, [row.text for row in most_frequent])
            if most_frequent
            else cls()
        )

    def shorten(self, df: DataFrame) -> DataFrame:
        """Replace strings with their codes. The encoding is one-to-one and preserves nulls."""
        for name in self.columns:
            lookup_df, text_col, code_col = self._book(df)
            encoded = coalesce(code_col, concat(lit(_LITERAL_PREFIX), name))
            df = df.join(lookup_df, col(name) == col(text_col), "left")
            df = df.withColumn(name, encoded).drop(text_col, code_col)
        return df

    def restore(self, df: DataFrame) -> DataFrame:
        """Decode the output of :meth:`shorten`, preserving partitioning and row order."""
        for name in self.columns:
            lookup_df, text_col, code_col = self._book(df)
            decoded = coalesce(text_col, substr(name, lit(len(_LITERAL_PREFIX) + 1)))
            df = df.join(lookup_df, col(name) == col(code_col), "left")
            df = df.withColumn(name, decoded).drop(text_col, code_col)
        return df

    def _book(self, df: DataFrame) -> tuple[DataFrame, str, str]:
        text_col, code_col = (
            get_unique_column_name(name, df) for name in ("_text", "_code")
        )
        entries = ((value, f"{index:x}") for index, value in enumerate(self.texts))
        lookup_df = create_small_df(
            df.sparkSession, entries, **{text_col: "string", code_col: "string"}
        )
        return broadcast(lookup_df), text_col, code_col


NO_CODES = TextCodes()
