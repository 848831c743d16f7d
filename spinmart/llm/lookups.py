"""Lookup joins that attach computed results to their source rows."""

from pyspark.sql import Column, DataFrame

from spinmart.frames import get_unique_column_name
from spinmart.operators.joins import skew_aware_join


def join_lookup(df: DataFrame, lookup_df: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of ``lookup_df`` onto ``df``, replacing any of the same name.

    ``keys`` maps the lookup's unique key columns to expressions over ``df``. Unmatched rows get
    nulls. The lookup is broadcast only if it is small; otherwise hot keys are split.
    """
    aliases = {name: get_unique_column_name(f"_{name}", df, lookup_df) for name in keys}
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed_df = df.withColumns(
        {aliases[name]: expr for name, expr in keys.items()}
    ).drop(*value_cols)
    join_keys = list(aliases.values())
    joined_df = skew_aware_join(
        keyed_df,
        lookup_df.withColumnsRenamed(aliases),
        join_keys,
        "left",
        spread_by=join_keys,
    )
    return joined_df.drop(*join_keys)
