"""Skew-aware joins and set differences that avoid sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from spinmart import scratch
from spinmart.frames import (
    is_broadcastable,
    create_int_literal_df,
    union_all,
    get_unique_column_name,
)
from spinmart.operators.sieves import split_off_singles
from spinmart.parallel import get_parallelism

# Maps each hot key's hash to its number of salt buckets.
HotKeys = dict[int, int]


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    counted_in: DataFrame | None = None,
    split_lookup: bool = False,
) -> DataFrame:
    """Equi-join ``df``, whose join keys may be skewed, to ``lookup``.

    A lookup known to be small is broadcast. Otherwise the keys of ``df`` are counted first.
    A key with more rows than one shuffle partition should hold is salted over as many partitions
    as it needs, and only its lookup rows are replicated. With ``split_lookup``, an inner join
    counts the lookup's keys in the same job and salts its hot keys as well.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``spread_by`` names the columns
    hashed into the salt, which should vary within a key. It defaults to all columns; listing only a
    few lets Spark prune the others. ``counted_in`` is a DataFrame to count keys in instead, which
    is cheaper to compute than ``df`` and has the same hot keys.
    """
    if how not in (
        ("inner",) if split_lookup else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"a {how} join would return the rows that salting repeats")
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    sides = [
        df if counted_in is None else counted_in,
        *([lookup] if split_lookup else []),
    ]
    hashes = (
        side.select(lit(index).alias("side"), _key_hash(df, keys).alias("key"))
        for index, side in enumerate(sides)
    )
    return _salted_join(
        df, lookup, keys, how, spread_by, *_find_hot_keys(union_all(hashes), 2)
    )


def join_lookups(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Left-join each lookup in turn, using its dictionary key as the join column.

    Equivalent to :func:`skew_aware_join` per lookup, but counts all keys in one pass over ``df``.
    """
    large_lookup_keys = [
        key for key, lookup in lookups.items() if not is_broadcastable(lookup)
    ]
    hot_keys = {}
    if large_lookup_keys:
        hashes = posexplode(array(*(_key_hash(df, [key]) for key in large_lookup_keys)))
        hot_keys = dict(
            zip(
                large_lookup_keys,
                _find_hot_keys(
                    df.select(hashes.alias("side", "key")), len(large_lookup_keys)
                ),
            )
        )
    for key, lookup in lookups.items():
        if key in hot_keys:
            df = _salted_join(
                df, lookup, [key], "left", list(lookups), hot_keys[key], {}
            )
        else:
            df = df.join(broadcast(lookup), key, "left")
    return df


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*(col(name).cast(df.schema[name].dataType) for name in keys))


def _find_hot_keys(hashes: DataFrame, num_sides: int) -> list[HotKeys]:
    """For each ``side`` index, return every ``key`` that would fill over a quarter of a partition.

    By that definition a side has fewer than four hot keys per shuffle partition.
    """
    counts = hashes.groupBy("side", "key").count()
    totals = array(
        *(F.sum(when(col("side") == n, col("count"))) for n in range(num_sides))
    )
    total = get(counts.select(totals).scalar(), col("side"))
    rows_per_salt = greatest(total / (4 * get_parallelism(hashes.sparkSession)), lit(1))
    salt_counts = counts.select(
        "side", "key", ceil(col("count") / rows_per_salt).alias("parts")
    )
    hot_keys: list[HotKeys] = [{} for _ in range(num_sides)]
    for side, key, num_salts in salt_counts.filter("parts > 1").collect():
        hot_keys[side][key] = num_salts
    return hot_keys


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] | None,
    df_hot_keys: HotKeys,
    lookup_hot_keys: HotKeys,
) -> DataFrame:
    """Join using a two-dimensional grid of salts for each hot key.

    Each ``df`` record is replicated across one grid row and each lookup record across one grid
    column, so every matching pair shares exactly one salt.
    """
    hot_keys = df_hot_keys.keys() | lookup_hot_keys.keys()
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    hash_col, height_col, width_col, salt_col = (
        get_unique_column_name(name, df, lookup)
        for name in ("_key", "_lines", "_columns", "_salt")
    )
    grid_shapes = [
        (key_hash, df_hot_keys.get(key_hash, 1), lookup_hot_keys.get(key_hash, 1))
        for key_hash in hot_keys
    ]
    grids = broadcast(
        create_int_literal_df(
            df.sparkSession, grid_shapes, hash_col, height_col, width_col
        )
    )
    height = coalesce(height_col, lit(1))
    width = coalesce(width_col, lit(1))

    def add_salt(
        side: DataFrame, spread_cols: Sequence[str], num_salts: Column
    ) -> DataFrame:
        # The partition id spreads out exact duplicates. Unlike a random salt it is stable across
        # task retries, so no row is dropped or duplicated when an executor is lost.
        salt = pmod(xxhash64(*spread_cols, spark_partition_id()), num_salts)
        with_grid = side.withColumn(hash_col, _key_hash(df, keys)).join(
            grids, hash_col, "left"
        )
        return with_grid.withColumn(salt_col, salt)

    salted = add_salt(df, spread_by or df.columns, height)
    if lookup_hot_keys:
        first_salt = col(salt_col) * width
        salted = salted.withColumn(
            salt_col, explode(sequence(first_salt, first_salt + width - 1))
        )
    lookup_salts = sequence(col(salt_col), height * width - 1, width)
    replicated = add_salt(lookup, lookup.columns if lookup_hot_keys else keys, width)
    replicated = replicated.withColumn(salt_col, explode(lookup_salts))
    salted, replicated = (
        side.drop(hash_col, height_col, width_col) for side in (salted, replicated)
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def with_share(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``share``: each row's ``value_col`` divided by its group's total. Keys must not be null.

    Totals are joined back, because a window would shuffle each group into a single task.
    """
    df = scratch.materialize(df, "shares")
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    share = (col(value_col) / col("_total")).alias("share")
    return skew_aware_join(df, totals, keys).select(*df.columns, share)


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return the distinct rows of ``incoming`` missing from ``existing``, using null-safe equality.

    Unique rows skip the shuffle. The rest go through one aggregation, so duplicates are combined
    map-side and nothing is sorted. That aggregation may have to hold a whole input split, e.g. when
    a batch is redelivered; if ``tasks`` is set, its input is first split into that many partitions.
    """
    columns = incoming.columns
    combined = incoming.withColumn("_stored", lit(False)).unionByName(
        existing.select(*columns, lit(True).alias("_stored"))
    )
    unique_rows, remaining = split_off_singles(combined, columns)
    is_stored = F.max("_stored").alias("_stored")
    if tasks:
        # Deduplicate per source partition first, so a very common row does not overload one task.
        partition_col = get_unique_column_name("_source", remaining)
        repartitioned = remaining.withColumn(
            partition_col, spark_partition_id()
        ).repartition(tasks, *columns, partition_col)
        remaining = (
            repartitioned.groupBy(*columns, partition_col)
            .agg(is_stored)
            .repartition(tasks, *columns)
        )
    flagged = remaining.groupBy(*columns).agg(is_stored).unionByName(unique_rows)
    return flagged.filter(~col("_stored")).drop("_stored")
