"""Reports that read only the stored star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, month, when, year

from spinmart.functions.songs import release_year
from spinmart.operators.joins import join_lookups
from spinmart.warehouse.model import SONGPLAYS, SONGS, USERS
from spinmart.warehouse.store import Warehouse

UNKNOWN_DECADE = -1


def compute_monthly_audience(warehouse: Warehouse) -> DataFrame:
    """Plays, listeners and artists per month, gender, level and release decade.

    Dimension keys repeat, so each is first settled to one row, and every fact counts once. A user
    whose rows disagree has no gender, and a song is dated by its latest known year. A time row's
    year and month follow from its key, so that dimension is not joined.
    """
    resolved_gender = when(F.min("gender") == F.max("gender"), F.min("gender")).alias(
        "gender"
    )
    decade = F.max(release_year() - release_year() % 10).alias("decade")
    lookups = {
        "userid": warehouse.read(USERS).groupBy("userid").agg(resolved_gender),
        "songid": warehouse.read(SONGS).groupBy("songid").agg(decade),
    }
    facts = warehouse.read(SONGPLAYS).select(
        year("starttime").cast("smallint").alias("year"),
        month("starttime").cast("smallint").alias("month"),
        *("level", "userid", "songid", "artistid"),
    )
    return (
        join_lookups(facts, lookups)
        .fillna(UNKNOWN_DECADE, "decade")
        .groupBy("year", "month", "gender", "level", "decade")
        .agg(
            count("*").alias("plays"),
            count_distinct("userid").alias("listeners"),
            count_distinct("artistid").alias("artists"),
        )
    )
