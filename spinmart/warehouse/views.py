"""A star schema view of a dataset, read from warehouse tables or derived from staging data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spinmart import scratch
from spinmart.frames import is_broadcastable
from spinmart.sources.dataset import Dataset
from spinmart.warehouse import star
from spinmart.warehouse.inserts import Staged, build_valid_rows
from spinmart.warehouse.model import SONGPLAYS
from spinmart.warehouse.table import Table


@dataclass(frozen=True)
class StarView:
    """A view that lets the same report run on either a warehouse folder or staging data."""

    data: Dataset

    def read(self, table: Table) -> DataFrame:
        """Read a star schema table. Only stored facts have a ``songplayid``."""
        stored_df = self.data.stored(table.name, table.columns)
        if stored_df is not None:
            return stored_df
        return build_valid_rows(table, Staged(self.data.events(), self.data.songs()))

    def weighted_facts(self) -> DataFrame:
        """Return the fact rows for reports that sum :func:`~spinmart.warehouse.star.fact_weight`."""
        stored_df = self.data.stored(SONGPLAYS.name, SONGPLAYS.columns)
        if stored_df is not None:
            return stored_df
        return star.build_weighted_songplays(self.data.events(), self.data.songs())

    def reusable(self, facts_df: DataFrame, *columns: str) -> DataFrame:
        """Select whichever ``columns`` exist, materializing them if recomputing would shuffle."""
        projected_df = facts_df.select(
            *(name for name in columns if name in facts_df.columns)
        )
        if SONGPLAYS.identity in facts_df.columns or is_broadcastable(
            star.select_catalog_entries(self.data.songs())
        ):
            return projected_df
        return scratch.materialize(projected_df, "facts")
