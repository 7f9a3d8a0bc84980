"""Report aggregation levels: network-wide, per location, or both in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.numbers import sum_columns
from tallyboard.operators.joins import fits_broadcast
from tallyboard.plans.standard import get_job_locations
from tallyboard.sources.tables import Tables


@dataclass(frozen=True)
class Scope:
    """Aggregation levels to compute. With both enabled, network rows have null `franchisee_id`."""

    network: bool
    locations: bool

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns to group by."""
        return ("franchisee_id",) if self.locations else ()

    def assign(self, facts: DataFrame) -> DataFrame:
        """Emit each fact row once per group it belongs to. Expects a `franchisee_id` column."""
        if not (self.network and self.locations):
            return facts
        group_ids = F.expr("array_distinct(array(franchisee_id, NULL))")
        return facts.withColumn("franchisee_id", F.explode(group_ids))

    def assign_by_job(
        self,
        feed: DataFrame,
        tables: Tables,
        group_cols: Sequence[str],
        measures: Sequence[str],
    ) -> DataFrame:
        """Like `assign`, but look up each feed row's location by `job_id`.

        If the jobs are too large to broadcast, `measures` are pre-aggregated by `job_id` and
        `group_cols` before the join. This limits skew from hot or null join keys.
        """
        if not self.locations:
            return feed
        jobs = get_job_locations(tables)
        if not fits_broadcast(jobs):
            feed = feed.groupBy("job_id", *group_cols).agg(*sum_columns(*measures))
        return self.assign(feed.join(jobs, "job_id", "left"))


NETWORK = Scope(network=True, locations=False)
PER_LOCATION = Scope(network=False, locations=True)
NETWORK_AND_LOCATIONS = Scope(network=True, locations=True)
