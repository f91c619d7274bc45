"""The lake's tables defined lazily from the raw inputs.

These are the building blocks of the analytical jobs: no table is
written, and each job's plan reaches down to the Parquet scans.  The lake
build in :mod:`notilake.plans.lake` writes the same definitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from notilake.operators import facts, geography
from notilake.operators.relational import add_surrogate_id
from notilake.sources.inputs import input_path, load_input


@dataclass
class Lake:
    """Lazily defined lake tables over one input root."""

    spark: SparkSession
    root: str
    match_state: bool = True

    def raw(self, name: str) -> DataFrame:
        """An input table."""
        return load_input(self.spark, self.root, name)

    def raw_whole(self, name: str) -> DataFrame:
        """An input table with every column it stores."""
        return self.spark.read.parquet(input_path(self.root, name))

    @cached_property
    def notifications(self) -> DataFrame:
        """Notifications with their id; ids are stable for one read of the files."""
        return add_surrogate_id(load_input(self.spark, self.root, "notifications"))

    @cached_property
    def geographic_info(self) -> DataFrame:
        raw = [self.raw(n) for n in ("coordinates", "population", "states", "districts")]
        return geography.build_geographic_info(*raw, match_state=self.match_state)

    @cached_property
    def city_lookup(self) -> DataFrame:
        return geography.city_lookup(self.geographic_info)

    @cached_property
    def health_units(self) -> DataFrame:
        return facts.build_health_units(self.raw("notifications"))

    @cached_property
    def unit_activity(self) -> DataFrame:
        """Health units with their counts in the patient fact."""
        return facts.unit_activity(self.raw("notifications"), self.city_lookup)

    @cached_property
    def illness(self) -> DataFrame:
        return facts.build_illness(self.notifications)

    @cached_property
    def characteristics(self) -> DataFrame:
        return facts.build_characteristics(self.notifications, self.city_lookup)

    @cached_property
    def patients(self) -> DataFrame:
        """Characteristics rows with all fifteen clinical flags of their illness row."""
        return facts.patient_rows(self.notifications, self.city_lookup, all_flags=True)
