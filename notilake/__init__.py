"""notilake: a Spark lake of respiratory-illness notifications.

The package turns raw hospital notifications and municipal reference data
(map export, population sheet, state list, district code list, city
boundary rings) into a checked Parquet star schema -- ``geographic_info``,
``health_units``, ``illness`` and ``characteristics`` -- and answers
questions over it: counts and rates by place, patient group and week,
data-quality profiles, spatial summaries, streaming refreshes and models.

Every job is a plain function over a caller-supplied ``SparkSession``.
Column functions live in :mod:`notilake.functions`, readers and writers
in :mod:`notilake.sources`, reusable DataFrame operators in
:mod:`notilake.operators`, the query jobs in :mod:`notilake.plans` and
the Structured Streaming jobs in :mod:`notilake.streaming`.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
