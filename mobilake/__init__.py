"""mobilake: a Spark-native lakehouse for city mobility data.

Traffic-sensor readings, bike-share trips, car-park occupancy and the municipal
database are cleaned into a processed lake zone, modelled as access-zone marts
and a star schema of facts and dimensions, and queried with DataFrame plans
that Catalyst optimises end to end.

Layout:

- ``functions``: column expressions (time parts, weekday names, argmax, ...).
- ``operators``: reusable DataFrame -> DataFrame building blocks (cleaning,
  aggregates, ranking, joins, data-quality checks, sketches, graph rank,
  learning).
- ``sources``: readers and writers (lake zones, strict CSV, SQL dumps, JDBC,
  raw landing, catalog tables).
- ``plans``: the domain pipelines that compose operators into marts,
  warehouse tables and analytical answers.
- ``streaming``: Structured Streaming versions of ingest and marts.
- ``jobs``: entry points taking ``(spark, source_dir)`` that read the raw
  tables, run one plan and return its result DataFrame.
"""

__version__ = "0.1.0"
