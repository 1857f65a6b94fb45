"""riverclimate: river, weather and ecology analytics as Spark DataFrame jobs.

The package turns landed sensor feeds (river gauges, hourly weather, a river
network, catchment boundaries, fish thermal limits, outage snapshots) into
clean tables and answers questions over them: which gauges sit on a river,
how warm the air got in summer, how many site-hours each fish species spent
above its stress limit, and what the water temperature will be next week.

Layout:

* ``functions`` - column expressions (geodesy, projection, names).
* ``sources``   - readers and writers for feeds, networks and boundaries.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - named jobs that bind stored tables to operators.
* ``streaming`` - Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
