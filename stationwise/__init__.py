"""Weather-station observation analytics on Spark.

The package turns raw weather-service responses (GeoJSON observation
collections and station documents) into typed tables, loads them
incrementally with a cursor per station, and answers trailing-window
questions such as the weekly mean temperature and the largest change in
wind speed between consecutive readings, for any number of stations.

Layout:

* ``functions``  column expressions: ISO-8601 parsing and formatting,
  the load's rounding rule, request URLs.
* ``sources``    table readers and writers, the landing-zone stream
  source and the remote-service fetch.
* ``operators``  DataFrame -> DataFrame building blocks: document
  flattening and quarantine, trailing windows, consecutive-reading
  changes, cursor arithmetic, data-quality checks.
* ``plans``      the user-facing jobs composed from operators: weekly
  answers, incremental ingest, station refresh.
* ``streaming``  Structured Streaming versions of the ingest and of the
  weekly mean.
"""

__version__ = "0.1.0"
