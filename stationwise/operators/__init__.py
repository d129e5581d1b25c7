"""DataFrame -> DataFrame building blocks.

Each operator takes and returns DataFrames and leaves I/O to
``stationwise.sources``; the jobs in ``stationwise.plans`` compose them.
"""
