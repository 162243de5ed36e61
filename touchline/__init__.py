"""touchline: football event-data ingest, data-quality checks, pressing metrics and an xG model on Spark.

Every operator is a function from DataFrames to a lazy DataFrame, so Catalyst plans the whole job;
the ``plans`` package wires them into the jobs a data team runs (load, validate, press, model) and the
``streaming`` package runs the same logic incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
