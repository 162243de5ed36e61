"""DataFrame-in, DataFrame-out operators: ingest, constraints, checks, pressing and xG."""
