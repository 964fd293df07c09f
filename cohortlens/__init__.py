"""Spark-native cohort analytics over irregular hospital event streams.

The package derives study cohorts with an anchor time per admission, restricts, bins and pivots event
streams around that anchor, labels outcomes, builds feature matrices and profiles or models them. Every
operator is a ``DataFrame -> DataFrame`` function made of Spark SQL expressions, windows, joins and MLlib.

Layout:
    sources    fixed table schemas, readers and writers
    functions  column expressions (number parsing, code parsing, time arithmetic)
    operators  reusable operators (as-of pairing, time bins, panels, scaling, neighbours, statistics)
    plans      the jobs that compose operators into study queries
    streaming  incremental (Structured Streaming) extracts
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
