"""thermograph: anomaly detection and dashboard queries over sensor temperature readings on Spark.

The package is organised by role:

- ``functions``: column expressions (time conversion, JSON codec, finiteness checks).
- ``sources``: the message log (batch and stream) and the results store.
- ``operators``: DataFrame transforms (key resolution, dashboard filters, summaries, series).
- ``detector``: a seeded one-feature Isolation Forest fitted, scored and applied on Spark.
- ``plans``: end-to-end batch jobs composed from the pieces above.
- ``streaming``: Structured Streaming labelling and publishing jobs.
"""

__version__ = "0.1.0"
