"""somnus: sleep-state detection on wrist-worn accelerometer recordings, on Spark.

The library turns raw 5-second accelerometer samples and sleep annotations into
validated training tables, centred rolling features, tree-ensemble models and
scored ``onset`` / ``wakeup`` events, as chains of DataFrame operations.

Layout:

- ``sources``    read inputs with declared schemas, write tables and CSV files
- ``functions``  column expressions: timestamp parsing, quantisation, labels
- ``plans``      skew-safe building blocks: positions, halo chunks, dense ids
- ``operators``  the domain operators (ingest, annotations, features, decoding,
                 sampling, scaling, models, evaluation, audits)
- ``streaming``  incremental versions of ingest, validation, profile, labels
                 and decoding on Structured Streaming
- ``jobs``       one function per named job, taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.3.2"
