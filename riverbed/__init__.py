"""riverbed: batch and streaming data-pipeline transforms expressed as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - reading tables, text and records; writing text, CSV, JSON and tables.
* ``functions`` - Column expressions: tokenizers, strict integer parsing, JSON record
                  conformance, delimited-line parsing, string measures and formatting.
* ``operators`` - DataFrame -> DataFrame transforms: routing, co-grouping, side inputs,
                  running totals, sessions, windows, user-function surfaces, upserts.
* ``plans``     - end-to-end jobs over the input tables, each a function of
                  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - the same jobs as Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
