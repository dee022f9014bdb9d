"""brisk: analytics jobs expressed as Spark DataFrame plans.

The package is organised by layer:

* ``brisk.functions``  - column expressions (parsing, hashing, tokenising)
* ``brisk.operators``  - reusable DataFrame operators (aggregates, cell tables,
  graph traversal, encoders, model fitting)
* ``brisk.sources``    - readers and writers (delimited files, XML, reports,
  catalog tables)
* ``brisk.plans``      - the named queries, one function per query, each taking
  ``(spark, data_dir)`` and returning a DataFrame
* ``brisk.streaming``  - Structured Streaming versions of the incremental jobs
* ``brisk.jobs``       - command-line entry points that read, compute and write
"""

__version__ = "0.1.0"
