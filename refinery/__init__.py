"""refinery: cleaning, normalization, validation and run auditing of raw tables on Spark.

The package is organised by what a module gives a pipeline author:

* ``refinery.sources``   - reading and writing tables, CSV files, file sizes and JDBC stores.
* ``refinery.functions`` - column expressions (binning, recoding, parsing, WKT points) and the
                           fixed lookup values the recipes use.
* ``refinery.operators`` - DataFrame-to-DataFrame building blocks: dense keys, dimensions,
                           latest-version merges, rule checks and profiles.
* ``refinery.plans``     - the dataset jobs (parking meters, survey, crime, collisions) and the
                           audit store that records every run.
* ``refinery.streaming`` - Structured Streaming versions of the merge and registration jobs.
"""

__version__ = "0.1.0"
