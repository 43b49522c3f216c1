"""fieldwork: duration analytics and models for oil-field service jobs on Spark.

The library cleans job records and crew time-tracking segments, reconciles
reported hours with measured Work time, trims outliers per equipment type,
profiles the data, builds features and trains, tunes and compares MLlib
regressors against an equipment-mean baseline. Every step is a Spark
DataFrame or MLlib job, so the same code runs on a laptop and on a cluster.

Subpackages:

* ``sources``   - table schemas, loaders, file ingest, versioned table writes
* ``functions`` - column expressions (site split, durations, bucketing)
* ``operators`` - DataFrame-to-DataFrame operators (cleaning, trimming,
  durations, encoding, splitting, profiling, validation, revisions)
* ``plans``     - the named jobs that chain operators, one per report or model
* ``streaming`` - Structured Streaming jobs over revisions and segments
"""

__version__ = "0.1.0"
