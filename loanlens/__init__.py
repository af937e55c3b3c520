"""loanlens: a Spark-native workflow that takes a dirty credit-application intake
table to an evaluated good/bad credit classifier.

Layout:

* ``sources``   - reading the raw intake, stage tables, versioned snapshots and
  the prediction log.
* ``functions`` - column expressions (Unicode trimming, the number parse rule,
  safe ratios, Pearson correlation, histogram bins).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: cleaning,
  data-quality reports, profiling, feature preparation, sampling, models,
  evaluation and run tracking.
* ``plans``     - end-to-end jobs over a folder of tables, each returning a
  DataFrame.
* ``streaming`` - Structured Streaming versions of intake parsing, scoring and
  daily quality counts.
"""

__version__ = "0.1.0"
