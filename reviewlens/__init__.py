"""Spark-native analytics for product-review sentiment.

The package cleans and deduplicates raw review archives, labels reviews by
sentiment and aspect, profiles the corpus, builds reproducible training sets,
trains and evaluates text classifiers, scores reviews in batch or as a stream,
and reports sentiment, confidence and drift from the prediction log.

Layout:

* ``functions``  Column -> Column expressions (labelling, parsing, formatting).
* ``sources``    readers and writers of tables, archives, logs and profiles.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      named jobs that read a folder of tables and return a result.
* ``streaming``  Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.3.0"

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
