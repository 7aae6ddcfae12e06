"""tidings: a Spark-native engine for social-post streams and news corpora.

Posts and news articles are ingested, labelled by sentiment, topic and reader
preference, scored by online perceptrons that keep learning from reader
feedback, kept in bounded ranked feeds, and studied with corpus-scale text
statistics.  Every operator is a DataFrame-to-DataFrame function, so the same
code serves batch jobs and Structured Streaming micro-batches.

Packages:

* ``tidings.sources``   -- typed readers for the landed tables and message logs
* ``tidings.functions`` -- column functions: hashing, tokenizing, sentiment
* ``tidings.operators`` -- relational operators: features, scoring, feeds,
  perceptron training, metrics, corpus statistics
* ``tidings.plans``     -- whole jobs that read a data folder and return a result
* ``tidings.streaming`` -- Structured Streaming jobs over the message log
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
