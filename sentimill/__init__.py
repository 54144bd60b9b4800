"""sentimill: a Spark-native text preparation and sentiment classification library.

The library reads labelled review corpora (CSV landing files or Parquet tables),
profiles and validates them, cleans and tokenizes the text, derives hashed
term-frequency, TF-IDF and Word2Vec feature tables, tunes logistic regression on
reproducible keyed splits and saves whole scoring pipelines.  Every step is a
DataFrame -> DataFrame (or Column -> Column) function, so Catalyst plans the
work and the same code runs on a laptop or on a large cluster.

Sub-packages:

* ``functions``  - Column expressions: cleaning, tokens, hashing, split keys.
* ``sources``    - readers and writers: CSV, landing-file parser, Parquet and model sinks.
* ``operators``  - DataFrame operators: profiling, labels, splits, features, training.
* ``plans``      - whole jobs over a folder of tables (feature build, model comparison, ...).
* ``streaming``  - Structured Streaming versions of ingest, merge, counts and scoring.
"""

__version__ = "0.1.0"
