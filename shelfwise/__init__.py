"""shelfwise: a book-title classifier built on Spark DataFrames and Spark ML.

The package cleans labelled rating tables, turns titles into word-count
features, trains random forests and gradient-boosted trees, scores whole
tables and request streams, exposes fitted and dumped trees as tables, and
computes confusion counts and classification metrics as Spark aggregations.

Layout:
    sources/    table, CSV and model readers and writers
    functions/  column expressions (number parsing, tokens, hashing, labels)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs over a folder of tables
    streaming/  Structured Streaming jobs over the request stream
"""

__version__ = "0.1.0"
