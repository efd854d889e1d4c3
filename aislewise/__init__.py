"""Shop analytics and product recommendations on Apache Spark.

The package is layered, and each layer depends only on those listed before it:

``functions``    column expressions: timestamps, event weights, CSV records, vectors
``sources``      I/O: feeds, CSV, Avro, topics, stored tables, scratch space
``operators``    DataFrame-to-DataFrame statistics, joins and tree traversals
``recommender``  training, evaluating and searching implicit-feedback factor models
``streaming``    Structured Streaming queries that keep tables and models up to date
``jobs``         entry points that take input and output paths, also run by ``python -m aislewise``
``plans``        named queries over one directory of Parquet tables
``llm``          text and embedding preprocessing for language models; optional
"""

__version__ = "0.2.0"
