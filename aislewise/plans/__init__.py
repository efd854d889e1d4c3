"""Named queries over a folder of Parquet tables, each a function taking ``(spark, folder)``.

``aislewise.plans.shop.ShopDataset`` defines the tables in the folder. Queries that run a job write
to scratch space, so they can be rerun and leave no persistent output.

For queries with an exact result, the ``<QUERY>_SQL`` constant is an unoptimized reference
implementation in DuckDB SQL over the same tables. The tests compare each query with its reference.
"""
