"""Entry points that take input and output locations, run a job and return what they wrote.

``format`` always refers to the input format; ``aislewise.sources.feeds`` lists the options.
Tables are written as ``aislewise.sources.tables.StoredTable``. Key metrics are reported to the
``aislewise`` logger.
"""
