"""Text and embedding preprocessing for language model training.

``language_id``      language identification, as a mixture of languages per document
``quality``          line- and document-level quality scoring
``jaccard``          exact similarity join on word shingles, and near-duplicate removal
``secret_scan``      credential detection and redaction
``licenses``         licence notice detection
``mixing``           sampling to target proportions by source, language and ``topics``
``byte_bpe``         byte-level BPE encoding and decoding
``token_counts``     exact token counts for text of any length
``multi_index``      approximate nearest-neighbour search by cosine similarity
``hamming_search``   exact nearest-neighbour search over binary codes
``queries``          queries that apply each of these to a directory of tables

Operators that add columns preserve all input rows and columns, but overwrite any input column
with the same name as an output column. Nothing outside this package depends on it.
"""
