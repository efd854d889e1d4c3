"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

``lines``        line splitting and feature extraction
``chain``        forward-backward inference and training for a binary linear-chain CRF
``classifier``   training on labelled documents, and scoring a corpus
"""
