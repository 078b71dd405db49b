"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents: near and exact duplicates, text
fingerprints, classifiers, token ids on disk, token counts, mixing of sources and sharding.
`queries` applies each operator to a whole `documents` table.
"""
