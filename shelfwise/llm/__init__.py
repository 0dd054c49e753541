"""Preparing text corpora for language-model training.

Operators on a table of documents (toxicity and quality scoring, language
identification, licence scans, line and near-duplicate removal, mixing of
sources, packing into token sequences) and on a table of embeddings
(approximate and exact nearest neighbours). ``jobs`` applies each of them to a
folder of tables.
"""
