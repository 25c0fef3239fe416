"""Preparing text corpora for language-model training.

Operators for tables of documents: quality rules, exact and near-duplicate
detection, decontamination, removal of personal data, token counts, language
identification, language-model scores, repeated passages, source mixing and a
manifest with proofs; and the whitening of embedding vectors.
Nothing else in the library depends on this subpackage.
"""
