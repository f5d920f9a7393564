"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, scoring, archiving, sharding and packing of documents on Spark."""
