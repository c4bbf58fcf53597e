"""Corpus preparation for language-model training.

Quality rules, deduplication, decontamination, language and secret detection,
tokenization and sharding over a table of documents, each as a Spark job.
Nothing outside this package depends on it.
"""
