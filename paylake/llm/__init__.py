"""Preparing text corpora for language-model training: filters, near-duplicate
joins, extraction, sharding, tokenization and packing, each as a Spark job."""
