"""Preparing text for language-model training: formatting, filtering, deduplicating,
decontaminating, tokenizing and sharding a corpus of documents."""
