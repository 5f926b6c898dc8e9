"""Preparation of text for language-model training: tokens, quality, duplicates, licences, languages and shards."""
