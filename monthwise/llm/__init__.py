"""Preparing text corpora for language models: filtering, de-duplication, mixing and packing."""
