"""Preparation of text corpora for language models: de-duplication, scoring, packing, tokenisation and extraction."""
