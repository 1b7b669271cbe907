"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them to
the tables of a corpus folder and returns one digest row per document or page.
"""
