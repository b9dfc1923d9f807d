"""Operators that turn raw documents, pages, chats and embeddings into training data for language models.

Each module defines one DataFrame operator; ``plans`` applies them to the tables of a snapshot. Nothing else in
loadbay depends on this package. Character-level operators decode malformed UTF-8 as U+FFFD.
"""
