"""Corpus preprocessing for language-model training: deduplication, scanning, language detection and tokenization.

Every operator takes documents with an integer `doc_id` and a `text` column. Extra columns never collide with an
operator's own, regardless of name, and empty input produces empty output. See README.md in this directory for details.
"""
