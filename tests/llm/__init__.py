"""Tests for the corpus operators. Vocabulary files are read from the directory set in TOKENIZER_DIR."""
