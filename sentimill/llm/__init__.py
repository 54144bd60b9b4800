"""Operators for preparing language-model training corpora: filtering, deduplication,
decontamination, redaction, chat formatting and tokenization."""
