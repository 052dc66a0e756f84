"""Training-text operators: de-duplication, search, language, extraction,
chat formatting, licence scans and tokenisation over large document tables."""
