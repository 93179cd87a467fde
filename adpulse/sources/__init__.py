"""Readers for the topic records, the offset ledger and the text archive."""
