"""Preparing text for language-model training: filters, deduplication, decontamination, counting and packing.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to the tables of a folder.
"""
