"""Preparing training text at scale: filters, deduplication, decontamination and tokenizing.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to whole folders of tables with production settings.
"""
