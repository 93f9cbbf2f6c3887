"""Operators for preparing training text: filters, deduplication, language ID, search, mixing and encoding.

Each module holds one operator as DataFrame-in, DataFrame-out functions;
``marquee.llm.jobs`` applies them to whole tables of a folder.
"""
