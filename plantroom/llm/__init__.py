"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing and tokenization.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, each input row produces one output row (including
duplicates and null ids), and output columns overwrite input columns with the same name.
"""
