"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Reporting operators read only the
columns they specify and filtering operators pass all columns through unchanged, so extra columns
never collide with output columns. All operators accept null and duplicate ids.
"""
