"""Operators that prepare training data for language models.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns. Each row is a separate
document, even if its ID is null or duplicated. Vector searches take ``vec_id`` and ``embedding``.

Extra columns may have any name. Operators that return documents pass them through, except that an
output column overwrites an input column of the same name.
"""
