"""Text corpus preparation for model training. No other part of the library depends on it.

Document operators expect the columns ``doc_id`` (an integer) and ``text``. Operators that return
whole rows pass other columns through, overwriting any that share a name with an output column.
"""
