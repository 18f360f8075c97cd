"""Operators that prepare text for training language models: filters, joins, formats and layouts.

Every operator is a function over DataFrames. Rows of ``documents`` are told
apart by ``doc_id`` and a hash of the text, so repeated ids with other texts
keep their own results.
"""
