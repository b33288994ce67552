"""Filters, aggregations, joins and reports over DataFrames."""
