"""Generic DataFrame operators, independent of the shop's tables.

All of them assume the data may be skewed, with a single key holding a large share of the rows.
"""
