"""Operators that prepare training text: cleaning, deduplication, mixing, sharding, packing and counting.

Each module holds one operator with a general interface and a job that applies
it, with production parameters, to the whole table it is meant for. Nothing
outside this package imports it.
"""
