"""Preparation of training text: near-duplicate removal, language, mixing, packing, scoring.

Each module holds one operator with its own general interface and a thin job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
