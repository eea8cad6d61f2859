"""Operators that prepare text corpora for training language models.

Each module holds one operator and a thin job function ``(spark, base_dir)``
that applies it, with production settings, to the whole tables it is meant for.
Nothing else in the library imports this subpackage.
"""
