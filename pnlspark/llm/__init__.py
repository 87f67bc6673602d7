"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; :mod:`pnlspark.llm.jobs` holds
the jobs that apply them to whole tables.
"""
