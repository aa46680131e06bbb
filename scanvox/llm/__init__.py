"""Preparation of training text for language models.

Each module holds one operator with its own general interface (``DataFrame``
in, ``DataFrame`` out) and, where a stored table is its usual input, a job of
``(spark, folder)`` at the end of the module.
"""
