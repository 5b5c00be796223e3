"""Operators that turn raw web text into training data for language models.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables.  Nothing outside this package imports it.
"""
