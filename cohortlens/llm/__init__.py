"""Operators for preparing language-model training text: filtering, de-duplication, mixing, sharding, formatting.

Every module holds one operator with a general interface; :mod:`cohortlens.llm.jobs` applies them to a data
set folder. Nothing else in the library imports this package.
"""
