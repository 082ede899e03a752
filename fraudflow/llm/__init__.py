"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` binds them to a folder of tables.  Nothing else in the package
imports this subpackage.
"""
