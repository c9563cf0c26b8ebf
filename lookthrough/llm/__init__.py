"""Operators for preparing text corpora for language-model training.

Each module holds one operator over tables of documents or pages;
``queries`` applies them to a corpus folder.
"""
