"""Operations for preparing language-model training data from a corpus of documents.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a corpus folder. Nothing outside this package
imports it.
"""
