"""Operations that prepare text corpora for language-model training.

Each module holds one operation with its own interface; ``jobs`` applies
them to the tables of a data folder.
"""
