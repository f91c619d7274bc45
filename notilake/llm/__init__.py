"""Operations that prepare text corpora for training language models.

Each module holds one operation over plain DataFrames (documents, pages,
conversations or benchmark items) and a function of (spark, input root) that
applies it with production parameters to its whole table.
"""
