"""Operations for preparing language-model training data from large document tables.

Every operator is a function of DataFrames; :mod:`fieldwork.llm.queries` applies
them to stored tables.
"""
