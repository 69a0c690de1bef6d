"""Operations for preparing language-model training data.

Each module holds one operator with its own interface; :mod:`paywatch.llm.jobs`
applies them to the tables ``documents``, ``embeddings`` and ``pages``.
Nothing else in the library imports this package.
"""
