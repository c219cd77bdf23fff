"""Preparation of text corpora for language-model training.

One module per operator: ``bpe`` (tokenizing), ``secrets``, ``shards``,
``quality``, ``near_duplicates``, ``chat``, ``toxicity``, ``repeats``,
``decontaminate`` and ``vectors``.  ``queries`` holds functions of
``(spark, base_dir)`` that apply them to whole tables.
"""
