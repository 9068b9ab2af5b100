"""Preparing text for language-model training: operators on tables of documents."""
