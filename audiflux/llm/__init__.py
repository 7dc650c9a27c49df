"""Preparation of text corpora for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions; the
ready-made jobs over a folder of tables are in `audiflux.llm.queries`."""
