"""Prepare text corpora for language-model training. Nothing else in Strongroom imports this."""
