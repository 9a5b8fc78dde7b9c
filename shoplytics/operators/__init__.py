"""Analytical building blocks: DataFrame in, DataFrame out."""
