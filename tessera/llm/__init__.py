"""Operators that turn raw web text into training data: extraction, filtering,
de-duplication, quality scoring, mixing, tokenising and similarity search."""
