"""Models fitted to the data: failure models, farm effects, farming types and weights."""
