"""Generic operators that take DataFrames and return DataFrames or small fitted models, with no game-specific logic."""
