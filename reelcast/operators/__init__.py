"""Generic DataFrame operators, parameterized by column name and free of movie-specific logic."""
