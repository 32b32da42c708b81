"""Query plans by domain: words, word-count files, employees, movies, ratings, files."""
