"""Column expressions for text: words, n-grams, sentences, social-post pieces."""
