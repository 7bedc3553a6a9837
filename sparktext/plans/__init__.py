"""The jobs, one module per corpus: books, messages, catalogue, news, companies, posts, topics."""
