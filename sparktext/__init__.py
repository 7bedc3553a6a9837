"""sparktext: text analytics on Spark DataFrames.

Turns document collections into one-token-per-row tables and analyses them:
word and n-gram frequencies, tf-idf, lexicon sentiment, co-occurrence and
correlation networks, document-term vectors, topic models and usage trends.

Every job is a plain function ``f(df, ..., options) -> DataFrame`` built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the work.
"""

from sparktext.session import checkpoint_root, get_session

__all__ = ["checkpoint_root", "get_session"]
