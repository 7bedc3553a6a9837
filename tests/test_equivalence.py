"""Jobs without reference SQL against brute-force or batch equivalents on the real tables."""

from __future__ import annotations

import math
import os
import re
import tempfile

import numpy as np

from sparktext.plans import books
from sparktext.sources.tables import Tables

WS = r"[\s\u0085   -​    　﻿]"


def test_sentences_match_python_split(spark, mid_dir):
    t = Tables(spark, mid_dir)
    lines = t.book_lines.select("book_id", "line_no", "text").collect()
    expected = []
    for r in lines:
        if r["text"] is None:
            continue
        pieces = [re.sub(rf"^{WS}+|{WS}+$", "", p).lower() for p in re.split(rf"(?<=[.!?]){WS}+", r["text"])]
        expected += [(r["book_id"], r["line_no"], i + 1, p) for i, p in enumerate(x for x in pieces if x)]
    got = [tuple(r) for r in books.book_sentence_tokens(t.book_lines).collect()]
    assert sorted(got) == sorted(expected)


def test_author_correlation_matches_numpy(spark, mid_dir):
    t = Tables(spark, mid_dir)
    comp = books.author_frequency_comparison(t.book_lines, t.stop_list).where(
        "proportion IS NOT NULL AND baseline IS NOT NULL").collect()
    got = {r["author"]: r for r in books.author_frequency_correlation(t.book_lines, t.stop_list).collect()}
    by = {}
    for r in comp:
        by.setdefault(r["author"], []).append((r["proportion"], r["baseline"]))
    for author, pairs in by.items():
        if len(pairs) < 3:
            assert author not in got
            continue
        x, y = np.array(pairs).T
        r = np.corrcoef(x, y)[0, 1]
        g = got[author]
        assert g["n"] == len(pairs) and g["df"] == len(pairs) - 2
        assert math.isclose(g["r"], r, abs_tol=1e-9)
        assert math.isclose(g["t"], r * math.sqrt((len(pairs) - 2) / (1 - r * r)), rel_tol=1e-7)
        z, half = math.atanh(r), 1.959964 / math.sqrt(len(pairs) - 3)
        assert math.isclose(g["conf_low"], math.tanh(z - half), abs_tol=1e-9)
        assert 0 <= g["p_value"] <= 1
