"""Each operator on small rows with known answers, brute-force comparisons and odd input.

All texts, names, numbers and keys below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktext.llm import (contamination, exact_duplicates, language_id, near_duplicates, packing, page_text, pseudonyms,
                           repeated_lines, token_counts, tool_calls)
from sparktext.llm.components import connected_components
from sparktext.llm.digest_index import DigestIndex
from sparktext.llm.tokens import default_tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ba", "ke", "li", "mo") for b in ("ra", "te", "nu") for c in ("s", "x", "n", "do")]


def docs_of(spark, texts, start=0):
    return spark.createDataFrame([(i + start, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def prose(seed, n=80):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


ODD = [None, "", " \n\t ", "one", "Same text", "same  text", "Same text", "é ß 日本 🙂", "x" * 100_000, "a b " * 30_000]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_components(spark):
    edges = [(5, 4), (4, 9), (9, 2), (7, 8), (3, 3), (8, 7), *[(100 + i, 101 + i) for i in range(40)]]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {5: 2, 4: 2, 9: 2, 2: 2, 7: 7, 8: 7, **{100 + i: 100 for i in range(41)}}


def test_near_duplicates_match_brute_force(spark):
    r, texts = random.Random(3), list(ODD)
    for k in range(12):
        base = prose(k, r.choice([4, 6, 40, 120])).split()
        for _ in range(r.randint(1, 6)):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    got = near_duplicates.near_duplicate_classes(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_exact_duplicates(spark):
    texts = [*ODD, "Same\ttext", prose(1), prose(1) + " "]
    got = {r.doc_id: r for r in exact_duplicates.exact_duplicates(docs_of(spark, texts)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(plain):
        same = [j for j, u in enumerate(plain) if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (same[0], len(same), i == same[0])
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    gone = spark.createDataFrame([(bytearray(hashlib.sha256(b"one").digest()),)], "digest binary")
    left = exact_duplicates.exact_duplicates(docs_of(spark, texts), gone).where("doc_id = 3").first()
    assert (left.keep_id, left.group_size, left.kept) == (None, 0, False)


def test_digest_index_follows_a_dictionary():
    r, index, live = np.random.default_rng(5), DigestIndex(16), {}
    for step in range(30):
        keys = r.integers(0, 1 << 62, (400, 4)).astype(np.uint64)
        if live:
            keys[:50] = np.array(list(live), np.uint64)[:50]
        keys = np.unique(keys, axis=0)
        ids, counts = r.integers(0, 10**6, len(keys)), r.integers(1, 5, len(keys))
        index.insert(keys, ids, counts)
        for k, i, n in zip(map(tuple, keys.tolist()), ids.tolist(), counts.tolist()):
            low, total = live.get(k, (i, 0))
            live[k] = (min(low, i), total + n)
        if step % 3 == 2:
            out = list(live)[::5]
            index.remove(np.array(out, np.uint64))
            for k in out:
                del live[k]
    keys, ids, counts = index.live()
    assert {tuple(k): (i, n) for k, i, n in zip(keys.tolist(), ids.tolist(), counts.tolist())} == live


def test_language_on_held_out_texts(spark):
    letters = {"aa": "aeioulmnr", "bb": "aeiutkspz", "cc": "oöüäskvjh"}
    rows = []
    for i in range(240):
        lang, r = list(letters)[i % 3], random.Random(i)
        rows.append((i, " ".join("".join(r.choice(letters[lang]) for _ in range(r.randint(2, 8))) for _ in range(30)), lang))
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 + 3", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.predicted_languages(docs).collect()}
    held = [i for i, _, _ in rows if got[i].held_out]
    assert held and sum(got[i].lang_pred == rows[i][2] for i in held) >= 0.98 * len(held)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.keep_identified(docs).columns == docs.columns
    assert {r.lang_pred for r in language_id.predicted_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(default_tokenizer())
    texts = [*ODD, prose(2, 3000), "it's  'll\n\n x", "one  <|endoftext|> two<|endoftext|>"]
    pieces = packing.cut_pieces(docs_of(spark, texts)).collect()
    for i, text in enumerate(texts):
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in mine), "<u4").tolist()
        assert ids == own.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p.length == len(p.ids) // 4 and p.length & (p.length - 1) == 0 and p.length <= 1024 for p in mine)
    numbered = packing.packed_pieces(docs_of(spark, texts)).toPandas()
    assert numbered["sequence_id"].is_unique and (numbered["offset"] == 0).all()


@pytest.mark.parametrize("rule", ["first", "last"])
def test_token_counts_match_offsets(spark, rule):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(default_tokenizer())
    texts = ["First line\nsecond, line\n\n\nlast", "end <|endoftext|>\n<|endoftext|>next", "naïve café\r\n x", "", None, "\n"]
    rows = token_counts.section_token_counts(docs_of(spark, texts), rule=rule).collect()
    for i, text in enumerate(texts):
        places = [a if rule == "first" else b - 1 for a, b in own.encode(text or "", add_special_tokens=False).offsets]
        mine = [r for r in rows if r.doc_id == i]
        assert [r.n_tokens for r in mine] == [sum(r.start <= p < r.end for p in places) for r in mine]
        assert sum(r.n_tokens for r in mine) == len(places) == mine[0].doc_tokens
    spans = docs_of(spark, ["alpha beta gamma"]).withColumn("parts", F.expr("array(struct(0 as start, 7 as end), struct(7 as start, 99 as end))"))
    crossing = token_counts.section_token_counts(spans, "parts", rule=rule).orderBy("section").collect()
    assert [r.n_crossing for r in crossing] == [1, 1] and sum(r.n_tokens for r in crossing) == crossing[0].doc_tokens


PAGE = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies, always.</div><div class="content"><h1>A title</h1><p>First <i>para</i>graph,
with &amp; some text. More of it; yes.<p>Short.<ul><li>one<li>two</ul><p>The last paragraph, which is long enough. Really.
<form><p>Sign up, now.</p></form></div><aside>Other.</aside><section id="comments"><p>I do not agree, at all, friend.</p></section>
<footer>&copy; us</footer>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "<p>a &lt; b"), (3, "v", "<script>x</script>")], "page_id long, url string, html string")
    got = [(r.page_id, r.text, r.n_chars) for r in page_text.page_texts(pages).orderBy("page_id", F.desc("n_chars")).collect()]
    want = "A title First paragraph, with & some text. More of it; yes. Short. one two The last paragraph, which is long enough. Really."
    assert got == [(1, want, len(want)), (2, "", 0), (3, "a < b", 5), (3, "", 0)]


def test_repeated_lines(spark):
    a, b, c = "the first shared line of text", "another line that both hold", "a line of its own here"
    texts = [f"{a}\n{b}\n{c}", f"intro\n{a}\n{b}\nend", f"{b}\n\nyes", "yes\nno", None, ""]
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.without_repeated_lines(docs_of(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("intro\nend", 2), 2: ("\nyes", 1), 3: ("yes\nno", 0), 4: (None, 0), 5: ("", 0)}
    assert repeated_lines.aligned_lines([(0, 5, 0, 30), (1, 0, 1, 30), (2, 1, 2, 30)]) == [1, 2]  # order differs: the longer run


def test_contained_items(spark):
    item, other = prose(50, 30), prose(51, 12)
    texts = [prose(1, 500) + " " + item.upper() + " " + prose(2, 300), prose(3, 400), item, " ".join(item.split()[:14]), None, "", other + " x"]
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, ""), (8, other)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in contamination.contained_items(docs_of(spark, texts), items).collect()}
    want = {(i, j): len(shingles(t) & shingles(q)) / len(shingles(q)) for i, t in enumerate(texts) for j, q in ((7, item), (8, other))}
    assert got == {k: pytest.approx(v) for k, v in want.items() if v >= 0.75} and len(got) == 3
    left = contamination.drop_contaminated(docs_of(spark, texts), items)
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 5] and left.columns == docs_of(spark, texts).columns


def luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10


def test_pseudonyms_keep_format_and_links(spark):
    values = ["4539 1488 0343 6467", "+1 (524) 555-0124", "97.60.249.90", "ann.b9@mail.example.com", "2016-02-29", "31/12/1999", "123-45-6789"]
    kept = ["4539 1488 0343 6468", "30.02.2001", "999.1.1.1", "3.14", "chapter 12"]
    texts = [" and ".join(values + kept), " or ".join(reversed(values)), None, "", "clean text"]
    rows = pseudonyms.pseudonymised(docs_of(spark, texts), "key").orderBy("doc_id").collect()
    new = rows[0].text.split(" and ")
    assert new[len(values):] == kept and all(a != b for a, b in zip(new, values))
    assert rows[1].text.split(" or ") == list(reversed(new[:len(values)]))  # equal values stay linked
    assert [re.sub(r"\d", "0", x) for x in new[:3:2]] == [re.sub(r"\d", "0", x) for x in (new[0], new[2])]
    assert luhn(re.sub(r"\D", "", new[0])) == 0 and re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", new[1])
    assert all(int(x) < 256 for x in new[2].split(".")) and new[3].endswith("@mail.example.com")
    assert [r.text for r in rows[2:]] == texts[2:] and [r.n_replaced for r in rows] == [7, 7, 0, 0, 0]


def test_pseudonyms_are_a_permutation(spark):
    days = spark.range(0, 73049, 7).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    new = pseudonyms.pseudonymised(days, "key")
    assert new.select("text").distinct().count() == days.count() == new.where("to_date(text) between '1900-01-01' and '2099-12-31'").count()


def test_tool_calls(spark):
    schema = {"look": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}}
    calls = [(1, "a", 1, "look", '{"q": {"$ref": "b"}, "n": 2.0}'), (1, "b", 2, "look", '{"n":1,"q":"é"}'), (1, "c", 3, "look", '{"n":1}'),
             (1, "d", 4, "other", "{"), (2, "x", 1, "look", '{"q":{"$ref":"y"}}'), (2, "y", 2, "look", '{"q":{"$ref":"x"}}'),
             (3, "a", None, "gone", None), (None, "a", 1, "look", "{}"), (1, "b", 2, "look", '{"n":1,"q":"é"}')]
    results = [(1, "b", 9, "late"), (1, "b", 5, "first"), (1, "z", 5, "nobody asked"), (2, "a", 1, "elsewhere")]
    rows = tool_calls.linked_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, position int, name string, arguments string"),
                                        spark.createDataFrame(results, "conv_id long, call_id string, position int, content string"), schema).collect()
    got = {(r.conv_id, r.call_id): (r.step, r.arguments, r.error, r.result) for r in rows}
    assert len(rows) == len(got) == 7
    assert got[1, "a"] == (1, '{"n":2,"q":{"$ref":"b"}}', None, None) and got[1, "b"] == (0, '{"n":1,"q":"é"}', None, "first")
    assert got[1, "c"][2] == "$.q: missing" and got[1, "d"][1:3] == (None, "not valid JSON")
    assert got[2, "x"][0] is None and got[2, "y"][0] is None and got[3, "a"][1:] == ("{}", "unknown tool", None)
    assert json.loads(tool_calls.canonical_json({"b": [1.5, True, None], "a": "x"})) == {"a": "x", "b": [1.5, True, None]}


@pytest.mark.parametrize("apply", [
    near_duplicates.near_duplicate_classes, near_duplicates.drop_near_duplicates, exact_duplicates.exact_duplicates,
    exact_duplicates.drop_exact_duplicates, language_id.predicted_languages, language_id.keep_identified, packing.packed_pieces,
    token_counts.section_token_counts, repeated_lines.without_repeated_lines, lambda d: pseudonyms.pseudonymised(d, "k"),
    lambda d: contamination.contained_items(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_and_odd_rows(spark, apply):
    assert apply(docs_of(spark, [])).count() == 0
    odd = docs_of(spark, [*ODD, prose(1), prose(1)]).union(spark.createDataFrame([(None, "no id", None, None, None), (0, None, None, None, None)], DOCS))
    clashing = odd.selectExpr("*", "1 as score", "2 as component_id", "3 as shingle", "4 as digest", "5 as n", "6 as `a.b`")
    assert apply(clashing).count() > 0


def test_pipeline_stages(spark, small_dir):
    from tokenizers import Tokenizer

    import corpus_pipeline
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = stage(spark, docs, small_dir), docs
        assert docs.columns == before.columns and 0 < docs.count() <= before.count()
    sequences = corpus_pipeline.run(spark, small_dir).orderBy("doc_id", "start").collect()
    ids = {r.doc_id: b"" for r in sequences}
    for r in sequences:
        ids[r.doc_id] += bytes(r.ids)
    own = Tokenizer.from_file(default_tokenizer())
    assert {i: own.decode(np.frombuffer(x, "<u4")[:-1].tolist(), skip_special_tokens=False) for i, x in ids.items()} == {
        r.doc_id: r.text for r in docs.collect()}


def test_blocks_whose_lines_occurred_elsewhere(spark):
    texts = ["a short line\nyes", "no\nanother short one", "a short line\nanother short one\nmine", "a short line\nanother short one\nours"]
    texts += ["the first long line of this text\nthe second long line of this text", "the second long line of this text\nthe first long line of this text",
              "the second long line of this text\nwords\nthe first long line of this text\nend"]
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(docs_of(spark, texts)).collect()}
    assert got[2] == texts[2] and got[3] == "ours"
    assert got[6] == "words\nend"  # one line is in order with the fifth text, the other with the sixth


def test_near_duplicates_of_a_table_with_every_row_twice(spark):
    r, texts = random.Random(8), []
    for k in range(150):
        base = prose(1000 + k, 60).split()
        copy = list(base)
        copy[r.randrange(len(copy))] = "changed"
        texts += [" ".join(base), " ".join(copy)]
    docs = docs_of(spark, texts)
    sets = [shingles(t) for t in texts]
    want = {i: i - 1 if i % 2 and 100 * len(sets[i] & sets[i - 1]) >= 75 * len(sets[i] | sets[i - 1]) else i for i in range(len(texts))}
    got = near_duplicates.near_duplicate_classes(docs.union(docs)).collect()
    assert len(got) == 2 * len(texts) and {x.doc_id: x.component_id for x in got} == want


def test_texts_in_no_learned_language_go(spark):
    letters = {"aa": "aeioulmnr", "bb": "aeiutkspz", "cc": "oöüäskvjh", None: "bcdfgqwxy"}  # made-up languages; the last has no label
    rows = []
    for i in range(400):
        lang, r = list(letters)[i % 4], random.Random(i)
        rows.append((i, " ".join("".join(r.choice(letters[lang]) for _ in range(r.randint(2, 8))) for _ in range(60)), lang))
    kept = {r.doc_id for r in language_id.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert kept == {i for i, _, lang in rows if lang}


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div>", "</div>")])
def test_page_text_beside_a_long_section(start, end):
    long = " ".join(f"<p>{prose(k, 60)}, and so on.</p>" for k in range(5))
    closing = prose(9, 25) + ", at last."
    page = f"<body><nav><p>Menu</p></nav>{start}<h1>A title</h1><div>{long}</div><p>{closing}</p>{end}</body>"
    assert page_text.main_text(page) == " ".join(["A title", *(f"{prose(k, 60)}, and so on." for k in range(5)), closing])


def test_exact_duplicates_with_repeated_ids(spark):
    rows = [(1, "x"), (2, "x"), (2, "only here"), (3, "twice"), (3, "twice"), (None, "x"), (None, "no id"), (None, "no  id"), (4, "plain")]
    left = exact_duplicates.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in left) == [(0, "no id"), (1, "x"), (2, "only here"), (3, "twice"), (4, "plain")]
