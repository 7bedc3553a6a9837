"""Line removal against a brute-force search, on made-up texts."""

from __future__ import annotations

import random

from sparktext.llm.repeated_lines import aligned_lines, without_repeated_lines


def runs_of(lines, least=25):
    """Every run of adjacent lines with enough characters, with the places of its lines."""
    for i in range(len(lines)):
        for j in range(i + 1, len(lines) + 1):
            if sum(map(len, lines[i:j])) >= least:
                yield tuple(lines[i:j]), range(i, j)


def test_same_lines_go_as_by_brute_force(spark):
    r, source = random.Random(4), [f"line {i} " + "x" * (i % 4 * 7) for i in range(60)]
    texts = []
    for k in range(60):  # lines of one source in their order, so that all common blocks are in order too
        start = r.randrange(50)
        lines = [x for x in source[start:start + 12] if r.random() < 0.8]
        lines.insert(r.randrange(len(lines) + 1), f"a line that only text {k} has")
        texts.append(lines)
    want, seen = {}, set()
    for k, lines in enumerate(texts):
        gone = {i for run, places in runs_of(lines) if run in seen for i in places}
        want[k] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
        seen |= {run for run, _ in runs_of(lines)}
    docs = spark.createDataFrame([(k, "\n".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    got = {x.doc_id: x.text for x in without_repeated_lines(docs).collect()}
    assert got == want and sum(len(a) < len("\n".join(b)) for a, b in zip(want.values(), texts)) > 40


def test_moved_passages_go_and_moved_lines_stay():
    passage, line = 300, 30
    assert aligned_lines([(0, 9, 0, passage), (1, 0, 1, line), (2, 1, 2, line)]) == [0, 1, 2]
    assert aligned_lines([(i, 99 - i, i, line) for i in range(100)]) == [99]
    assert aligned_lines([(i, 9 - i, i, passage) for i in range(10)]) == list(range(10))


def test_repeated_ids_lose_lines_by_their_own_text(spark):
    line, own = "a line that an earlier text has, too", "this line is nowhere else at all"
    rows = [(1, line), (2, f"{line}\nend"), (2, f"{own}\nend"), (None, line), (3, None)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 0, x.text or "", x.n_removed) for x in got) == [
        (0, line, 0), (1, line, 0), (2, "end", 1), (2, f"{own}\nend", 0), (3, "", 0)]


def test_lines_out_of_order_go_while_earlier_texts_hold_them(spark):
    lines = [f"line {i} that all of these texts have" for i in range(9)]
    texts = [lines] * 8 + [lines[::-1], ["a line that only this text has", *lines[::-1]]]
    got = without_repeated_lines(spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string"))
    left = {x.doc_id: x.text for x in got.collect()}
    assert left == {0: "\n".join(lines), **dict.fromkeys(range(1, 8), ""), 8: lines[8], 9: "a line that only this text has"}


def test_each_block_is_tried_with_all_its_holders(spark):
    r, source = random.Random(8), [f"line {i} of one common source" for i in range(14)]
    texts = [r.sample(source, r.randint(3, 14)) for _ in range(40)]
    want = {}
    for k, lines in enumerate(texts):  # single lines are blocks here
        holders = {i: [(e, x.index(line)) for e, x in enumerate(texts[:k]) if line in x] for i, line in enumerate(lines)}
        left, turn = set(holders), 0
        while any(len(holders[i]) > turn for i in left):
            pairs = {}
            for i in [i for i in left if len(holders[i]) > turn]:
                pairs.setdefault(holders[i][turn][0], []).append((i, holders[i][turn][1], i, len(lines[i])))
            left, turn = left.difference(*map(aligned_lines, pairs.values())), turn + 1
        want[k] = "\n".join(lines[i] for i in sorted(left))
    docs = spark.createDataFrame([(k, "\n".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    assert {x.doc_id: x.text for x in without_repeated_lines(docs).collect()} == want
