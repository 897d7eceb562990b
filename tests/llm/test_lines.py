"""Dropping shared lines against counting them all, on texts made up for the test."""

import random
from collections import Counter

import pytest

from panelfit.llm.lines import drop_repeated_lines

SPACE = " \t\n\v\f\r"


def _docs():
    rng = random.Random(4)
    common = ["All rights reserved.", " all RIGHTS reserved.\t", "ÄÖ", "äö", "", "  ", "ab", "x" * 5000]
    texts = ["\n".join(rng.choice(common) if rng.random() < 0.5 else f"line {rng.random()}" for _ in range(rng.randint(1, 12))) for _ in range(60)]
    texts += [None, "", "\n", "\n\n", texts[0], texts[0], "one line " * 20_000, "one line " * 20_000]
    rows = [(i, t, f"s{i}", "taken") for i, t in enumerate(texts)]
    return rows + [(None, "no id\nab", None, None), (None, "no id\nab", None, None), (3, "twice\ntwice", "", ""), (3, "twice\ntwice", "", "")]


def _without(rows, least, chars, keep_first):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    texts, first = Counter(), {}
    for doc, text, *_ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            texts[k] += 1
            first[k] = min((d for d in (first.get(k), doc) if d is not None), default=None)
    out = []
    for doc, text, source, _ in rows:
        kept, seen = [], set()
        for line in (text or "").split("\n"):
            k = key(line)
            if len(k) < chars or texts[k] < least or (keep_first and first[k] == doc and k not in seen):
                kept.append(line)
            seen.add(k)
        lines = (text or "").count("\n") + 1
        out.append((doc, text if text is None else "\n".join(kept), source, lines, lines - len(kept)))
    return Counter(out)


@pytest.mark.parametrize("least, chars, keep_first, bits, sent", [(10, 1, False, 1 << 20, 1000), (2, 3, True, 1 << 20, 1000), (2, 1, True, 1 << 16, 0), (3, 3, False, 1 << 20, 0)])
def test_shared_lines_go(spark, least, chars, keep_first, bits, sent):
    rows = _docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines string").repartition(5)
    kept = drop_repeated_lines(docs, least, chars, keep_first, bits, sent)
    assert kept.columns == ["doc_id", "text", "source", "n_lines", "n_dropped"]
    assert Counter(map(tuple, kept.collect())) == _without(rows, least, chars, keep_first)
    assert drop_repeated_lines(docs.limit(0), bits=1 << 16).count() == 0
