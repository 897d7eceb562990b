"""Operators on texts against brute-force versions, on small tables made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfit.llm import mixing, packing, simhash, substrings, surrogates, token_files, token_scan, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, size string, place string, replaced string"


def _texts():
    """Words drawn at random, with shared passages, near copies and odd texts."""
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 4) + rng.choice(["", "é", ",", "."]) for _ in range(n)]
    passage = words(60)
    texts = [" ".join(words(rng.randint(1, 200))) for _ in range(40)]
    texts += [" ".join(words(30) + passage[rng.randint(0, 9) :] + words(20)) for _ in range(10)]
    texts += [" ".join(passage[:40] + passage[:40]), texts[0], texts[0] + " tail", texts[3].upper(), "one two\n\nthree  four ", "", " \n", None, "<|endoftext|> a  b"]
    return texts


def _docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, "", "", ""), (None, None, None, "", "", "")], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def _components(n, linked):
    roots = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(roots[a], roots[b])
            changed |= roots[a] != roots[b]
            roots[a] = roots[b] = low
    return roots


def test_near_duplicates_link_all_close_fingerprints(spark):
    docs = _docs(spark).where("doc_id is not null")
    texts = _texts()
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    close = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == dict(enumerate(_components(len(texts), close)))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(got.values()))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (None, "u v w x y z"), (None, "u v w x y z"), (8, "k l m n o p")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == ["a b c d e f", "k l m n o p", "u v w x y z"] and {r.doc_id for r in kept} == {7, 8, None}


def test_links_within_a_shard_are_those_of_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    points = np.unique(np.concatenate([base, base ^ (np.uint64(1) << rng.integers(0, 63, 400, dtype=np.uint64)), base[:50] ^ np.uint64(0b11111)]))
    metrics = [(np.uint64(2**21 - 1), 1), (np.uint64(2**64 - 1), 4)], [(np.uint64(2**42 - 2**21), 1), (np.uint64(2**64 - 1), 4)], [(np.uint64(2**64 - 2**42), 1), (np.uint64(2**64 - 1), 4)]
    pairs = [np.stack(simhash.link_within(points, points, m, 4), axis=1) for m in metrics]
    at = {int(p): i for i, p in enumerate(points)}
    found = _components(len(points), [(at[int(a)], at[int(b)]) for a, b in np.concatenate(pairs)])
    want = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)
    assert found == _components(len(points), want.tolist())


def test_links_across_shards_and_blocks_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    crowd = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 20, (300, 3), dtype=np.uint64), axis=1)
    points = np.unique(np.concatenate([base, base ^ (np.uint64(0b1111) << rng.integers(0, 60, 300, dtype=np.uint64)), crowd]))
    distinct = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    at = {int(p): i for i, p in enumerate(points.view(np.int64))}
    want = _components(len(points), np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4).tolist())
    for most in (100_000, 40):
        links = simhash.near_links(distinct, 4, shard=60, most=most).collect()
        assert _components(len(points), [(at[r.a], at[r.b]) for r in links]) == want


def test_repeated_passages_are_removed_word_for_word(spark):
    docs, window = _docs(spark), 12
    # The smallest index, so that shards are cut into blocks.
    got = Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeated_passages(docs, window, index_words=16).collect())
    rows = [(r.doc_id, _words(r.text)) for r in docs.collect()]
    seen = Counter(tuple(w[a : a + window]) for _, w in rows for a in range(len(w) - window + 1))
    want = Counter()
    for doc_id, words in rows:
        gone = {a + i for a in range(len(words) - window + 1) if seen[tuple(words[a : a + window])] > 1 for i in range(window)}
        want[doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    assert got == want and any(k[2] for k in want)


def _ids(text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids, end]


def test_token_store_round_trip(spark, tmp_path):
    docs = _docs(spark)
    token_files.write_token_store(docs, VOCABULARY, 2, str(tmp_path / "store"))
    got = sorted(((r.doc_id is not None, r.doc_id, r.start), r.ids) for r in token_files.read_token_store(spark, str(tmp_path / "store")).collect())
    at, texts = 0, _texts()
    for (has_id, doc_id, start), ids in got:
        assert start == at
        at += len(ids) // 4
        if has_id:
            assert np.frombuffer(ids, "<u4").tolist() == _ids(texts[doc_id], 2)
    assert len(got) == len(texts) + 2


def test_packing_places_every_token_once_without_padding(spark):
    pieces = packing.pack(_docs(spark).where("doc_id is not null"), VOCABULARY, 1).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for doc_id, text in enumerate(_texts()):
        assert np.frombuffer(b"".join(i for _, i in sorted(documents[doc_id])), "<u4").tolist() == _ids(text, 1)
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048 and int(ends[-1]).bit_count() == 1


@pytest.mark.parametrize("block", [1, 3, 100])
def test_separator_scan_across_blocks_and_files(spark, tmp_path, block):
    stream = np.array([7, 8, 0, 0, 9, 9, 9, 0, 5, 6], "<u2")
    for name, ids in (("a", stream[:3]), ("b", stream[3:]), ("c", stream[:0])):
        (tmp_path / name).write_bytes(ids.tobytes())
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "length")
    got = token_scan.count_document_tokens(files, 0, id_bytes=2, block_ids=block).collect()
    assert sorted((r.document, r.start, r.n_tokens, r.path and r.path[-1], r.place) for r in got) == [(0, 0, 2, "a", 0), (1, 3, 0, "b", 0), (2, 4, 3, "b", 1), (3, 8, 2, None, None)]
    assert token_scan.count_document_tokens(files.limit(0), 0).count() == 0


def test_flat_files_keep_documents_that_hold_the_end_of_text_string(spark, tmp_path):
    from tokenizers import Tokenizer

    docs, tokenizer = _docs(spark), Tokenizer.from_file(VOCABULARY)
    separator = tokenizer.get_vocab_size()
    written = token_scan.write_flat_tokens(docs.repartition(3), VOCABULARY, separator, str(tmp_path / "flat"))
    files = spark.read.format("binaryFile").load(str(tmp_path / "flat")).select("path", "length")
    got = token_scan.count_document_tokens(files, separator, block_ids=64).join(written, ["path", "place"]).select("doc_id", "n_tokens").collect()
    want = [(r.doc_id, len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    assert Counter(map(tuple, got)) == Counter(want)


def test_mix_meets_targets_and_clamps_small_sources(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9), "big" if i % 10 else None, 0) for i in range(300)], "doc_id long, text string, source string, copies int")
    sized = mixing.measured(docs)
    weights = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.when(F.col("source").isNull(), 9.0).otherwise(1.0))
    plan = mixing.mixing_plan(sized, weights, share=1.0, max_epochs=3.0)
    sizes = {r.source: r.source_size for r in weights.collect()}
    targets = {r.source: r.target for r in plan.collect()}
    assert targets == {None: 3.0 * sizes[None], "big": sum(sizes.values()) - 3.0 * sizes[None]}
    mixed = mixing.mixed_documents(docs, plan)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.words_in("text")).alias("n")).collect()}
    assert mixed.columns == docs.columns and all(abs(taken[s] - targets[s]) <= 1 for s in targets)


def test_surrogates_are_consistent_distinct_and_alike(spark):
    # Invented people, numbers and addresses.
    texts = ["Mrs. Ada Stone, ada.stone7@mail.example.com; +1 (743) 555-3824!", "Mrs Stone paid with 4539 1488 0343 6467 from 10.20.30.40.", "Mr. John Stone met Mr. Paul Reed", "nothing 12 here", "", None]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts * 2)], "doc_id long, text string, replaced string")
    got = {r.doc_id: (r.text, r.replaced) for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [got[i] for i in range(6)] == [got[i + 6] for i in range(6)]
    assert [got[i][0] for i in (3, 4, 5)] == texts[3:] and [got[i][1] for i in range(6)] == [3, 3, 2, 0, 0, 0]
    for value in ("Ada Stone", "Stone", "ada.stone7", "555-3824", "4539 1488 0343 6467", "10.20.30.40", "Reed"):
        assert not any(value in (t or "") for t, _ in got.values())
    family = got[0][0].split(",")[0].split()[-1]
    assert got[1][0].split()[1] == family and got[2][0].split()[2] == family != got[2][0].split()[-1]


def test_names_are_replaced_with_and_without_title(spark):
    # Invented people.
    texts = [
        "Mr. John Stone called. Stone said that John's car, a gift to John Stone, was gone.", "Mrs. O'Brien and Mrs. Smith-Jones met Smith-Jones.", "Mr. J. Stone, Mr. J.R. Stone",
        "Dr. Ada Stone, Prof. Dr. Kim Reed", "Mrs. Ada Reed", "Frau von Stein", "Stone is hard.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    given, family = got[0].split()[1], got[0].split()[2].rstrip(".")
    assert got[0] == f"Mr. {given} {family} called. {family} said that {given}'s car, a gift to {given} {family}, was gone."
    assert not any(name in text for text in got[:6] for name in ("John", "Stone", "Brien", "Smith", "Jones", "Ada", "Reed", "Kim", "Stein"))
    assert got[2].count(f". {family}") == 2 and got[3].startswith(f"Dr. {got[4].split()[1]} {family}, Prof. Dr. ") and got[5].startswith("Frau von ")
    assert got[6] == texts[6]


def test_phone_numbers_as_written_within_a_country(spark):
    # Invented numbers; the last texts hold none.
    phones = ["01 23 45 67 89", "0171 2345678", "020 7946 0958", "612 345 678", "612 34 56 78", "91 234 56 78", "8 (495) 123-45-67", "(743)555-3824"]
    texts = [f"Call {p}, please." for p in phones] + ["1 612 345 678 people", "on 01.02.2024 at 10", "612.345.678 items"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.text, r.replaced) for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    assert [n for _, n in got] == [1] * len(phones) + [0] * 3 and [t for t, _ in got[len(phones) :]] == texts[len(phones) :]
    assert all(p not in t and shape(t) == shape(old) for p, (t, _), old in zip(phones, got, texts))


def test_long_values_do_not_use_up_the_stack(spark):
    # Made-up texts, each with one group repeated thousands of times.
    texts = ["x@a" + ".b" * 4000, "Mr. Stone" + "-Stone" * 5000, "Mr. Stone " + "Stone " * 5000, "Mr. " * 5000 + "Stone", "Mr. " + "J. " * 5000 + "Stone", "Mr. " + "J." * 5000 + " Stone", "+1" + " 23" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert len(got) == len(texts) and "Stone" not in got[1] + got[2] and not got[0].startswith("x@a.b")


def test_equal_values_in_other_spellings_scripts_and_genders(spark):
    # Invented people, numbers and addresses.
    texts = [
        "Dr. Παπαδόπουλος", "Госпожа Иванова", "Господин Иванов", "+1 743 555 3824", "+1 (743) 555-3824", "Ada.Stone@Mail.example.com", "ada.stone@mail.example.com",
        "Mrs. STONE", "Mrs. Stone", "4539 1488 0343 6467", "4539148803436467",
    ]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, replaced string")
    rows = surrogates.replace_personal_data(docs, "key", count_as=None).orderBy("doc_id").collect()
    got = [r.text for r in rows]
    assert {r.replaced for r in rows} == {"own"} and not set(got) & set(texts)
    assert re.fullmatch(r"Dr\. [Α-ώ]+", got[0]) and re.fullmatch(r"Госпожа [А-я]+а", got[1]) and re.fullmatch(r"Господин [А-я]+[вн]", got[2])
    digits = lambda t: re.sub(r"\D", "", t)
    assert digits(got[3]) == digits(got[4]) and got[4].startswith("+1 (") and got[5].lower() == got[6] and got[5][0].isupper()
    assert got[7] == got[8].replace("Mrs. ", "mrs. ").upper().replace("MRS. ", "Mrs. ") and digits(got[9]) == got[10]
    others = [r.text for r in surrogates.replace_personal_data(docs, "another key").orderBy("doc_id").collect()]
    assert not set(got) & set(others)


def test_many_names_share_no_surrogate(spark):
    values = spark.range(500).select(F.lit("family").alias("kind"), F.concat(F.lit("Name"), "id").alias("value"))
    drawn = surrogates.draw_surrogates(values, "key").collect()
    assert len({r.surrogate for r in drawn}) == len(drawn) == 500


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('klmnp')}" for _ in range(40)]
        toxic = int(i % 5 == 0)
        rows.append((i, " ".join(words + toxic * rng.sample(["vile", "nasty", "awful", "rotten"], 2)), toxic))
    table = spark.createDataFrame([*rows, (None, None, None), (600, "", None)], "doc_id long, text string, label int")
    labels = table.where("doc_id % 4 <> 0").select("doc_id", "label")
    got = toxicity.score_toxicity(table, labels).collect()
    held = [(r.predicted, rows[r.doc_id][2]) for r in got if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 4 == 0]
    assert np.mean([a == b for a, b in held]) > 0.95 and all(0 <= r.score <= 1 for r in got) and len(got) == 602
    assert toxicity.without_toxic(table, labels).columns == table.columns
    assert {r.predicted for r in toxicity.score_toxicity(table, labels.where("label = 0")).collect()} == {0}


def test_copies_of_labelled_texts_find_them_without_telling_words(spark):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=3)) for _ in range(30))
    rows = [(i, text() + (" vile" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    # The only toxic text with these words, and a copy of it without a label.
    rows += [(200, "mnop nopq opqr pqrs", 1), (201, "mnop nopq opqr pqrs", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(table, table.select("doc_id", "label")).collect()}
    assert got[201].neighbours == [200] and got[201].words == [] and got[201].predicted == 1
    assert got[0].words == ["vile"]


def test_empty_tables(spark, tmp_path):
    docs = _docs(spark).limit(0)
    none = spark.createDataFrame([], "doc_id long, label int")
    token_files.write_token_store(docs, VOCABULARY, 2, str(tmp_path / "none"))
    for result in (
        simhash.near_duplicates(docs), substrings.remove_repeated_passages(docs), packing.pack(docs, VOCABULARY, 1),
        surrogates.replace_personal_data(docs, "key"), toxicity.score_toxicity(docs, none), token_files.read_token_store(spark, str(tmp_path / "none")),
    ):
        assert result.count() == 0


def test_nearest_examples_match_all_cosines(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    rng = np.random.default_rng(5)
    words, vectors = 60, []
    for _ in range(500):
        # A few words are in most texts, the others are rare.
        terms = np.flatnonzero(rng.random(words) < np.where(np.arange(words) < 5, 0.6, 0.05))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / max(np.linalg.norm(weights), 1e-9)))
    dense = np.zeros((500, words))
    for i, (terms, weights) in enumerate(vectors):
        dense[i, terms] = weights
    index = toxicity.BlockMaxIndex(list(range(400)), [0] * 400, vectors[:400], words)
    asked = [i for i in range(400, 500) if len(vectors[i][0])]
    for i, (found, cosines) in zip(asked, index.nearest([vectors[i] for i in asked], 7)):
        exact = dense[:400] @ dense[i]
        np.testing.assert_allclose(cosines, np.sort(exact[exact > 0])[::-1][:7])
        np.testing.assert_allclose(exact[index.ids[found]], cosines)
