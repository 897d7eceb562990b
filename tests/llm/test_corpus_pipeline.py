"""All stages from documents to packed sequences, on texts made up for the test."""

import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(pieces):
    """The texts that packed pieces hold."""
    tokenizer, documents = Tokenizer.from_file(VOCABULARY), {}
    for piece in sorted(pieces, key=lambda p: (p.document, p.start)):
        documents.setdefault(piece.document, []).append(piece.ids)
    ids = [np.frombuffer(b"".join(parts), "<u4").tolist() for parts in documents.values()]
    assert all(x[-1] == 1 for x in ids)
    return Counter(tokenizer.decode(x[:-1], skip_special_tokens=False) for x in ids)


def test_stages_hand_on_whole_documents(spark, tmp_path):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))
    rows = [(i, words(60) + (" vile nasty" if i % 4 == 0 else ""), "own", f"s{i % 3}", None) for i in range(80)]
    rows += [(200, rows[1][1], "copy", "s1", 7), (201, "Mrs. Ada Stone wrote. " + words(40), "person", None, 7), (202, None, None, "s2", 1), (203, "", None, None, None), (202, None, None, "s2", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, replaced string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    assert not any("vile" in (r.text or "") for r in kept["toxicity"]) and len(kept["toxicity"]) == 65
    # The copy and all but one of the texts without words are gone.
    assert len(kept["near duplicates"]) == 62 and len({r.text for r in kept["near duplicates"] if r.text}) == 61
    person = next(r for r in kept["personal data"] if r.doc_id == 201)
    assert "Stone" not in person.text and person.replaced == "person" and person.n_chars == len(person.text)
    assert _texts(kept["packing"]) == Counter(r.text or "" for r in kept["source mix"])


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
