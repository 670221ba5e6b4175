"""The corpus pipeline on a small table: what each stage drops, and that clean documents come through."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallyflow.llm.bpe import default_vocabulary


def test_a_repeated_row_comes_out_once(spark, documents, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    rows = [(i, text(60)) for i in range(40)]
    # Rows 1 and 2 are delivered again; toxic texts made up for the test, told by one invented word.
    toxic = [(1000 + i, text(20) + " vlumpt vlumpts " + text(20)) for i in range(60)]
    documents(rows + rows[1:3] + rows[1:2] + toxic).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 1) for i, _ in toxic] + [(i, 1, 0) for i, _ in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(default_vocabulary())
    tokens = {i: len(library.encode(t, add_special_tokens=False).ids) + 1 for i, t in rows}
    packed = {i: sum(p.length for p in pieces if p.doc_id == i) for i in {p.doc_id for p in pieces}}
    assert packed == tokens


def test_stages_take_effect(spark, documents, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    copy, near, passage = text(80), text(120), text(70)
    # Four changed words touch 20 of 196 shingles: the copies have a similarity of 176 / 216 = 0.81.
    words = text(200).split()
    changed = " ".join("changed" if i in (30, 70, 110, 150) else w for i, w in enumerate(words))
    rows = [(i, text(60)) for i in range(30)] + [(100, copy), (101, copy), (200, near), (201, near + " end"), (210, " ".join(words)), (211, changed),
                                                   (300, text(30) + " " + passage + " é"), (301, text(30) + " " + passage + " ü")]
    # Toxic texts made up for the test, told by one invented word.
    toxic = [(1000 + i, text(20) + " vlumpt vlumpts " + text(20)) for i in range(60)]
    labelled = [(2000 + i, text(40)) for i in range(60)]
    docs = documents(rows + toxic + labelled + [(3000, None), (3001, "")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 1) for i, _ in toxic] + [(i, 1, 0) for i, _ in labelled]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    library = Tokenizer.from_file(default_vocabulary())
    texts = {i: library.decode(t[:-1], skip_special_tokens=False) for i, t in ids.items()}
    assert not any(1000 <= i < 2000 for i in texts)
    assert {i: texts[i] for i in range(30)} == dict(rows[:30])
    assert {i for i in texts if 100 <= i < 300} == {101, 200, 210}
    assert len(texts[300]) < len(rows[-2][1]) - 200 and rows[-2][1].startswith(texts[300][:100])
    assert len({3000, 3001} & texts.keys()) == 1


def test_an_id_with_two_texts_keeps_both(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (1, "b", "z"), (None, "c", None), (1, "b", "z")], "doc_id bigint, text string, text_sha256 string")
    left = corpus_pipeline.drop_exact_copies(spark, rows, "")
    assert left.columns == rows.columns and sorted(map(str, map(tuple, left.collect()))) == ["(1, 'b', 'z')", "(2, 'a', 'y')", "(None, 'c', None)"]
