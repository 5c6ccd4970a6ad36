"""A small corpus on its way through the pipeline, from raw documents to token sequences."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_documents_become_sequences(spark, tmp_path):
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ale", "ire", "one", "ust", "end")]
    prose = lambda seed, n: " ".join(np.random.default_rng(seed).choice(words, n))
    texts = [prose(i, 60 + 40 * i) for i in range(30)]
    rows = [(i, t, "en", f"site{i % 2}.org", len(t)) for i, t in enumerate(texts)]
    # Made up for the test: a copy, a document of one repeated line, and one with an invented person.
    rows += [
        (100, texts[5], "en", "site1.org", len(texts[5])), (101, "spam spam spam\n" * 80, "en", "site0.org", 0),
        (102, f"{prose(99, 300)} said Mr Zebulon Quax", "en", "site0.org", 0), (103, None, "en", None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()

    kept = {r.doc_id for r in pieces}
    assert {100, 101, 103}.isdisjoint(kept) and len(kept & set(range(30))) >= 28
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences = {}
    for r in pieces:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id < 30 and r.piece == 0 and r.length < corpus_pipeline.SEQUENCE:
            assert ids.tolist() == [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        if r.doc_id == 102:
            text = tokenizer.decode(ids[:-1].tolist()).replace(" ", "").replace("</w>", " ")
            assert "said mr" in text and "zebulon" not in text and "quax" not in text
    for places in sequences.values():
        places.sort()
        ends = [a + n for a, n in places]
        assert [a for a, _ in places] == [0, *ends[:-1]] and ends[-1] <= corpus_pipeline.SEQUENCE and len(places) <= corpus_pipeline.MOST_DOCUMENTS
