"""Token alignment against a plain computation over whole texts, and merge pieces against whole merges."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contrail.llm import alignment
from contrail.llm.alignment import align_tokenizers, piece_model
from contrail.llm.merge_path import common_groups, cut_path
from contrail.llm.tables import staged
from contrail.llm.token_files import tokenizer_file

ENDS = st.sets(st.integers(1, 60)).map(lambda s: np.array(sorted(s), np.int64))


@settings(deadline=None, max_examples=300)
@given(ENDS, ENDS, st.integers(1, 9))
def test_pieces_make_the_whole_merge(a, b, work):
    i, j = cut_path(a, b, work)
    merged = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
    for p, q in zip(i, j):
        assert merged[: p + q] == sorted([(x, 0) for x in a[:p]] + [(x, 1) for x in b[:q]])
    assert (np.diff(i + j)[:-1] == work).all()
    both = sorted(set(a.tolist()) & set(b.tolist()))
    for ends, found in zip((a, b), common_groups(a, b, work)):
        assert found.tolist() == np.searchsorted(both, ends).tolist()


def _plain(rows):
    """The whole texts, encoded and compared end by end."""
    a = Tokenizer.from_str(tokenizer_file())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=piece_model())
    out, links, docs = [], [], Counter()
    for _, text in rows:
        pieces = [b.id_to_piece(i) for i in b.encode(text or "")]
        lengths = [1 if b.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(b.encode(text or ""), pieces)]
        if not text or "▁" in text:
            out.append([0, 0, 0, 0, ""])
            links.append([])
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        ends_a = np.cumsum([len(a.id_to_token(i)) for i in ids_a]).tolist()  # one character for each byte
        ends_b = np.cumsum(lengths).tolist()
        assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
        groups, cut = [], sorted(set(ends_a) & set(ends_b))
        for lo, hi in zip([0, *cut], cut):
            groups.append(([i for i, e in zip(ids_a, ends_a) if lo < e <= hi], [i for i, e in zip(ids_b, ends_b) if lo < e <= hi]))
        found = [(x, y) for g in groups for x in g[0] for y in g[1]]
        links.append(found)
        docs.update(set(found))
        out.append([len(ids_a), len(ids_b), len(groups), len(found), ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)])
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    return [(i, *o[:4], sum(docs[p] == best[p[0]] for p in l), sum(docs[p] for p in l), o[4]) for (i, _), o, l in zip(rows, out, links)]


def _check(spark, rows):
    out = align_tokenizers(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_a string"), tokenizer_file(), piece_model())
    assert sorted(map(tuple, out.collect()), key=str) == sorted(_plain(rows), key=str)


def test_odd_texts(spark):
    """Made-up texts: white space of all kinds, other scripts, special tokens' strings, and characters that B writes as spaces."""
    texts = [None, "", " ", "  a  b", "a b ", "tab\t x\n y\n\n  z", "It's 12,345 words; isn't it?", "日本語 の文 \U0001f600 ok", "a b 　 c", "x ▁ y", "<|endoftext|> and <s> </s>", "été à Noël !", "a\x00b \x7f c", "un mot " * 3000, "Zz9/+" * 4000, "a b", "a b"]
    _check(spark, [*enumerate(texts), (None, "a b"), (3, "a b")])


def test_given_texts(spark, small_dir):
    _check(spark, [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_no_tokens(spark, texts):
    assert align_tokenizers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file(), piece_model()).count() == len(texts)


def test_kept_words_are_bounded_in_bytes(monkeypatch):
    """Made-up text without spaces, which makes each text one long word."""
    monkeypatch.setattr(alignment, "CACHED_BYTES", 1 << 16)
    aligner = alignment.Aligner(alignment.ByteLevel(alignment.tokenizer_file()), alignment.Pieces(alignment.piece_model()))
    for i in range(60):
        assert aligner.look_up([(" " + chr(0x4E00 + i) * 400).encode()]).tolist() == [len(aligner.known) - 1]
    assert len(aligner.known) < 60 and aligner.held < 1 << 18


def test_large_rows_make_small_row_groups(spark):
    rows = spark.range(0, 40, 1, 1).select(F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda i: F.xxhash64(i, "id")).alias("values"))
    path = staged(rows, "large-rows", 1 << 20).inputFiles()[0].removeprefix("file://")
    assert pq.ParquetFile(path).metadata.num_row_groups > 4
