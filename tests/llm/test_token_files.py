"""Token files: exact round trips."""

import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from contrail.llm import ans, token_files
from contrail.llm.tables import shared_folder
from contrail.llm.token_files import PieceEncoder, read_tokens, tokenized_documents, tokenizer_file, write_tokens


@pytest.mark.parametrize("n", [0, 1, 511, 2048 * 3 + 1, 1_300_000])
def test_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    table = ans.Table(ans.scaled(np.bincount(ids, minlength=3)))
    coded = ans.encode(ids, table)
    assert np.array_equal(ans.decode(coded, table), ids)
    if n > 1_000_000:
        first = ans.CHECKPOINT_STEPS * coded.lanes
        assert len(coded.states) > 1 and np.array_equal(ans.decode_part(coded, 1, table), ids[first : 2 * first])
        p = np.bincount(ids) / n
        bits = -np.sum(p[p > 0] * np.log2(p[p > 0]))
        assert 32 * len(coded.words) < 1.01 * n * bits


def want(docs):
    """Encode each text on its own with the tokenizers library."""
    t, start, out = Tokenizer.from_str(tokenizer_file()), 0, []
    for doc_id, text in docs:
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_pieces_equal_whole_texts(monkeypatch):
    """Texts of random marks, blanks and letters get the ids that the tokenizer gives them, also after pieces were forgotten."""
    monkeypatch.setattr(token_files, "CACHED_PIECES", 2_000)
    rng, encoder = np.random.default_rng(5), PieceEncoder(tokenizer_file())
    parts = ["a", "s", "ve", "Z", "été", "ß", "名", "7", "42", "'", "'s", ",", ".", "(", "—", "\n", "\r", "\t", " ", "  ", "\u00a0", "\u3000", "\x1c", "\x85", "\u0301", "²", "🙂"]
    for _ in range(60):
        texts = ["".join(rng.choice(parts, rng.integers(0, 40))) for _ in range(200)]
        ids, lengths = encoder(pa.array(texts))
        found = np.split(ids, np.cumsum(lengths)[:-1])
        assert [x.tolist() for x in found] == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_documents(spark, mid_dir):
    docs = sorted(tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect())
    assert sorted(tuple(r) for r in tokenized_documents(spark, mid_dir).collect()) == want(docs)


def test_odd_texts(spark):
    texts = ["", None, " ", "  a  b\n c \t d ", "don't  'tis 's", "a  b   c 　d", "x  <|endoftext|>  y", "émile été Ça", "名前 は\r\n", "a " * 40_000, "z" * 30_000, "it 's\x85 \x1c x"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    for some in (rows, rows[:6] + rows[7:], []):
        docs = spark.createDataFrame(some, "doc_id long, text string, ids string")
        path = shared_folder(docs, "tokens")
        write_tokens(docs, tokenizer_file(), path)
        back = read_tokens(spark, path, with_ids=True).orderBy("doc_id").collect()
        assert [tuple(r)[:4] for r in back] == want([r[:2] for r in some])
        assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in back)


def test_coding_frees_the_encoder():
    token_files._encoder(tokenizer_file())
    assert list(token_files._coded(SimpleNamespace(value=np.array([1], np.uint32)))([])) == []
    assert token_files._encoder.cache_info().currsize == 0
