"""Token files against the tokenizers library, and exact round trips of the compression."""

import os
import random

import numpy as np
import pytest
from tablelab.llm import token_files
from tablelab.llm.token_files import Shard, TextEncoder, compress, expand, read_token_files, write_token_files
from tablelab.session import run_dir
from tokenizers import Tokenizer

# Made-up texts with odd spacing, special tokens and characters.
TEXTS = [
    None, "", " ", "  ", "a b", "a  b", "a \n b", "a\n b", "a\n \nb", " lead", "trail ", "don't stop",
    "x<|endoftext|> y", "日本 語", "    odd", "tab\t \tmix", "word " * 5000, "z" * 3000, "🦊 fox",
    "a\x1c b \x1c c", "\x85 \x85 ", "long" * 30 + " " + "long" * 30,
]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_remembered_pieces_give_the_ids_of_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    rng = random.Random(6)
    parts = [" ", " ", " ", "\n", "\t", "a", "the", "'s", "!", "9", "é", " ", "\x1c"]
    texts = [t for t in TEXTS if t is not None]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    library, ours = Tokenizer.from_str(tokenizer), TextEncoder(tokenizer)
    for start in range(0, len(texts), 100):
        some = texts[start : start + 100]
        want = [e.ids for e in library.encode_batch(some, add_special_tokens=False)]
        assert [np.frombuffer(p, "<u4").tolist() for p in ours.encode(some)] == want


def test_the_tokenizer_gets_few_pieces_at_once(tokenizer):
    class Counting:
        sizes = []

        def encode_batch_fast(self, texts, **options):
            self.sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    library, ours = Tokenizer.from_str(tokenizer), TextEncoder(tokenizer)
    ours.tokenizer = Counting()
    text = " ".join(f"w{i}" for i in range(7001))
    assert np.frombuffer(ours.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(Counting.sizes) <= 2000 and sum(Counting.sizes) == 7001


@pytest.mark.parametrize("shard_ids", [1 << 21, 2000, 1])
def test_documents_are_read_back_in_order(spark, tokenizer, shard_ids):
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    path = run_dir(spark, "tokens")
    write_token_files(table, path, tokenizer, end_id=2, shard_ids=shard_ids)
    library, want, start = Tokenizer.from_str(tokenizer), {}, 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc_id] = (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    got = {r.id: (r.start, r.n_tokens, bytes(r.token_ids)) for r in read_token_files(spark, path).collect()}
    assert got == want
    some = {r.id: (r.start, r.n_tokens, bytes(r.token_ids)) for r in read_token_files(spark, path, [7, 14, 999]).collect()}
    assert some == {i: want[i] for i in (7, 14)}


def test_null_ids_repeated_rows_and_an_empty_table(spark, tokenizer):
    table = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b"), (None, None)], "doc_id long, text string")
    paths = [run_dir(spark, "tokens") for _ in range(2)]
    write_token_files(table, paths[0], tokenizer, end_id=2)
    got = read_token_files(spark, paths[0]).collect()
    assert sorted((r.start, r.n_tokens) for r in got)[-1] == (5, 2)
    assert [r.id for r in sorted(got, key=lambda r: r.start)] == [None, None, 3, 3]
    write_token_files(table.limit(0), paths[1], tokenizer, end_id=2)
    assert read_token_files(spark, paths[1]).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_compression_is_exact_and_readable_anywhere(seed):
    rng = np.random.default_rng(seed)
    phrases = [rng.integers(0, 50_000, rng.integers(1, 40)) for _ in range(30)]
    ids = np.concatenate([phrases[k] for k in rng.integers(0, 30, 3000)] + [np.full(500, 7)]).astype("<u4")
    if seed == 0:
        ids = np.full(5000, 3, dtype="<u4")
    if seed == 1:
        ids = ids[:1]
    rules, symbols = compress(ids)
    assert (expand(symbols, rules, int(ids.max()) + 1) == ids).all()
    assert len(ids) < 2 or len(symbols) + 2 * len(rules) < len(ids) / 4
    shard = Shard(**Shard.stored(ids))
    for _ in range(50):
        start, end = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
        assert (shard.ids(start, end) == ids[start:end]).all()
