"""Token alignment against a plain version that compares all tokens of a text, on made-up texts and the test tables."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import jobs, token_alignment
from quarry.llm.token_alignment import align_documents, byte_characters, cuts, links, pair_counts, score_alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, width):
    end = 0
    for i in ids:
        yield i, end, (end := end + width[i])


def by_hand(texts, files):
    """Per text: tokens of both, groups, links, links to the best id, sum of counts, checksum of the groups."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    value = byte_characters()
    a_bytes = {i: bytes(value[c] for c in t) for t, i in a.get_vocab().items()}
    b_bytes = {i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(b))}
    found, all_pairs = [], Counter()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        raw = f" {text}".encode()
        if b"".join(a_bytes[i] for i in ids[0]) != raw or b"".join(b_bytes[i] for i in ids[1]) != raw:
            ids = ([], [])
        first, second = (list(spans(i, {k: len(v) for k, v in w.items()})) for i, w in zip(ids, (a_bytes, b_bytes)))
        ends = sorted({t[2] for t in first} & {t[2] for t in second})
        members = [([], []) for _ in ends]
        for side, tokens in enumerate((first, second)):
            for i, _, end in tokens:
                members[bisect_left(ends, end)][side].append(str(i))
        groups = ["|".join(",".join(side) for side in sides) for sides in members]
        owners = zip(*([n for n, (_, start, end) in enumerate(side) for _ in range(start, end)] for side in (first, second)))
        pairs = [(first[i][0], second[j][0]) for i, j in set(owners)]  # who share a byte
        all_pairs.update(pairs)
        found.append((len(first), len(second), len(groups), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    top = Counter()
    for (_, j), n in all_pairs.items():
        top[j] = max(top[j], n)
    return [(a, b, g, len(p), sum(all_pairs[x] == top[x[1]] for x in p), sum(all_pairs[x] for x in p), h) for a, b, g, p, h in found], all_pairs


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD = [
    None, "", " ", "  ", "\n", "a", "a ", "a  ", " a", "a\n b", "a\n  b\t c\r\n", "▁", "word ▁ word", "<|endoftext|> </s> <0x41>", "naïve Ａ ﬁ é 　 x  y",
    "中文没有空格的文字。第二句话！" * 20, "🤷🏽‍♀️ 🤷 end", "x\x00y \x1c z", "the same words", "the same words", "1234567 89,5 %", "don't we'll I'M",
]  # made up to hold every kind of white space, special strings and rare characters


@pytest.mark.parametrize("small_blocks", [False, True])
def test_texts(spark, files, monkeypatch, small_blocks):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choice(["a", "ing", " ", " ", "\n", "é", "中", "7", ".", "　", "the "]) for _ in range(draw.randrange(60))) for _ in range(300)]
    aligner = token_alignment.Aligner(*(open(f, m).read() for f, m in zip(files, ("r", "rb"))))
    if small_blocks:
        monkeypatch.setattr(token_alignment, "BLOCK", 50)
        monkeypatch.setattr(token_alignment, "HELD", 2000)
        monkeypatch.setattr(token_alignment, "PART", 10)
    want, pairs = by_hand(texts, files)
    for text in texts[2:]:
        assert "".join(aligner.split(text)) == f" {text}"
    docs = spark.createDataFrame([(i, t, "en", i) for i, t in enumerate(texts)], "doc_id int, text string, lang string, block int").repartition(3)
    aligned = align_documents(docs, *files)
    got = score_alignment(aligned).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in COLUMNS) for r in got] == want
    assert {(r.a, r.b): r.links for r in pair_counts(aligned).collect()} == pairs


def test_empty_table(spark, files):
    assert score_alignment(align_documents(spark.createDataFrame([], "doc_id bigint, text string"), *files)).count() == 0


def test_test_tables(spark, files, data_dir):
    rows = pq.read_table(f"{data_dir}/odd/documents.parquet").to_pydict()
    want = dict(zip(rows["doc_id"], by_hand(rows["text"], files)[0]))
    assert {r.doc_id: tuple(r[c] for c in COLUMNS) for r in jobs.aligned_tokens(spark, f"{data_dir}/odd").collect()} == want


def test_cuts():
    draw = random.Random(3)
    for _ in range(500):
        size = draw.randrange(1, 40)
        a, b = (sorted({*draw.sample(range(1, size + 1), draw.randrange(size)), size}) for _ in "ab")
        common = sorted({*a} & {*b})
        assert [x.tolist() for x in cuts(np.array(a), np.array(b))] == [[a.index(c) for c in common], [b.index(c) for c in common]]
        want = [(i, j) for i in range(len(a)) for j in range(len(b)) if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])]
        assert [*zip(*(x.tolist() for x in links(np.array(a), np.array(b))))] == want
    assert len(cuts(np.zeros(0, int), np.zeros(0, int))[0]) == 0
