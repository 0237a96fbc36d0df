"""Token alignment against one that tokenizes every document whole and compares all byte ranges."""

import collections
import os
import random
from itertools import accumulate

import pytest

from marketlens.llm import token_alignment
from marketlens.llm.text import byte_letters


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, files):
    """Per text: ids of both tokenizers, linked pairs and groups."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    of_letter = {letter: bytes([b]) for b, letter in byte_letters().items()}

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [b"".join(of_letter[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [piece_bytes(i) for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            yield [], [], [], ""
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                                   for ids, ends in ((a, a_ends), (b, b_ends))))
            start = end
        yield a, b, [(i, j) for i, e in zip(a, a_ends) for j, f in zip(b, b_ends) if e == f], ";".join(groups)


def test_measures(spark, files):
    rng = random.Random(3)
    parts = ["the", "ing", "Straße", "don't", "日本", "é", "12", "!", "\n", "\t", " ", "  ", "\xa0", "▁", "🙂",
             "<|endoftext|>", "</s>", "<0x0A>", "ﬁ"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    texts += texts[:50] * 3 + [None, "", " ", "plain words here", "plain words here", "word " * 400 + "end", "x" * 5000]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, links int").repartition(3)
    got = sorted(tuple(r) for r in token_alignment.alignment_measures(docs, *files).collect())

    aligned = list(plain_alignment([t or "" for _, t, _, _ in rows], files))
    counts = collections.Counter(pair for _, _, links, _ in aligned for pair in links)
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [(row[0], len(a), len(b), groups.count(";") + 1 if groups else 0, len(links),
                 sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), groups)
                for row, (a, b, links, groups) in zip(rows, aligned)]
    assert got == sorted(expected)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment_measures(docs, *files).count() == 0


def test_linked_tokens_end_alike(spark, files):
    """The bound on the number of pairs: of two linked tokens one is the end of the other."""
    docs = spark.createDataFrame([(1, "Unusual words, übrigens, tokenized differently 2021!")], "doc_id long, text string")
    aligned = token_alignment.aligned_texts(docs, *files)
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        aligner = token_alignment.Aligner(f.read(), g.read())
    for row in token_alignment.pair_counts(aligned).collect():
        a, b = aligner._a.decode_single_token_bytes(row.a), aligner._b_bytes[row.b]
        assert a.endswith(b) or b.endswith(a)
