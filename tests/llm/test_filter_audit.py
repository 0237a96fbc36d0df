"""The audit of filters against one that applies every order to every document."""

import collections
import itertools
import re

import pytest

from marketlens.llm import filter_audit

FILTERS = "ABCDE"


def failed(rows):
    """Letters of the filters that each row fails, by the plain wording of the conditions."""
    smallest = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield doc_id, source or "", "".join(itertools.compress(FILTERS, [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)),
            doc_id is not None and doc_id > smallest.get(text, doc_id)]))


def test_every_order(spark):
    long = " ".join(f"wörd{i}" for i in range(250))
    texts = [long, long, long + " #", "SHOUTED " * 260, "one two", "one two", None, "", "a\x1cb \t c", long.upper(),
             "same " * 300, " ".join(f"w{i % 130}" for i in range(260)), "x" * 200_000]
    rows = [(i, t, ["s1", "s1", None, "", "s2"][i % 5], "clash", i) for i, t in enumerate(texts * 2)]
    rows += [rows[3], (None, long, "s1", "clash", 0)]
    labels = [(0, 1, 0), (0, 1, 0), (1, 1, 1), (4, None, 1), (6, 0, None), (None, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string, n_words int").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:]
           for r in filter_audit.order_effects(filter_audit.failed_filters(docs), marks).collect()}

    good, toxic = {0, 1}, {1, 4}
    parts = collections.defaultdict(list)
    for doc_id, part, fails in failed([r[:3] for r in rows]):
        parts[part].append((doc_id, fails))
    expected = {}
    for part, documents in parts.items():
        removed_by = collections.Counter()
        for order in map("".join, itertools.permutations(FILTERS)):
            alive = documents
            for step, own in enumerate(order, 1):
                removed, alive = [d for d in alive if own in d[1]], [d for d in alive if own not in d[1]]
                removed_by[own] += len(removed)
                expected[part, order, step] = (
                    len(alive), len(removed), sum(own in f for _, f in documents) - len(removed),
                    sum(f == own for _, f in documents), sum(i in good for i, _ in removed),
                    sum(i in toxic for i, _ in removed))
        for (p, order, step), values in expected.items():
            if p == part:
                expected[p, order, step] = (*values, removed_by[order[step - 1]])
    assert got == expected and len(got) == 600 * len(parts)


@pytest.mark.parametrize("bits", [63, 4])
def test_matrix_names_each_word_once(spark, monkeypatch, bits):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 40)
    texts = ["a b a", "b c", None, "", "c c c d", "a b c d e f g h i j k l m n o p q r s t u v w x y z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    matrix, dictionary = filter_audit.document_term_matrix(docs, ["doc_id"], bits)
    words = {r.term: bytes(r.word).decode() for r in dictionary.collect()}
    assert len(set(words.values())) == len(words) == 26
    rows = {}
    for shard in matrix.collect():
        for i, row in enumerate(shard.rows):
            span = slice(shard.starts[i], shard.starts[i + 1])
            rows[row.doc_id] = dict(zip([words[t] for t in shard.terms[span]], shard.counts[span]))
    assert rows == {i: dict(collections.Counter((t or "").split())) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.order_effects(filter_audit.failed_filters(docs), labels).count() == 0
