"""Operators against plain versions of what they compute, on small tables with odd rows."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (packing, page_language, pseudonyms, quality_rules,
                            repeated_passages, similar_vectors, source_mixing, toxicity, url_filter)

KEY = b"made up for the tests"


def made_up_texts():
    """Invented texts: copies, near copies, a shared passage, repeated lines, empty and very long ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(15, 120))) for _ in range(40)]
    edited = texts[0].split()
    edited[3] = "Edited"
    passage = " ".join(rng.choices(words, k=30))
    return texts + [texts[0], texts[0], " ".join(edited), texts[1] + " " + passage, passage + "\n" + texts[2],
                    None, "", " \t\n", "one", "One", "one two three", "a b a b " * 30, "#$% <b> | x\nline\nline\n",
                    " ".join(rng.choices(words, k=40_000)), "x" * 200_000, "no break space \x1c end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "de"][i % 3], ["s1", "s1", None, "s2"][i % 4], "clash", True)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, "
                                       "kept boolean").repartition(3)


def words_of(text):
    return (text or "").encode().split()


def test_quality_counts(docs):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert len(got) == docs.count()
    for row in docs.collect():
        words, text, r = words_of(row.text), row.text or "", got[row.doc_id]
        lines = [line for line in text.split("\n") if words_of(line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_junk_goes_from_sources_of_any_size(spark):
    # Made-up junk: a third of the documents of all sources but "clean" are full of symbols.
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinrst", k=5)) for _ in range(300)]
    rows = []
    for source, n in (("large", 600), ("small", 199), ("edge", 200), ("clean", 900)):
        for i in range(n):
            text = rng.sample(words, 40)
            junk = source != "clean" and i % 3 == 0
            if junk:
                text = [w[:3] + rng.choice(["#$", "|<", "&*"]) for w in text]
            rows.append((len(rows), " ".join(text), "en", source, junk))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert all(kept[i] != junk for i, _, _, _, junk in rows)


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        words = words_of(text)
        gone = set()
        for i in range(len(words) - 19):
            window = hashlib.sha256(b" ".join(words[i:i + 20])).digest()
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.without_repeats(docs).collect()}
    assert got == expected


def test_texts_without_an_id_keep_their_passages(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (None, text), (2, text), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, r.text) for r in repeated_passages.without_repeats(docs).collect())
    assert got == [(0, 0, text), (0, 0, text), (2, 0, text), (5, 40, "")]


def test_passages_are_found_by_doubling_levels(spark):
    assert [repeated_passages._levels(n) for n in (80, 20, 7)] == [[5, 10, 20, 40], [5, 10], []]
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words[100:] + words[30:75])), (3, " ".join(words[90:99]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for window, removed in ((40, [0, 45, 0]), (7, [0, 45, 9]), (80, [0, 0, 0])):
        got = repeated_passages.without_repeats(docs, window).orderBy("doc_id").collect()
        assert [r.n_removed for r in got] == removed
    alone = repeated_passages.without_repeats(docs.where("doc_id = 1")).collect()
    assert [(r.n_removed, r.text) for r in alone] == [(0, rows[0][1])]


def test_similar_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = [(centres[i % 20] + rng.normal(size=16) * rng.choice([0.02, 0.2])).tolist() for i in range(200)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [
        (200, vectors[0], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0),
        (204, [None] * 16, 1), (205, vectors[0], None), (206, [1.0, 2.0], 1), (207, [2.0, 4.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: (np.array(v), label) for i, v, label in rows[:201] + rows[206:] if label is not None}

    def linked(a, b):
        (x, k), (y, m) = usable[a], usable[b]
        return k == m and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    links = {a: [b for b in usable if b != a and linked(a, b)] for a in usable}
    component = {i: i for i, _, _ in rows}
    for _ in range(10):
        for a, others in links.items():
            component[a] = min([component[a], *(component[b] for b in others)])
    got = {r.vec_id: r for r in similar_vectors.similar_groups(frame, leaf_rows=40).collect()}
    wanted = sum(map(len, links.values()))
    assert 0.98 * wanted <= sum(r.n_links for r in got.values()) <= wanted
    assert np.mean([got[i].component_id == c for i, c in component.items()]) > 0.98
    assert all(got[i].n_links == 0 and got[i].kept for i in range(201, 206))


def test_token_ids_and_packing(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.packed_pieces(docs, file).collect()
    pieces = collections.defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    for row in docs.collect():
        own = [pieces[row.doc_id][i] for i in range(len(pieces[row.doc_id]))]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 2048 for r in own[:-1]) and own[-1].start + own[-1].length == len(ids)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(n for _, n in places) <= 2048
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 2048 + 1


def test_source_mixing(spark):
    rows = [(i, "w " * (i % 7), ["a", "b", None, "hot"][min(3, i % 9)]) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (4000, None, "b")], "doc_id long, text string, source string")
    plan = source_mixing.repetition_plan(docs).collect()
    taken, target = collections.Counter(), {}
    for r in plan:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(r.size for r in plan))
    assert all(abs(taken[s] - t) < 0.15 * t for s, t in target.items())
    assert source_mixing.mix(docs).count() == sum(r.copies for r in plan)


def test_targets_of_many_sources_equal_a_plain_version(spark):
    names = [f"{c}{i}" for c in ("a", "Z", "é", "\U0001F600") for i in range(40)] + [None]
    sizes = {name: 1 + (i * i * 37) % 5000 for i, name in enumerate(names)}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint").repartition(7)
    order = sorted(names, key=lambda s: (s is None, s or ""))
    weights = {name: (1, 2, 3)[i % 3] for i, name in enumerate(order)}
    weighted = source_mixing.cyclic_weights(table)
    assert {r.source: r.weight for r in weighted.collect()} == weights
    full = set()
    while True:
        share = ((sum(sizes.values()) - sum(3 * sizes[s] for s in full))
                 / sum(w for s, w in weights.items() if s not in full))
        over = {s for s in names if s not in full and weights[s] * share > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert full
    for r in source_mixing.source_targets(weighted).collect():
        assert r.target == pytest.approx(3 * sizes[r.source] if r.source in full else weights[r.source] * share)


def test_source_mixing_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, " \n", None)], "doc_id long, text string, source string")
    assert [(r.target, r.copies) for r in source_mixing.repetition_plan(docs).collect()] == [(0, 0)] * 3
    assert source_mixing.mix(docs).count() == 0


def test_mix_takes_every_row_as_planned(spark):
    # Rows without an id, and one id in two sources with different rates.
    rows = [(i if i % 4 else None, "w " * 5, "ab"[i % 2]) for i in range(200)] + [(7, "w", "a"), (7, "w", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = collections.Counter()
    for r in source_mixing.repetition_plan(docs, seed=3).collect():
        planned[r.doc_id, r.source] += r.copies
    assert planned[None, "a"] > 0
    assert collections.Counter((r.doc_id, r.source) for r in source_mixing.mix(docs, seed=3).collect()) == planned


def test_pseudonyms_keep_format_and_turn_back():
    text = ("made up: ann.lee7@mail.example.com 4539 1488 0343 6467 10.20.30.255 1984-02-29 31/12/1999 "
            "+1 (988) 555-2485 version 3.0 31.02.2001 300.1.1.1")
    new, n = pseudonyms.pseudonymize(text, KEY)
    assert n == 6 and len(new) == len(text) and new.endswith("version 3.0 31.02.2001 300.1.1.1")
    assert not any(part in new for part in ("ann.lee7", "4539 1488", "1984-02-29", "555-2485"))
    assert pseudonyms.pseudonymize(new, KEY, back=True)[0] == text
    assert pseudonyms.pseudonymize("call +1 (988) 555-2485", KEY)[0][5:] in new
    assert sorted(pseudonyms.permute(i, 77, KEY, "x") for i in range(77)) == list(range(77))
    card = "".join(c for c in new.split("com ")[1][:19] if c.isdigit())
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]


def test_only_valid_card_numbers_are_replaced():
    # Made-up numbers: the first two have a right check digit, a time in milliseconds and a part number don't.
    text = "4539148803436467 4539 1488 0343 6467 1700000000001 4539 1488 0343 6468 +4915112345678"
    new, n = pseudonyms.pseudonymize(text, KEY)
    assert n == 3 and new[36:71] == text[36:71] and new[72:] != text[72:]
    assert new[:16] == new[17:36].replace(" ", "") != text[:16]
    assert pseudonyms.luhn_digit(new[:15]) == new[15]
    assert pseudonyms.pseudonymize(new, KEY, back=True)[0] == text


def test_pseudonyms_without_a_set_key_cannot_be_guessed(spark):
    before = spark.conf.get(pseudonyms.KEY_SETTING, None)
    try:
        spark.conf.unset(pseudonyms.KEY_SETTING)
        with pytest.warns(UserWarning, match="not set"):
            assert pseudonyms.session_key(spark) != pseudonyms.session_key(spark)
        keys = set()
        for end in "ab":  # two long keys that differ only in their last letter
            spark.conf.set(pseudonyms.KEY_SETTING, "k" * 80 + end)
            keys |= {pseudonyms.session_key(spark), pseudonyms.session_key(spark)}
        assert len(keys) == 2
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)
        if before:
            spark.conf.set(pseudonyms.KEY_SETTING, before)


def test_secrets_are_found_in_any_case():
    # Made-up secrets; those of the second text have no digits.
    for text, secrets in (('token = "0a1b2c3d4e5f60718293" password=hunter22', ("0a1b2c3d4e5f60718293", "hunter22")),
                          ('token = "abcdefghijklmnopqrst" password=letmein', ("abcdefghijklmnopqrst", "letmein"))):
        for form in (str, str.upper, str.title):
            for part in (form(text), *form(text).split(' p' if form is str else ' P')[:1]):
                new, n = pseudonyms.pseudonymize(part, KEY)
                hidden = [form(s) for s in secrets if form(s) in part]
                assert n == len(hidden) and not any(s in new for s in hidden)
                assert pseudonyms.pseudonymize(new, KEY, back=True)[0] == part


def test_pseudonymized_keeps_other_columns(docs):
    out = pseudonyms.pseudonymized(docs, KEY)
    assert out.schema == docs.schema
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 6))) for _ in range(300)]
    bad = ["grumblewock", "snarfbadger", "vilethorn"]  # invented insults
    rows = []
    for i in range(600):
        text = rng.choices(words, k=80)
        if i % 4 == 0:
            text[10], text[50] = rng.choices(bad, k=2)
        rows.append((i, " ".join(text), int(i % 4 == 0), "clash"))
    rows += [(1000, None, 0, None), (1001, "", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.train(docs.drop("toxic"), docs, docs.doc_id < 400)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    unseen = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic, _ in rows if i >= 400]
    assert np.mean(unseen) > 0.95
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    assert toxicity.train(docs, docs.where("toxic = 0")) is None
    assert toxicity.without_toxic(docs, None).count() == len(rows)


def test_toxicity_ignores_letter_case_in_every_script(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeinrst", k=5)) for _ in range(200)]
    rows = []
    for i in range(300):
        text = rng.choices(words, k=60)
        if i % 3 == 0:
            text[20] = text[40] = "žluťoučkýďábel"  # an insult made up for this test
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs)
    plain = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    upper = {r.doc_id: r.score for r in toxicity.score(docs.withColumn("text", F.upper("text")), model).collect()}
    assert plain == upper and np.mean([(plain[i] >= 0.5) == bool(t) for i, _, t in rows]) > 0.95


def test_url_rules(spark):
    cases = {"http://A.example.ORG/es/x": ("a.example.org", "/es/x", "example.org/es/", "block"),
             "https://example.org/en/17?q=/es/": ("example.org", "/en/17", "example.org/en/1", "block"),
             "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
             "http://x.com/fr/#a": ("x.com", "/fr/", "com/fr/", "allow"),
             "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
             "http://x.org": ("x.org", "", None, None), "x.org/es/": ("", "", None, None),
             None: ("", "", None, None), "": ("", "", None, None)}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.classify(pages, trees=2).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def test_page_language(spark):
    rng = random.Random(3)
    speech = {"aa": "kalamo tirani soluma", "bb": "wrenth squild throng"}  # invented languages
    docs = spark.createDataFrame([(" ".join(rng.choices(t.split(), k=30)), k) for k, t in speech.items()
                                  for _ in range(20)], "text string, lang string")
    pages = [(i, f"http://{'ab'[i % 2]}.example/", f"<html lang='{k}'><p>{' '.join(rng.choices(speech[k].split(), k=9))}")
             for i in range(40) for k in [["aa", "bb"][i % 2]]]
    pages += [(40, "http://a.example/", ""), (41, None, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in page_language.identify(frame, *page_language.train(docs)).collect()}
    assert all(got[i] == ["aa", "bb"][i % 2] for i in range(41)) and 41 in got
