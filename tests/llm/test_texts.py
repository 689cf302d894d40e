"""Languages, near duplicates, secrets, leaks, token counts and quality on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sextant.llm import language, secret_scan
from sextant.llm.common import held_out
from sextant.llm.decontaminate import benchmark_leaks
from sextant.llm.dedup import near_duplicates, pairs_sharing_rare_shingles
from sextant.llm.language import fit_languages, identify_languages, read_vocabulary
from sextant.llm.quality import fit_quality, score_quality
from sextant.llm.secret_scan import RULES, Scanner, find_secrets, redact_secrets, trigram_query
from sextant.llm.token_counts import TokenTree, apply_edits, with_redactions, with_token_trees
from sextant.llm.tokens import TokenIds, default_ranks
from sextant.sources.tables import read_table

WORDS = [f"{a}{b}" for a in "bdfglmnprst" for b in ("ana", "ori", "uten", "ille", "os", "ema")]
IDS = TokenIds(default_ranks())


def sentence(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


# Near duplicates


def word_sets(text, n):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def plain_components(texts, n):
    sets = [word_sets(t, n) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return [(i, len(sets[i]), root(i), root(i) == i) for i in range(len(texts))]


def near_copies(seed, groups=6, copies=25):
    """Made-up groups whose members lie around the threshold, with odd texts between them."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One two", "x " * 30000]
    for _ in range(groups):
        base = sentence(rng, rng.choice([12, 60, 300]))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 12))):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append((" " if rng.random() < 0.8 else "\n").join(words))
    texts += [" ".join(sentence(rng, 50)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    texts = near_copies(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    assert sorted(map(tuple, near_duplicates(docs, shingle_words=words).collect())) == plain_components(texts, words)


def test_listed_pairs_follow_how_common_values_are(spark):
    """Forms filled in with common values: all share buckets, hardly any are alike, and no link is lost."""
    frame = sentence(random.Random(1), 60)

    def forms(n, seed):
        rng = random.Random(seed)
        return [" ".join(frame + [f"value{rng.randrange(n // 5)}x{i}" for i in range(12) for _ in range(2)]) for _ in range(n)]

    listed = []
    for n in (100, 200):
        texts = forms(n, n)
        texts[1] = texts[0] + " more"
        sets = [{" ".join(w) for w in word_sets(t, 2)} for t in texts]
        table = spark.createDataFrame([(i, i, sorted(s)) for i, s in enumerate(sets)], "node long, label long, shingles array<string>")
        pairs = {tuple(p) for p in pairs_sharing_rare_shingles(table, 80).collect()}
        similar = {(a, b) for b in range(n) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
        assert (0, 1) in similar and similar <= pairs
        listed.append(len(pairs))
    assert listed[1] < 3 * listed[0] and listed[1] < 200 * 199 / 2 * 0.6


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (0, "A b c d e f")], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).collect() == []
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(0, 2, 0, True), (1, 2, 0, False), (1, 2, 0, False)]


# Secrets. All credentials here are made up for the test.


def plain_spans(text):
    out = []
    for order, (kind, pattern, group, least) in enumerate((
            ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                       r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
            ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))):
        out += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(out))


SECRETS = ["", None, "é password = 'abcdefghijkl' AKIAABCDEFGHIJ1234 x", "PassWord:short", "TOKEN=0123456789abcdef0123",
           "token = token = abcdefghijklmnop", "AKIA" + "B" * 13, "AKIAAKIA" + "C" * 10, "api_key:\"a.b-c_d=e/f+g\"",
           "apikey=" + "z" * 50000, "ſecret=abcdefghijklm", "toKen=abcdefghijklm", "deadbeef" * 3, "pas\0sword=abcdefghijkl"]


def test_secrets_match_plain_expressions(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(SECRETS)], "doc_id long, text string, spans int")
    for row in find_secrets(docs).collect():
        expected = plain_spans(SECRETS[row.doc_id] or "")
        assert (row.spans, row.spans_sha256) == (expected, hashlib.sha256(expected.encode()).hexdigest())
        assert [row.n_assign, row.n_access, row.n_hex] == [expected.count(k) for k in ("assign", "access", "hex")]
    assert find_secrets(docs.limit(0)).collect() == []


@given(st.lists(st.sampled_from(["token", "PASSWD", "api", "_key", " ", "=", ":", "'", "AKIA", "AB12", "0af9", "é", "zz.z", "\n"]),
                max_size=25).map("".join))
def test_index_misses_no_secret(text):
    assert secret_scan.spans_text(Scanner().scan(["x", text])[1]) == plain_spans(text)


def test_trigram_queries():
    assert trigram_query("[0-9a-f]+") is None
    assert trigram_query("AKIA[A-Z]+") == ("and", (b"aki", b"kia"))
    assert trigram_query("(abcd|xyz)?q*") is None
    assert trigram_query("(abc|xyz)[0-9]+") == ("or", (b"abc", b"xyz"))


def test_redaction_leaves_no_secret(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(SECRETS)], "doc_id long, text string")
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert redacted.where("doc_id = 1").first().text is None
    assert redacted.where("doc_id = 3").first().text == SECRETS[3]
    assert find_secrets(redacted).where("n_access + n_hex > 0").count() == 0


# Benchmark leaks


def test_leaks_are_found_and_nothing_else(spark):
    rng = random.Random(5)
    items = [(i, " ".join(sentence(rng, rng.randrange(3, 60)))) for i in range(150)] + [(900, None), (901, "")]
    docs, expected = [(0, None), (1, ""), (2, " ".join(sentence(rng, 30000)))], set()
    for i in range(100):
        words = sentence(rng, rng.randrange(0, 400))
        if i % 2:
            item = items[i]
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() + "," for w in item[1].split()]
            expected.add((i + 10, item[0]))
        docs.append((i + 10, " ".join(words)))
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (50_000, 40):
        found = {(r.doc_id, r.item_id) for r in benchmark_leaks(table, benchmark, items_per_index=size).collect()}
        long_items = {i for i, t in items if t and len(t.split()) >= 8}
        assert {f for f in found if f[1] in long_items} == {e for e in expected if e[1] in long_items}
        assert expected <= found
    assert benchmark_leaks(table, benchmark.limit(0)).collect() == []
    assert benchmark_leaks(table.limit(0), benchmark).collect() == []


def test_partly_repeated_items_are_found_whatever_the_split(spark):
    rng = random.Random(8)
    items = [(i, " ".join(sentence(rng, rng.randrange(10, 60)))) for i in range(120)]
    docs = [(i, " ".join(text.split()[:round(len(text.split()) * rng.uniform(0.4, 0.7))])) for i, text in items]
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole, split = (sorted(map(tuple, benchmark_leaks(table, benchmark, items_per_index=size).collect())) for size in (50_000, 30))
    assert 20 < len(whole) < 120
    assert [r[:2] for r in split] == [r[:2] for r in whole]
    assert [r[2] for r in split] == pytest.approx([r[2] for r in whole])


def test_question_alone_is_no_leak_when_the_item_has_an_answer(spark):
    question, answer = "which of the seven rivers runs north past the old mill", "the grey one behind the second bridge"
    items = spark.createDataFrame([(1, question, answer)], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, question + " nobody knows"), (2, f"{question}? {answer}.")], "doc_id long, text string")
    assert [r.doc_id for r in benchmark_leaks(docs, items, answer_col="answer").collect()] == [2]


# Token counts

TEXT = st.lists(st.sampled_from(["word", " ", "  ", "\n", "It's", "é", "123", "!?", "a", " ", "\x1c", "Zebra" * 5]), max_size=400).map("".join)


@given(TEXT)
def test_ids_by_word_are_the_ids_of_the_text(text):
    assert IDS.of_text(text) == IDS.encode(text)


@given(TEXT, st.lists(st.tuples(st.integers(0, 1500), st.integers(0, 40), st.sampled_from(["", " ", "x", "\n\n", "[hex]", " new words "])), max_size=6))
def test_edited_tree_counts_like_the_new_text(text, edits):
    tree = TokenTree.of_text(text, IDS)
    for start, length, replacement in edits:
        start = min(start, len(text))
        text, _ = tree.edit(text, start, min(start + length, len(text)), replacement, IDS)
        assert (tree.total, int(tree.chars[1])) == (len(IDS.encode(text)) // 4, len(text))


def test_counts_after_redaction(spark):
    texts = [*SECRETS, "plain words " * 2000 + "token=abcdefghijklmno" + " and more" * 2000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tree string")
    rows = apply_edits(with_redactions(with_token_trees(docs))).collect()
    expected = {r.doc_id: r.text for r in redact_secrets(docs.select("doc_id", "text")).collect()}
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.text, r.tree.tokens[1]) == (expected[r.doc_id], len(IDS.encode(expected[r.doc_id] or "")) // 4)
    assert 0 < next(r.reencoded_chars for r in rows if r.doc_id == len(texts) - 1) < 2000


# Languages


def test_forward_sums_all_segmentations():
    pieces = {"a": 0, "b": 1, "ab": 2, "aba": 3}
    p = [0.3, 0.2, 0.4, 0.1, 1e-7]
    total = language.forward(language.lattice("abax", pieces, 3), p)[-1]
    assert np.exp(total) == pytest.approx((0.3 * 0.2 * 0.3 + 0.4 * 0.3 + 0.1) * 1e-7)
    counts = {}
    language.expected_counts("aba", 2, pieces, 3, p, counts)
    assert counts[3] == pytest.approx(2 * 0.1 / (0.3 * 0.2 * 0.3 + 0.4 * 0.3 + 0.1))


def test_words_scored_together_match_one_forward_pass_each():
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁ab": 4, "aba": 5, "bc": 6}
    p = np.random.default_rng(3).random((2, len(pieces) + 1))
    words = ["a", "aba", "abcab", "xyz", "é", "ab" * 50, "c" * 41, "xaba" * 3000]
    scores = language.WordScores(pieces, p)
    for text, found in zip([*words, " ".join(words), "12", None], scores.of_texts([*words, " ".join(words), "12", None])):
        marked = ["▁" + word for word in language.words_of(text)]
        plain = [sum(language.forward(language.lattice(word, pieces, 3), row.tolist())[-1] for word in marked) for row in p]
        assert found is None if not marked else np.allclose(found, plain)


def test_long_runs_of_letters_are_not_cut():
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3}
    p = [0.1, 1e-9, 1e-9, 0.5, 1e-7]
    counts = {}
    language.expected_counts("▁" + "ab" * 500, 1, pieces, 2, p, counts)
    assert counts[3] == pytest.approx(500)
    assert language.forward(language.lattice("▁" + "ab" * 500, pieces, 2), p)[-1] == pytest.approx(np.log(0.1) + 500 * np.log(0.5))


def test_languages_of_held_out_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    model = fit_languages(docs.where(~held_out()), sample_docs=60)
    assert model.probabilities[:, :-1].sum(axis=1) == pytest.approx(1)
    found = identify_languages(docs.where(held_out()), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("123 ! ½ ² ① Ⅷ",), ("the " * 50000,), ("中文" * 100,)], "text string")
    rows = identify_languages(odd, model).collect()
    assert [r.lang_pred for r in rows[:4]] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, fit_languages(docs)).first().lang_pred == "und"
    assert len(read_vocabulary(language.default_vocabulary())) > 1000


# Quality


def test_quality_of_held_out_documents(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0
        words = sentence(rng, 120)
        rows.append((i, " ".join(words if good else [w + "$$$" for w in words]), "x"))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels + [(5, None), (7000, 1)], "doc_id long, quality int")
    scored = score_quality(docs.where(held_out()), fit_quality(docs, marks.where(~held_out()))).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored]) > 0.97


def test_long_texts_are_judged_by_all_they_hold(spark):
    """Made-up texts of some megabytes, also as the only ones to learn from."""
    rng = random.Random(4)

    def text(good, n):
        return " ".join(w if good else w + "$$$" for w in sentence(rng, n))

    short = [(i, text(i % 2, 120), i % 2) for i in range(200)]
    long = [(1000 + i, text(i % 2, 400_000), i % 2) for i in range(4)]
    turned = [(2000 + i, text(1 - i % 2, 3000) + " " + text(i % 2, 400_000), i % 2) for i in range(2)]
    schema = "doc_id long, text string, quality int"
    for known in (short, [(i, text(i % 2, 12_000), i % 2) for i in range(20)]):
        table = spark.createDataFrame(known, schema)
        model = fit_quality(table.drop("quality"), table.drop("text"))
        for row in score_quality(spark.createDataFrame(long + turned, schema), model).collect():
            assert (row.score >= 0.5) == bool(row.quality)


def test_quality_without_one_of_the_labels(spark):
    docs = spark.createDataFrame([(1, "good"), (2, None), (3, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}
    good = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert all(r.score > 0.9 for r in score_quality(docs, fit_quality(docs, good)).collect())
