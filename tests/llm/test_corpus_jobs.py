"""The corpus jobs against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadfit.llm import (exact_copies, language_id, mixture, packing, quality_classifier, quality_rules, repeated_passages, shingle_join,
                         token_counts, toxicity)
from roadfit.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


def _words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]


def _texts() -> list[str | None]:
    base, draw = _words(1, 120), random.Random(5)
    near = []
    for _ in range(12):  # copies of one text with some words changed
        own = list(base)
        for _ in range(draw.randint(1, 6)):
            own[draw.randrange(len(own))] = "changed"
        near.append(" ".join(own))
    return [None, "", " \n\t", "one", "one", "One two", "a b c d", "a b c d e", "ÉTÉ été", " ".join(base), " ".join(base), *near,
            "x " * 3000, " ".join(_words(9, 4000)), "same line here\n" * 6, "### $$$ %%% &&&", "don't  stop\r\n\r\nNow! 12345", "\x00 nul",
            "one <|endoftext|> two  <|endoftext|>", "a" + " " * 1_000_000 + "b", "\n" * 1_000_000, *near[:3]]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns whose names the jobs use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs):
    texts = [t or "" for t in _texts()]
    rows = exact_copies.exact_copies(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, t in enumerate(texts) if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_copies_of_an_earlier_load(spark, docs):
    history = exact_copies.build_index(exact_copies.fingerprints(docs.where("doc_id < 10")))
    rows = {r.doc_id: r for r in exact_copies.exact_copies(docs.where("doc_id >= 10"), history).collect()}
    assert rows[10].keep_id == 9 and not rows[10].kept      # the same text as an earlier row
    assert rows[11].keep_id == max(i for i, t in enumerate(_texts()) if t == _texts()[11])


def test_rows_are_told_apart_without_their_ids(spark):
    base = _words(40, 60)
    near = " ".join([*base[:-1], "other"])
    rows = [(1, "only here"), (1, " ".join(base)), (2, " ".join(base)), (3, "delivered twice"), (3, "delivered twice"), (None, "no id"), (None, "no id"),
            (None, "another one"), (1, near), (4, near)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    once = exact_copies.without_copies(frame)
    assert sorted(r.text for r in once.collect()) == sorted({t for _, t in rows})
    left = sorted(r.text for r in shingle_join.one_of_each_group(frame).collect())
    assert len(left) == 5 and set(left) - {near, " ".join(base)} == {"only here", "delivered twice", "no id", "another one"}
    whole = mixture.mixed(frame, weights=(1,), budget=1.0)
    assert sorted(r.text for r in whole.collect()) == sorted(t for _, t in rows)


def test_perfect_hash_is_minimal():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(5000)), np.uint64).reshape(-1, 4)
    perfect = exact_copies.PerfectHash.build(digests)
    assert sorted(perfect.slots(digests).tolist()) == list(range(5000))


def _groups(texts: list[str | None], size: int, percent: int) -> list[tuple[int, int]]:
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(fold))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:  # spread the least id along all links
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    return [(len(s), x) for s, x in zip(sets, least, strict=True)]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 67)])
def test_near_duplicates_match_brute_force(docs, size, percent):
    rows = sorted(shingle_join.similar_groups(docs, size, percent).collect())
    assert [(r.n_shingles, r.component_id) for r in rows] == _groups(_texts(), size, percent)


def test_count_tree_loses_no_pair():
    draw = np.random.default_rng(3)
    base = draw.poisson(3, (8, shingle_join.AXES))
    counts = np.abs(np.repeat(base, 40, axis=0) + draw.integers(-1, 2, (320, shingle_join.AXES)) * (draw.random((320, 1)) < 0.7))
    sizes = counts.sum(axis=1)
    found = {(a, b) for x, y in shingle_join.CountTree(counts, sizes, 85).search(counts, sizes) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    minima = np.minimum(counts[:, None], counts).sum(axis=2)
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(minima * 185 >= (sizes[:, None] + sizes) * 85)), strict=True))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (101, 100)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(i, 0) for i in range(41)] + [(100, 100), (101, 100)]


def test_quality_counts_match_brute_force(docs):
    rows = quality_rules.measured(docs).select("row.doc_id", "*").drop("row").collect()
    for r in rows:
        text = _texts()[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = {}
        for i, w in enumerate(windows):
            seen.setdefault(w, []).append(i)
        repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w), len(lines) - len(set(lines)), len(repeated))


def test_limits_follow_the_group(spark):
    # Made-up sources: symbols are usual in "code" and unusual in "news".
    rows = [(i, (" <&> " if i % 2 or i == 0 else " ").join(_words(i, 40)), "en", "code" if i % 2 else "news", 0, "", "")
            for i in range(600)]
    kept = {r.doc_id for r in quality_rules.accepted(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(1, 600))


@pytest.mark.parametrize("n", [50, 199])
def test_small_sources_keep_their_own_style(spark, n):
    # Made-up sources: a few texts of "code" beside many of "news".
    rows = [(i, (" <&> " if i < n else " ").join(_words(i, 40)), "en", "code" if i < n else "news", 0, "", "") for i in range(n + 1000)]
    assert quality_rules.accepted(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)


def test_mix_reaches_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(1, 60), "en", ["a", "b", "c", None][min(i % 7, 3)], 0, "", "") for i in range(3000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mix = mixture.mix_sources(frame).toPandas()
    total = mix["size"].sum()
    sources = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sources.target.sum() - 1.5 * total) < 1 and (sources.target <= 2 * sources["size"] + 1e-6).all()
    assert ((sources.taken - sources.target).abs() <= 60).all() and (mix.taken <= 2 * mix["size"]).all()
    again = mixture.mix_sources(frame.repartition(5)).toPandas()
    assert dict(zip(mix.doc_id, mix.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))
    assert mixture.mixed(frame).count() == mix.copies[mix["size"] > 0].sum()


def _token_ids(texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_packing_is_a_round_trip(docs):
    pieces = packing.pack(docs, with_ids=True).toPandas().sort_values(["doc_id", "start"])
    for doc_id, ids in enumerate(_token_ids(_texts())):
        own = pieces[pieces.doc_id == doc_id]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*ids, 0] and (own.doc_tokens == len(ids) + 1).all()
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.ids_crc32.tolist() == [zlib.crc32(x) for x in own.ids]
    places = pieces.sort_values(["sequence_id", "offset"])
    ends = places.sequence_id * packing.LENGTH + places.offset
    assert (ends.to_numpy() == np.cumsum(places.length.to_numpy()) - places.length.to_numpy()).all()


def test_pipeline_ends_in_full_sequences(spark, docs):
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").toPandas().sort_values(["sequence_id", "offset"])
    tokens = [len(b"".join(ids)) // 4 for _, ids in pieces.groupby("sequence_id").ids]
    assert len(tokens) > 1 and set(tokens[:-1]) == {packing.LENGTH} and sum(tokens) == pieces.length.sum()


def test_edited_counts_match_a_new_count(spark):
    draw = random.Random(4)
    rows, after = [], []
    for i in range(60):
        text = "".join(draw.choices(["word", " ", "  ", "\n", "it's", "12", "é", "!?", " the", "　", "\x1c"], k=draw.choice([0, 3, 900])))
        edits, new = [], text
        for _ in range(draw.randint(0, 5)):
            start = draw.randint(0, len(new) + 2)
            edit = (start, start + draw.choice([0, 1, 7, 700]), draw.choice(["", " ", "x", "  new words 's", "\n\n"]))
            edits.append(edit)
            new = new[:edit[0]] + edit[2] + new[max(edit[1], edit[0]):]
        rows.append((i, text, edits))
        after.append(new)
    schema = "doc_id long, text string, edits array<struct<start: int, end: int, text: string>>"
    counted = token_counts.edited_counts(spark.createDataFrame(rows, schema)).toPandas().sort_values("doc_id")
    assert counted.n_tokens.tolist() == [len(x) for x in _token_ids([r[1] for r in rows])]
    assert counted.n_tokens_edited.tolist() == [len(x) for x in _token_ids(after)]
    kept = spark.createDataFrame([(i, t, [], list(map(int, c)), list(map(int, n))) for i, t, c, n in zip(counted.doc_id, after, counted.leaf_chars, counted.leaf_tokens, strict=True)],
                                 schema + ", leaf_chars array<int>, leaf_tokens array<int>")
    assert token_counts.edited_counts(kept).toPandas().sort_values("doc_id").n_tokens.tolist() == counted.n_tokens_edited.tolist()


def test_repeated_passage_stays_once(spark):
    passage = ". ".join(" ".join(_words(50 + i, 14)) for i in range(5)) + "."
    own = [". ".join(" ".join(_words(100 * i + k, 9)) for k in range(6)) + "." for i in range(1, 5)]
    rows = [(1, own[0]), (2, f"{own[1]} {passage} {own[2]}"), (3, f"start {passage}\n{own[3]}"), (4, None), (5, ""), (None, passage)]
    cleaned = {r.doc_id: r for r in repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [cleaned[i].text for i in (1, 2, 4, 5, None)] == [rows[i][1] for i in (0, 1, 3, 4, 5)]
    assert own[3] in cleaned[3].text and len(cleaned[3].text.replace(own[3], "").split()) < 20


def _left_of(spark, passage: str, before: str = "", after: str = "") -> str:
    """What a second document keeps of ``passage``, which ends a first one."""
    rows = [(1, f"{' '.join(_words(70, 30))} {passage}"), (2, f"{before} {passage} {after}")]
    cleaned = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    first, second = (r.text for r in sorted(cleaned.collect()))
    assert first == rows[0][1]
    return second


@pytest.mark.parametrize("size", [1, 4])
def test_repeated_short_sentences_go(spark, size):
    words = _words(71, 60)
    passage = " ".join(w + "." * ((i + 1) % size == 0) for i, w in enumerate(words))
    assert len(_left_of(spark, passage).split()) < 10


def test_fifty_words_always_hold_a_run():
    from roadfit.llm.hashing import utf8
    for i in range(300):
        passage = " ".join(_words(1000 + i, 50))
        texts = [" ".join([*_words(2000 + i, i % 37), passage, *_words(3000 + i, i % 11)]), " ".join([*_words(4000 + i, i % 23), passage])]
        _, ends, run, until, _ = repeated_passages.sentence_runs(*utf8(pa.array(texts)))
        a, b = (set(run[s:e][until[s:e] > 0].tolist()) for s, e in itertools.pairwise(ends))
        assert a & b


def test_only_long_passages_go(spark):
    # Made-up texts: shared passages of 51 to 80 words, and shared lines of up to 20 words that must stay.
    draw = random.Random(3)
    long = [_words(5000 + i, draw.randint(51, 80)) for i in range(12)]
    short = [_words(6000 + i, draw.randint(5, 20)) for i in range(12)]
    rows, parts = [], {}
    for i in range(60):
        own = [_words(7000 + 10 * i + k, draw.randint(1, 60)) for k in range(3)]
        parts[i] = (own, draw.choice(long), draw.choice(short))
        words = [own[0], parts[i][1], own[1], parts[i][2], own[2]]
        rows.append((i, "\n".join(" ".join(w + "." * (draw.random() < 0.02) for w in part) if part is not parts[i][1] else " ".join(part)
                                  for part in words)))
    cleaned = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("doc_id")
    seen = []
    for i, (own, passage, line) in parts.items():
        left = cleaned.text[i].replace(".", "").split()
        lost = len(rows[i][1].split()) - len(left)
        if passage in seen:
            assert 25 <= lost <= len(passage) + 2
        else:
            assert cleaned.text[i] == rows[i][1]
        rest = iter(left)
        assert all(word in rest for part in (own[0], own[1], line, own[2]) for word in part)
        seen.append(passage)


def _accuracy(rows, truth: dict[int, object], column: str) -> float:
    held = [r for r in rows if r.held_out]
    return sum(r[column] == truth[r.doc_id] for r in held) / len(held)


def test_classifiers_on_held_out_texts(spark):
    languages = {"xx": "abcde", "yy": "vwxyz", "zz": "éèàùç"}
    texts, labels, lang = [], [], {}
    for i in range(900):
        draw = random.Random(i)
        lang[i] = draw.choice(list(languages))
        words = ["".join(draw.choices(languages[lang[i]], k=5)) for _ in range(40)]
        good, toxic = i % 3 > 0, i % 4 == 0
        if toxic:
            words[draw.randrange(40)] = "nastyword,"
        texts.append((i, " ".join(w + ("" if good else "###") for w in words), lang[i], "s", 0, "", ""))
        labels.append((i, int(good), int(toxic)))
    texts += [(900, None, "xx", "s", 0, "", ""), (901, "123 !", None, None, 0, "", "")]
    frame, known = spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(labels + [(None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int")
    held_out = F.col("doc_id") % 3 == 1
    quality = quality_classifier.quality_scores(frame, known, ~held_out, held_out).collect()
    toxic = toxicity.toxicity_scores(frame, known, ~held_out, held_out).collect()
    found = language_id.languages(frame, ~held_out, held_out).collect()
    assert len(quality) == len(toxic) == len(found) == 902
    assert _accuracy([r for r in quality if r.doc_id < 900], {i: q for i, q, _ in labels}, "predicted") > 0.97
    assert _accuracy([r for r in toxic if r.doc_id < 900], {i: t for i, _, t in labels}, "predicted") > 0.97
    assert _accuracy([r for r in found if r.doc_id < 900], lang, "lang_pred") > 0.97
    assert {(r.lang_pred, r.score) for r in found if r.doc_id >= 900} == {("und", 0.0)}


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    yes, no = F.lit(True), F.lit(False)
    edits = nothing.withColumn("edits", F.lit(None).cast("array<struct<start: int, end: int, text: string>>"))
    for job in (exact_copies.exact_copies, shingle_join.similar_groups, quality_rules.accepted, mixture.mix_sources, mixture.mixed, packing.pack,
                repeated_passages.without_repeats, lambda d: quality_classifier.quality_scores(d, labels, yes, no),
                lambda d: toxicity.toxicity_scores(d, labels, yes, no), lambda d: language_id.languages(d, yes, no)):
        assert job(nothing).count() == 0
    assert token_counts.edited_counts(edits).count() == 0


def test_without_labels_scores_say_nothing(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {round(r.score, 6) for r in quality_classifier.quality_scores(docs, labels, F.lit(True), F.lit(False)).collect()} == {0.5}
    assert {r.score for r in toxicity.toxicity_scores(docs, labels, F.lit(True), F.lit(False)).collect()} == {0.5}


def test_language_network_slopes():
    """Backpropagation against finite differences."""
    model = language_id.Network(["a", "b", "c"])
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    draw = np.random.default_rng(1)
    rows, y = draw.integers(0, 256, (5, 40)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    loss = lambda: -np.log(model.predict(rows)[np.arange(5), y]).mean()
    for name, slope in model.gradients(rows, y).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.p[name][at] += 1e-6
        up = loss()
        model.p[name][at] -= 2e-6
        assert (up - loss()) / 2e-6 == pytest.approx(slope[at], rel=1e-3)
        model.p[name][at] += 1e-6


def test_pipeline_stages_on_odd_rows(spark, odd_dir, docs):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    for rows in (spark.read.parquet(os.path.join(odd_dir, "documents.parquet")), docs.select(columns)):
        n = rows.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, odd_dir)
            assert rows.columns == columns
            if name != "source mixing":
                assert rows.count() <= n
        assert "sequence_id" in corpus_pipeline.STAGES[-1][1](spark, rows, odd_dir).columns
    assert json.dumps([name for name, _ in corpus_pipeline.STAGES])


def test_words_never_cross_rows():
    from roadfit.llm.hashing import utf8, words
    texts = ["ab cd", None, "", "ab", "cd x"]
    hashes, ends = words(*utf8(pa.array(texts)))
    assert np.diff(ends).tolist() == [2, 0, 0, 1, 2] and hashes[0] == hashes[2] and hashes[1] == hashes[3]


def test_fine_vectors_never_bound_below_the_overlap():
    rng = np.random.default_rng(5)
    for n, m, shared in [(1, 1, 1), (1, 300, 0), (130, 128, 100), (5000, 4000, 3900), (70_000, 66_000, 5)]:
        both = np.unique(rng.integers(0, 2**63, n + m, dtype=np.uint64))
        a, b = both[:n], both[n - shared:n - shared + m]
        most = shingle_join.most_common(shingle_join.fine_vector(a), len(a), shingle_join.fine_vector(b), len(b))
        assert len(np.intersect1d(a, b)) <= most <= min(n, m)
    same = np.full(300, 7, np.uint64)  # more than a byte holds on one axis
    assert shingle_join.most_common(shingle_join.fine_vector(same), 300, shingle_join.fine_vector(same), 300) == 300
