"""The corpus operators on small documents made up for the tests, against plain Python versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from appsift.llm import (
    decontaminate, graph, language, mixing, near_duplicates, personal_data, quality, repeats, scoring, token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, spans string, node long, tile int"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
SYLLABLES = {"en": ["the", "ing", "sh", "wo", "ly", "er"], "de": ["der", "ung", "sch", "zu", "ein", "ö"]}


def prose(seed: int, n: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


def frame(spark, texts, langs=None, sources=None, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i if ids is None else ids[i], t, langs[i] if langs else None, sources[i] if sources else None, None, 7, "x", 1, 2)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    long = " ".join(prose(1, 3000))
    shared = " ".join(prose(2, 70))
    base = prose(3, 300)
    near = base[:150] + ["changed"] + base[151:]
    mixed = [" ".join(prose(s, 90)) + "\n" + shared + "\n" + " ".join(prose(s + 50, 40)) for s in (10, 11, 12)]
    return [None, "", " \n\t", "a", "The. a  b\r\n", long, long, " ".join(base), " ".join(near), *mixed, "😀 é 漢字 ### $$$",
            " ".join(prose(4, 60, "de")), "mail a.b@x.org, call +1 (555) 555-0100 or 10.0.0.1; 4111 1111 1111 1111; 256.1.1.1"]


def word_list(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_token_counts_equal_the_tokenizer(spark, texts):
    import sentencepiece
    reference = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    some = texts + ["<s> </s> <unk> <0x41>", "  two  spaces ", "▁", "x" * 500, "\0"]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(frame(spark, some), MODEL).collect()}
    assert got == {i: (len((t or "").encode()), len(reference.encode(t or ""))) for i, t in enumerate(some)}


def test_quality_counts_and_verdicts(spark, texts):
    some = texts + ["a b c d a b c\nsame line\nsame line\n \n"] + [" ".join(w + "$$$" for w in prose(s, 80)) for s in range(2)]
    # Clean documents outnumber the junk, as the references are averages of the corpus.
    clean = [" ".join(w if i % 3 else "the" for i, w in enumerate(prose(s, 120))) for s in range(100, 130)]
    df = frame(spark, some + clean, langs=["en"] * (len(some) + len(clean)))
    got = {r.doc_id: r for r in quality.quality_verdicts(df).collect()}
    for i, text in enumerate(some):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j, g in enumerate(zip(w, w[1:], w[2:])) if found[g] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
    assert not got[len(some) - 1].kept and not got[len(some) - 1].base_failed


def test_languages_of_held_out_texts(spark):
    some = [" ".join(prose(s, 60, lang)) for s in range(60) for lang in ("en", "de")] + [None, "12 34 !"]
    langs = ["en", "de"] * 60 + [None, "en"]
    got = {r.doc_id: r for r in language.languages(frame(spark, some, langs), F.col("doc_id") % 3 == 1).collect()}
    held = [i for i in range(120) if i % 3 == 1]
    assert all(got[i].held_out for i in held)
    assert sum(got[i].lang_pred == langs[i] for i in held) >= 0.95 * len(held)
    assert [(got[i].lang_pred, got[i].score) for i in (120, 121)] == [("und", 0.0)] * 2


@pytest.mark.parametrize("weights", [
    {"a": 1, "b": 2}, {"a": 5, "b": 3, "c": 1.5, "d": 0.5}, {"a": 1 / 3, "b": 2 / 3 - 0.0005, "c": 0.0005},
    {str(i): (i + 1) ** 0.5 for i in range(40)}])
def test_mixture_keeps_every_source_within_a_block(weights):
    plan = mixing.phases({s: int(60_000 * w / sum(weights.values())) + 1 for s, w in weights.items()}, weights)
    phase = plan[0]
    assert phase.slots > 50_000
    order, done = phase.run(0, phase.slots)
    total, seen = phase.total, dict.fromkeys(weights, 0)
    for now, (source, block) in enumerate(order, 1):
        assert block == seen[source]
        seen[source] += 1
        if now % 7 == 0 or now > phase.slots - 50:
            assert all(abs(n * total - phase.weights[s] * now) < total for s, n in seen.items())
    assert seen == done
    for start in (1, 999, 20_000, 49_999):  # a stretch on its own is as in the whole run
        assert phase.run(start, start + 500)[0] == order[start: start + 500]


def test_mixture_schedules_every_block_once(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 50)
    blocks = {"a": 700, "b": 90, "c": 1, "d": 333}
    rows = mixing.schedule(spark, blocks, {"a": 1, "b": 1, "c": 0.01, "d": 2}).collect()
    assert sorted(r.slot for r in rows) == list(range(sum(blocks.values())))
    assert {(r.source, r.block) for r in rows} == {(s, j) for s, n in blocks.items() for j in range(n)}
    for s in blocks:
        own = [r.block for r in sorted(rows, key=lambda r: r.slot) if r.source == s]
        assert own == sorted(own)


def test_mixture_keeps_columns_whose_names_it_might_use(spark):
    names = ["length", "base", "at", "turn", "first", "last", "quota", "block", "n", "weight", "a.b"]
    docs = spark.createDataFrame([(i, "x", *range(len(names))) for i in range(30)], ["doc_id", "source", *names])
    got = mixing.mixed(docs)
    assert got.columns == [*docs.columns, "phase", "slot", "position", "target_weight"]
    assert sorted(tuple(r)[:-4] for r in got.collect()) == sorted(tuple(r) for r in docs.collect())


def test_mixture_places_each_document_once(spark):
    sources = ["a"] * 300 + ["b"] * 100 + [None] * 20
    got = mixing.mixed(frame(spark, [None] * 420, sources=sources), {"a": 0.5, "b": 0.5}, block=2).toPandas()
    assert len(got) == 420 and got.position.is_unique and got.doc_id.is_unique
    first = got[got.phase == 0]
    share = first.groupby(first.source.fillna("unknown")).slot.nunique() / first.slot.nunique()
    assert abs(share["a"] - share["b"]) < 0.1


def test_benchmark_matches(spark, texts):
    items = {"1": " ".join(texts[7].split()[20:50]).upper(), "10": "4111", "2": "not there at all", "3": None}
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_matches(frame(spark, texts), bench).collect()}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for i, text in enumerate(texts):
        w, hit, found = word_list(text, pattern), set(), set()
        for name, item in items.items():
            v = word_list(item, pattern)
            for j in range(max(1, len(v) - 12) if v else 0):
                window = v[j: j + 13]
                for k in range(len(w) - len(window) + 1):
                    if w[k: k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        found.add(name)
        assert (got[i].n_words, got[i].n_hit, {m.item_id for m in got[i].matches}) == (len(w), len(hit), found)
    assert (got[7].matches[0].start, got[7].matches[0].length) == (20, 30)


def test_scores_prefer_the_target(spark):
    some = [" ".join(prose(s, 200, lang)) for s in range(20) for lang in ("en", "de")] + [""]
    df = frame(spark, some)
    got = {r.doc_id: r.score for r in scoring.cross_entropy_differences(df, df.filter("doc_id % 2 = 0 and doc_id < 20")).collect()}
    assert got.pop(40) is None
    assert max(got[i] for i in range(20, 40, 2)) < min(got[i] for i in range(21, 40, 2))


@pytest.mark.parametrize("tile_words, frequent", [(scoring.TILE_WORDS, scoring.FREQUENT), (300, 50)])
def test_scores_equal_models_with_every_word_and_pair(spark, texts, monkeypatch, tile_words, frequent):
    monkeypatch.setattr(scoring, "TILE_WORDS", tile_words)
    monkeypatch.setattr(scoring, "FREQUENT", frequent)

    def model(some):
        lists = [word_list(t, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for t in some]
        return Counter(w for ws in lists for w in ws), Counter(p for ws in lists for p in zip(ws, ws[1:]))

    df = frame(spark, texts)
    got = {r.doc_id: r for r in scoring.cross_entropy_differences(df, df.filter("doc_id >= 9")).collect()}
    ours, theirs = model(texts[9:]), model(texts)
    scale = ours[0].total() / theirs[0].total()
    for i, text in enumerate(texts):
        w = word_list(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        assert got[i].n_words == len(w)
        for (single, pairs), k, loss in ((ours, 1, got[i].target_loss), (theirs, scale, got[i].corpus_loss)):
            bits = 0
            for before, word in zip([None, *w], w):
                p = (single[word] * k + 1) / (single.total() * k + len(theirs[0]))
                bits -= math.log2((pairs[before, word] * k + 5 * p) / (single[before] * k + 5) if before else p)
            assert loss == (pytest.approx(bits / len(w)) if w else None)


def test_personal_data_spans_and_clean_text(spark, texts):
    got = {r.doc_id: r for r in personal_data.personal_data(frame(spark, texts)).collect()}
    assert got[14].clean_text == "mail <email>, call <phone> or <ip>; <card>; 256.1.1.1"
    assert [s.kind for s in got[14].spans] == ["email", "phone", "ip", "card"]
    assert got[0].clean_text is None and got[5].clean_text == texts[5]


def test_words_that_reveal_identifiers_are_removed(spark):
    some = [" ".join(prose(s, 300)) + f" kontaktmail u{s}@x.org " + " ".join(prose(s + 99, 300)) for s in range(40)]
    got = personal_data.personal_data(frame(spark, some)).collect()
    assert all("kontaktmail" not in r.clean_text and "<email>" in r.clean_text for r in got)
    copies = personal_data.personal_data(frame(spark, some[:1] * 40)).collect()
    assert all("kontaktmail" in r.clean_text for r in copies)


def test_copied_texts_reveal_as_much_as_single_ones(spark):
    # The addresses are made up for the test.
    some = [" ".join(prose(s, 300)) + f" kontaktmail u{s}@x.org " + " ".join(prose(s + 99, 300)) for s in range(40)]
    single, copied = (personal_data.revealing_words(frame(spark, some * n)) for n in (1, 10))
    assert [x.tolist() for x in single] == [x.tolist() for x in copied] and len(single[1]) > 0
    got = personal_data.personal_data(frame(spark, some * 10)).collect()
    assert len(got) == 400 and all("kontaktmail" not in r.clean_text for r in got)


@pytest.mark.parametrize("kind", ["copies", "around the least similarity"])
def test_near_duplicates(spark, texts, kind):
    group = prose(77, 200)
    copies = [" ".join(group[:i * 9] + ["other"] + group[i * 9 + 1:]) for i in range(20)]
    some = texts + copies
    if kind != "copies":
        # Sets of 200 to 320 shingles have bitmaps of two widths; their links join groups that first pairs leave apart.
        common, rng = prose(78, 220), random.Random(79)
        some = []
        for i in range(80):
            changed = common[:]
            for at in rng.sample(range(len(common)), rng.randint(0, 6)):
                changed[at] = f"other{rng.randint(0, 2)}"
            some.append(" ".join(changed + prose(1000 + i % 9, rng.randint(0, 100))))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(frame(spark, some)).collect()}
    sets = []
    for text in some:
        w = word_list(text, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(some)))
    for _ in some:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = min(root[i], root[j])
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n in got} and {n for n, r in root.items() if n != r} <= set(got)


def test_repeated_bytes_go(spark, texts):
    got = {r.doc_id: r for r in repeats.without_repeats(frame(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[j: j + 50] for j in range(len(data) - 49)]
        gone = {j + k for j, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        assert bytes(got[i].kept) == bytes(c for j, c in enumerate(data) if j not in gone)
        assert (got[i].n_removed, got[i].n_spans) == (len(gone), sum(j - 1 not in gone for j in gone))


def test_pipeline_applies_every_decision(spark, tmp_path):
    clean = [" ".join(w if i % 3 else "the" for i, w in enumerate(prose(s, 150))) for s in range(30)]
    item = " ".join(prose(500, 40))
    some = clean + [clean[3], "too short", clean[4] + " " + item + " tail"] + [clean[5] + " " + " ".join(prose(9, 150)) + " me@x.org"]
    df = frame(spark, some, ["en"] * len(some), ["s"] * len(some)).select("doc_id", "text", "lang", "source", "n_chars")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(30)) | {33}
    assert got[33].text.endswith("<email>") and got[33].n_chars == len(got[33].text)


def test_pipeline_decides_on_rows_not_identifiers(spark, tmp_path):
    clean = [" ".join(w if i % 3 else "the" for i, w in enumerate(prose(s, 150))) for s in range(30)]
    item = " ".join(prose(500, 40))
    # Texts without an identifier, others that share one, and rejected ones next to good ones.
    some = [*clean, clean[3], clean[12], "too short", "too short", " ".join(w if i % 3 else "the" for i, w in enumerate(prose(600, 150))) + " " + item, clean[25]]
    ids = [None] * 10 + [7] * 10 + list(range(20, 30)) + [None, 5, None, 7, 7, 99]
    df = frame(spark, some, ["en"] * len(some), ["s"] * len(some), ids).select("doc_id", "text", "lang", "source", "n_chars")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = Counter((r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert got == Counter({(5 if i == 12 else ids[i], text): 1 for i, text in enumerate(clean)})


def test_target_texts_stay_where_they_are(spark, tmp_path, monkeypatch):
    from appsift.llm import scoring

    spark.range(3000).selectExpr("id AS doc_id", "concat('some words ', id) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(3000).selectExpr("id AS doc_id", "int(id % 100 = 0) AS quality", "sha2(string(id), 512) AS note").write.parquet(
        f"{tmp_path}/labels.parquet")
    plans = {}

    def written(df, job):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return kept(df, job)

    kept = scoring.written
    monkeypatch.setattr(scoring, "written", written)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        assert scoring.document_scores(spark, str(tmp_path)).count() == 3000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans["target-texts"] and "SortMergeJoin" not in plans["target-texts"]
