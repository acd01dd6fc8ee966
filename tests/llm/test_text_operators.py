"""Text operators against plain Python versions on small invented texts."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from crashlens.llm import bpe_codec, exact_dedup, html_text, jaccard_join, language_id, license_scan, mixing, quality_forest
from crashlens.llm import substring_dedup, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, size long, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def invented(seed: int = 1) -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, odd rows."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    passage = text(60)
    texts = [text(rnd.randint(1, 200)) for _ in range(60)]
    texts += [f"{text(20)}\n{passage} {text(15)}" for _ in range(12)]
    for base in texts[:10]:
        words = base.split()
        words[len(words) // 2] = "changed"
        texts += [base, base.upper(), " ".join(words), base + " more"]
    texts += [None, "", " \t\n", "one", "one two", "ONE two", "x" * 30000, "a b " * 4000, None]
    return [(k, t, "en", f"s{k % 5}" if k % 7 else None, 1, "extra") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in invented()}


def test_every_operator_takes_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    tokenizers = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        substring_dedup.remove_repeated_passages(empty),
        language_id.identify_languages(empty, language_id.fit_language_model(empty)),
        token_counts.count_tokens(empty, f"{tokenizers}/word_bpe_49k.json"),
        jaccard_join.jaccard_components(empty),
        exact_dedup.drop_exact_copies(empty),
        license_scan.scan_licenses(empty),
        bpe_codec.encode_texts(empty, f"{tokenizers}/byte_bpe_50k.json"),
        quality_forest.judge_quality(empty, labels),
        mixing.mixed_documents(empty),
        html_text.extract_main_text(empty.withColumnRenamed("text", "html")),
    ):
        assert result.collect() == []


def test_repeated_windows_are_removed(docs, texts):
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, shard_bytes=20_000, bucket_windows=500).collect()}
    words = {k: WORD.findall(t) for k, t in texts.items()}
    windows = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for k, w in words.items():
        covered = {j for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in covered)
        assert (found[k].n_words, found[k].n_removed, found[k].kept_text) == (len(w), len(covered), kept)


@pytest.mark.parametrize(("size", "percent", "chunk"), [(3, 90, 256), (5, 80, 2), (1, 90, 2)])
def test_near_copies_equal_all_pairs(docs, texts, size, percent, chunk, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)  # small enough to divide clusters
    sets = {}
    for k, t in texts.items():
        w = WORD.findall(t.translate(LOWER))
        sets[k] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root, links = {k: k for k in sets}, Counter()
    pairs = [(a, b) for a in sets for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, _ in pairs:
        links[a] += 1
    for _ in sets:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = jaccard_join.jaccard_components(docs, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == {
        k: (len(s), root[k], links[k]) for k, s in sets.items()
    }


def test_stock_sentences_do_not_make_all_texts_candidates(spark, monkeypatch):
    """1,500 made-up notices of ten stock sentences each, some of them changed in a word."""
    rnd = random.Random(9)
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(300)]
    stock = [" ".join(rnd.choices(words, k=12)) for _ in range(40)]
    notices = [" ".join(rnd.sample(stock, 10)) for _ in range(1500)]
    notices[1000:1300] = [f"{t} {words[k]}" for k, t in enumerate(notices[:300])]
    seen, in_chunks = [], jaccard_join._in_chunks
    monkeypatch.setattr(jaccard_join, "_in_chunks", lambda sets, same: seen.append(same) or in_chunks(sets, same))
    rows = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: (r.component_id, r.n_links) for r in jaccard_join.jaccard_components(rows).collect()}
    assert found == {k: (k - 1000 if 1000 <= k < 1300 else k, int(k < 300 or 1000 <= k < 1300)) for k in range(1500)}
    compared = sum(r["count"] ** 2 for r in seen[0].groupBy("cluster").count().collect() if r["count"] > 1)
    assert compared < 1500 * 1500 / 100


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_partners_agree_on_a_part(percent):
    rnd = np.random.default_rng(percent)
    sets = [set(rnd.integers(0, 2**63, n).tolist()) for n in rnd.integers(1, 120, 60)]
    sets += [set(list(s)[: max(1, len(s) * k // 20)]) | set(rnd.integers(0, 2**63, k % 4).tolist()) for s in sets for k in range(12, 21)]
    stored = jaccard_join.ShingleSets.stored(pa.array([np.sort(np.array([*s], np.uint64)).tobytes() for s in sets] + [b""]))
    keys, rows = jaccard_join.part_keys(stored, percent, 1)
    held = [set(keys[rows == k].tolist()) for k in range(len(sets))]
    partners = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(partners) > 50 and all(held[a] & held[b] for a, b in partners)


def test_exact_copies(docs, texts):
    groups: dict[str, list[int]] = {}
    for k, t in texts.items():
        groups.setdefault(t.translate(LOWER), []).append(k)
    marked = exact_dedup.mark_exact_copies(docs).collect()
    for r in marked:
        same = texts[r.doc_id].translate(LOWER)
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[same]), len(groups[same]), r.doc_id == max(groups[same]))
        assert r.text_sha256 == hashlib.sha256(same.encode()).hexdigest()
    assert len(marked) == len(texts)
    assert exact_dedup.drop_exact_copies(docs).columns == docs.columns


def test_exact_copies_beyond_one_filter(spark, monkeypatch):
    """Made-up texts for three filters; few rows without a copy are shuffled."""
    texts = [f"text {k}" for k in range(5000)] + [f"TEXT {k}" for k in range(200)] + ["hot"] * 800
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    suspects, tested = [], exact_dedup._tested
    monkeypatch.setattr(exact_dedup, "MOST_BITS", exact_dedup.PAGE_BITS)
    monkeypatch.setattr(exact_dedup, "_tested", lambda *given: suspects.append(tested(*given)) or suspects[-1])
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_exact_copies(rows).collect()}
    groups: dict[str, list[int]] = {}
    for k, t in enumerate(texts):
        groups.setdefault(t.lower(), []).append(k)
    assert found == {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    assert len(suspects) == 2 * (16 * len(texts) // exact_dedup.PAGE_BITS + 1) > 2
    assert sum(part.filter("_suspect").count() for part in suspects[1::2]) < 1200 + 4800 / 20


def test_token_ids_and_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for r in bpe_codec.encode_texts(docs, f"{folder}/byte_bpe_50k.json", lexicon_words=50).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (b"".join(i.to_bytes(4, "little") for i in ids), texts[r.doc_id]) == (bytes(r.ids), r.decoded)
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    for r in token_counts.count_tokens(docs, f"{folder}/word_bpe_49k.json").collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False))


def test_lexicon_takes_whole_levels_of_frequent_words(spark):
    text = " ".join(["ab"] * 40 + ["cd"] * 20 + ["ef"] * 2 + ["gh"] * 2 + ["ij"] + ["k" * 80] * 50)
    rows = spark.createDataFrame([(text,), (text,), (None,)], "text string")
    assert sorted(bpe_codec.frequent_words(rows, 3)) == [" ab", " cd"]
    assert sorted(bpe_codec.frequent_words(rows, 100)) == [" ab", " cd", " ef", " gh", " ij", "ab"]
    assert bpe_codec.frequent_words(rows, 0) == []


def test_special_tokens_and_odd_characters():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        bpe = bpe_codec.Bpe(file.read())
    frequent = [b" the", b"there", b"here", b"a"]
    lexicon = bpe_codec.Lexicon(bpe_codec.build(dict(zip(frequent, bpe.merge(frequent)))))
    encoder, rnd = bpe_codec.Encoder(bpe, lexicon), random.Random(4)
    parts = ["a", " the", "there", "\n", "  ", "　", "é", "́", "<|endoftext|>", "<|end", "1", "½", "漢", "🙂", "'ll", "Q" * 50, "Zz" * 40, "\x00"]
    for text in ("".join(rnd.choices(parts, k=12)) for _ in range(500)):
        assert [*memoryview(encoder.encode([text])[0]).cast("I")] == library.encode(text, add_special_tokens=False).ids


def test_source_targets_and_cuts(docs, texts):
    sized = docs.withColumn("size", mixing.word_count(docs.text))
    rows = mixing.mix_sources(sized).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    free, expected = set(names), {}
    while True:  # share out by weight, until no source is above its limit
        level = (sum(sizes.values()) - sum(expected.values())) / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not over:
            break
        expected |= {s: 3 * sizes[s] for s in over}
        free -= over
    expected |= {s: weight[s] * level for s in free}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    mix, largest = Counter(), Counter()
    for r in rows:
        largest[r.source] = max(largest[r.source], r.size)
    for r in mixing.mixed_documents(docs).collect():
        assert r.text == texts[r.doc_id]
        mix[r.source] += len(WORD.findall(r.text))
    assert mix == sum((Counter({r.source: (2 * r.taken + r.size) // (2 * r.size) * r.size}) for r in rows if r.size), Counter())
    assert all(abs(mix[s] - target[s]) <= largest[s] / 2 + 1 for s in names)


def test_languages_of_held_out_texts(spark):
    """Two made-up languages; the model also follows a switch inside a text."""
    rnd = random.Random(6)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["schl", "ung", "eit", "ber"]}
    text = lambda lang, n: " ".join("".join(rnd.choices(syllables[lang], k=rnd.randint(1, 3))) for _ in range(n))
    rows = [(k, text(lang := ("xx", "yy")[k % 2], 60), lang) for k in range(80)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(k, text(("xx", "yy")[k % 2], 30)) for k in range(20)] + [(20, text("xx", 40) + " " + text("yy", 10)), (21, None), (22, "12 ?!")]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [found[k].lang_pred for k in range(20)] == ["xx", "yy"] * 10
    assert found[20].lang_pred == "xx" and 8 <= found[20].n_other_words <= 12
    assert [(found[k].lang_pred, found[k].score) for k in (21, 22)] == [("und", 0.0)] * 2


def test_corpus_without_language_labels_keeps_its_texts(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 ?!", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()) == [1, 2]


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    rnd = random.Random(12)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["schl", "ung", "eit", "ber"]}
    text = lambda lang: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(80))
    names = ["score", "kept", "target", "_suspect", "meta.url", "lang_pred", "keep_id", "other_columns", "_size"]
    rows = [(k, text(lang := ("xx", "yy")[k % 2]), lang, f"s{k % 3}") for k in range(60)]
    rows += [(100, rows[3][1].upper(), "yy", "s0"), (101, rows[4][1] + " kato", "xx", "s1"), (102, None, None, None), (103, "12 ?!", None, "s1")]
    rows = [(*row, *(f"{name} of {row[0]}" for name in names)) for row in rows]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{name}` string" for name in names)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    by_id = {row[0]: row for row in rows}
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", *names]
        found = docs.collect()
        assert all(tuple(row) == by_id[row.doc_id] for row in found)
        kept.append({row.doc_id for row in found})
    every = set(range(60))
    assert kept[:3] == [every | {100, 101}, every - {3} | {100, 101}, every - {3} | {100}]
    assert kept[3] <= kept[2]
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in tokens} == kept[3] and all(len(row.ids) == 4 * row.n_tokens > 0 for row in tokens)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).collect() == []


def test_license_phrases_and_changed_notices(spark):
    rows = [
        (1, "x Apache License, and\nthe apache-license"), (2, None), (3, "mit licenses; CC BY-SA"),
        (4, "Permission is hereby given, free of charge, to any person obtaining a copy of this program"),
    ]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted((p.label, p.first_word) for p in found[1].phrases) == [("apache", 1), ("apache", 5)]
    assert [(p.label, p.first_word) for p in found[3].phrases] == [("cc-by", 2)]
    assert (found[2].n_words, found[2].phrases, found[2].blocks) == (0, [], [])
    assert [b.label for b in found[4].blocks] == ["mit"] and not found[4].phrases


GNU = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
       "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
CREATIVE = "This work is licensed under a Creative Commons Attribution{} International License."


@pytest.mark.parametrize(("notice", "label"), [
    (GNU.format("program", "General", "2"), "gpl"), (GNU.format("library", "Lesser General", "2.1"), "lgpl"),
    (GNU.format("program", "Affero General", "3"), "agpl"), (CREATIVE.format(" 4.0"), "cc-by"), (CREATIVE.format("-ShareAlike 3.0"), "cc-by-sa"),
    (CREATIVE.format("-NonCommercial 4.0"), "cc-by-nc"), (CREATIVE.format("-NoDerivatives 4.0"), "cc-by-nd"),
    (CREATIVE.format("-NonCommercial-ShareAlike 4.0"), "cc-by-nc-sa"), (CREATIVE.format("-NonCommercial-NoDerivatives 4.0"), "cc-by-nc-nd"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
     "the above copyright notice and this permission notice appear in all copies.", "isc"),
])
def test_variants_of_a_license_are_told_apart(notice, label):
    scanner = license_scan.Scanner(license_scan.PHRASES, license_scan.TEMPLATES, {})
    words = license_scan.Words(pa.array([f"some words before {notice} and some after", "none"]), lower=True, apart=license_scan.APART)
    assert [block[0] for block in scanner.template_blocks(words, scanner.numbers(words), 0.8)] == [label]


def test_license_blocks_equal_trying_every_block():
    rnd = random.Random(9)
    template = "one two three four five six seven eight nine ten"
    scanner = license_scan.Scanner({}, {template: "x"}, {w: k for k, w in enumerate(template.split())})
    for _ in range(400):
        text = rnd.choices([*template.split(), "other", "more"], k=rnd.randint(1, 40))
        words = license_scan.Words(pa.array([" ".join(text)]), lower=True, apart=license_scan.APART)
        blocks = scanner.template_blocks(words, scanner.numbers(words), 0.8)
        most = max(len({*text[k : k + 12]} & {*template.split()}) for k in range(len(text)))
        assert max((b[3] for b in blocks), default=0) == (most / 10 if most >= 8 else 0)


def test_label_probabilities_equal_trying_every_sequence():
    rng = np.random.default_rng(10)
    scores, moves = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    expected = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(scores[k, l] for k, l in enumerate(labels)) + sum(moves[a, b] for a, b in itertools.pairwise(labels)))
        expected[range(5), labels] += weight
    found, _ = language_id.marginals(scores, moves, np.array([5]))
    assert np.allclose(found, expected / expected.sum(1, keepdims=True))


def test_long_texts_are_labelled_in_pieces():
    rng = np.random.default_rng(11)
    counts = np.array([3, 0, 5000, 512, 1])
    scores, moves = rng.normal(size=(counts.sum(), 4)), rng.normal(size=(4, 4))
    found = language_id.LanguageModel(list("abcd"), None, moves).probabilities(scores, counts)
    assert np.abs(found - language_id.marginals(scores, moves, counts)[0]).max() < 1e-3


def test_quality_rules_and_forest(spark, docs, texts):
    rnd = random.Random(8)
    text = lambda: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(120))
    rows = [(k, text() if k % 4 else " ".join(f"{w}###" for w in text().split()), int(k % 4 > 0)) for k in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_forest.judge_quality(made.select("doc_id", "text"), made.filter("doc_id < 200")).collect()
    assert sum(r.kept == (r.doc_id % 4 > 0) for r in judged) >= 396
    for r in quality_forest.rule_statistics(docs).collect():
        words = WORD.findall(texts[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p>cut <b", "cut"),
    ("<body><nav><a href=/>Home</a></nav><article><h1>T&eacute;</h1><p>One<br>two &amp; three<p>Four</article><footer>f</footer>", "Té\nOne two & three\nFour"),
    ('<div class="sidebar">s s s</div><div id="main"><p>A longer text with words.</p><ul><li>x<li>y</ul></div><div class="comments"><p>Nice!</p></div>',
     "A longer text with words.\nx\ny"),
    ('<div id="page" class="has-sidebar"><p>Words of the page.</p><div class="sidebar"><p>Other words.</p></div></div>', "Words of the page."),
    ('<table><tr><td><a href=/>Home</a><br><a href=/n>News</a></td><td><p>Words of the page.</p><p style="display: none">x</p></td></tr></table>', "Words of the page."),
    ('<article><p>a</p><script>var t="</p>";</script><form><input>send</form><p>b</p></article>', "a\nb"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


PROSE = "Words that tell the story, one after the other. " * 8
TEASER = "<article><h3><a href=/other>Another story of the day</a></h3><p>What it is about.</p></article>"


@pytest.mark.parametrize("page", ["<body>{}</body>", "<main>{}</main>"])
def test_text_outside_of_the_articles_that_tease_others(page):
    story = f"<div><h2>A title</h2>{f'<p>{PROSE}</p>' * 6}</div>"
    found = html_text.main_text(page.format(f"{story}<div>{TEASER * 5}</div>"))
    assert found.split("\n") == ["A title", *[PROSE.strip()] * 6]


@pytest.mark.parametrize("page", ["{}", "<article>{}</article>", "<main>{}</main>"])
@pytest.mark.parametrize("wrapper", [
    "div class=content-sidebar-wrap", "div class=page-with-sidebar", "div id=layout-sidebar-right", "div class='post category-legal'", "form",
])
def test_wrappers_named_for_something_else_keep_their_text(wrapper, page):
    text = page.format(f"<h1>A title</h1>{f'<p>{PROSE}</p>' * 4}")
    found = html_text.main_text(f"<{wrapper}>{text}<div class=sidebar><p>Other words.</p></div></{wrapper.split()[0]}>")
    assert found.split("\n") == ["A title", *[PROSE.strip()] * 4]


@pytest.mark.parametrize("page", ["{}", "<article>{}</article>", "<div id=page>{}</div>"])
def test_headings_and_sections_keep_their_ids(page):
    sections = [("h2 id=related-work", "h2"), ("h2 id=search-algorithms", "h2"), ("section id=legal-basis", "section")]
    body = "".join(f"<p>{PROSE}</p><{opened}><p>Part {k}</p></{tag}>" for k, (opened, tag) in enumerate(sections))
    found = html_text.main_text(page.format(f"<h1>A title</h1>{body}<p>{PROSE}</p>"))
    assert found.split("\n") == ["A title", PROSE.strip(), "Part 0", PROSE.strip(), "Part 1", PROSE.strip(), "Part 2", PROSE.strip()]


def test_references_stay_and_menus_go():
    links = "<ul><li><a href=/a>A paper on words</a><li><a href=/b>Another paper</a></ul>"
    page = f"{links}<h1>A title</h1>{f'<p>{PROSE}</p>' * 3}<h2>References</h2>{links}<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>"
    assert html_text.main_text(page).split("\n") == ["A title", *[PROSE.strip()] * 3, "References", "A paper on words", "Another paper"]


@pytest.mark.parametrize("page", ["<div>{}</div>{}", "<article>{}</article>{}", "<article>{}{}</article>", "<div class=comments-open><div>{}</div>{}</div>"])
def test_comments_go_however_long_they_are(page):
    comments = f"<section class=comments>{f'<div class=comment><p>{PROSE}</p></div>' * 12}</section>"
    assert html_text.main_text(page.format(f"<h1>A title</h1><p>{PROSE}</p>", comments)) == f"A title\n{PROSE.strip()}"


def test_advert_longer_than_a_short_article_goes():
    page = "<div class=ad><p>More words than the article has.</p></div><article><p>A short one.</p></article>"
    assert html_text.main_text(page) == "A short one."


def test_title_and_uneven_sections_stay():
    short = "A short paragraph with <a href=/more>a link</a> in it."
    long = f"<section>{f'<p>{PROSE}</p>' * 10}</section>"
    menu = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
    found = html_text.main_text(f"{menu}<h1>A title</h1>Words in no element.{long}<section>{f'<p>{short}</p>' * 10}</section>{menu}")
    assert found.split("\n") == [
        "A title", "Words in no element.", *[PROSE.strip()] * 10, *["A short paragraph with a link in it."] * 10,
    ]
