"""Operators on small made-up rows: nulls, empty and very long texts, ties, repeats, empty tables, clashing columns."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from chronotrack.llm import (chat, components, decontamination, languages, mixing, near_duplicates, neighbours, packing, pages,
                             quality, token_counts, tokens, words)

# Columns whose names the operators use themselves.
CLASHING = "doc_id long, text string, id string, source string, lang string, key int, size int, component int, class int"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def made_up(n: int, seed: int, letters: str = LETTERS) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def documents(spark, texts: dict, source="a", lang=None):
    return spark.createDataFrame([(i, t, "x", source, lang, 1, 2, 3, 4) for i, t in texts.items()], CLASHING)


def odd_texts() -> dict:
    long = " ".join(made_up(250_000, 1))
    return {1: None, 2: "", 3: " \n\t", 4: "one", 5: long, 6: "ÄÖ straße 東京 😀", 7: long, 8: "!!! ... ---", 9: "one"}


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_word_hashes_depend_on_letters_only():
    texts = ["The cat, the CAT", None, "", "über 12x", "cat"]
    raw, offsets = words.text_buffer(pa.array(texts))
    hashes, at = words.hash_words(raw, offsets, words.PLAIN_WORDS)
    assert np.diff(at).tolist() == [4, 0, 0, 2, 1]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] == hashes[6] and len(set(hashes.tolist())) == 4
    spaced, at = words.hash_words(raw, offsets, words.SPACED_WORDS)
    assert spaced[1] != spaced[3]  # "cat," is not "cat"
    sliced = pa.array(["x", *texts]).slice(1)
    assert (words.hash_words(*words.text_buffer(sliced), words.PLAIN_WORDS)[0] == hashes).all()


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(4), odd_texts()
    for family in range(12):
        base = made_up(rng.choice([3, 6, 40, 150]), 100 + family)
        for copy in range(8):
            own = list(base)
            for _ in range(copy // 2):
                own[rng.randrange(len(own))] = made_up(1, rng.random())[0]
            texts[1000 + family * 10 + copy] = " ".join(own)
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = min(label[i], label[j])
        if all(label[label[i]] == label[i] for i in texts):
            break
    got = by_id(near_duplicates.near_duplicates(documents(spark, texts)))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def test_pairs_linked_alone_among_many_relatives(spark):
    rng, base, texts = random.Random(8), made_up(200, 80), {}
    for i in range(0, 400, 2):
        own = list(base)
        for place in rng.sample(range(200), 8):
            own[place] = made_up(1, rng.random())[0]
        texts[i] = " ".join(own)
        for place in rng.sample(range(200), 5):
            own[place] = made_up(1, rng.random())[0]
        texts[i + 1] = " ".join(own)
    sets = [shingles(t) for t in texts.values()]
    linked = [(i, j) for i in range(400) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    label = list(range(400))
    for _ in range(20):
        for i, j in linked:
            label[i] = label[j] = min(label[i], label[j])
    assert len(set(label)) > 150
    got = by_id(near_duplicates.near_duplicates(documents(spark, texts)))
    assert [got[i].component_id for i in range(400)] == label


def test_exact_join_finds_every_pair_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rng, base, texts = random.Random(8), made_up(60, 80), []
    for _ in range(100):
        own = list(base)
        for place in rng.sample(range(60), rng.randrange(1, 5)):
            own[place] = rng.choice(["one", "two"])
        texts.append(" ".join(own[:rng.randrange(45, 61)]))
    sets = [shingles(t) for t in texts]
    linked = {(i, j) for j in range(100) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    table = spark.createDataFrame([(i, [hash(s) for s in own]) for i, own in enumerate(sets)], "id long, shingles array<long>")
    apart = spark.createDataFrame([], "id long, component long")
    pairs = near_duplicates._exact_pairs(table, apart, 75)
    assert linked and {(r.a, r.b) for r in near_duplicates.confirmed(pairs, table, 75).collect()} == linked


def test_only_buckets_with_new_links_get_new_centres(spark, monkeypatch):
    # Bucket 1 holds texts without links, bucket 2 two groups of linked ones.
    own = {i: [i] for i in range(20)} | {i: [100 + i % 2] for i in range(20, 60)}
    sets = spark.createDataFrame(list(own.items()), "id long, shingles array<long>")
    entries = spark.createDataFrame([(i, 1 if i < 20 else 2) for i in own], "id long, key long")
    passes, pairs = [], near_duplicates._pairs

    def seen(labelled, centres):
        passes.append({r.key for r in centres.select("key").distinct().collect()})
        return pairs(labelled, centres)

    monkeypatch.setattr(near_duplicates, "_pairs", seen)
    _, components, apart = near_duplicates._link_buckets(
        entries, spark.createDataFrame([], "a long, b long"), spark.createDataFrame([], "id long, component long"), sets, 75)
    assert passes[0] == {1, 2} and passes[1:] and all(keys == {2} for keys in passes[1:])
    assert {r.id: r.component for r in components.collect()} == {i: 20 + i % 2 for i in range(20, 60)}
    assert {r.id for r in apart.collect()} == set(own)


def test_near_duplicates_of_odd_tables(spark):
    repeated = documents(spark, {1: "a b c", 2: "a b c"})
    found = near_duplicates.near_duplicates(repeated.union(repeated)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (2, 1)]
    nameless = near_duplicates.near_duplicates(documents(spark, {None: "a b"})).first()
    assert nameless.component_id is None and nameless.kept
    assert near_duplicates.near_duplicates(repeated.limit(0)).count() == 0


def test_components_follow_chains(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 1 for i in range(1, 41)}, 50: 50, 55: 50, 60: 50}


def test_benchmark_overlap_equals_brute_force(spark):
    item, short, tied = made_up(30, 7), made_up(5, 8), ["same"] * 20
    items = {1: " ".join(item), 2: " ".join(short), 3: None, 4: "", 5: " ".join(tied), 6: " ".join(item), None: "lone item"}
    filler = made_up(300, 9)
    texts = odd_texts() | {
        20: " ".join(filler[:50] + item[4:17] + filler[50:60]), 21: " ".join(filler[:50] + item[4:16] + filler[50:60]),
        22: " ".join(filler + short), 23: " ".join(tied[:14] + filler[:9]), 24: " ".join(item).upper().replace(" ", ", "),
        25: " ".join(item[:13]), 26: " ".join(filler[:3]) + " lone item"}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict = {}
    for i, t in items.items():
        w = split(t)
        n = min(13, len(w))
        for q in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[q:q + n]), set()).add(i)
    expected = {}
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for n in {len(k) for k in windows}:
            for p in range(len(w) - n + 1):
                if held := windows.get(tuple(w[p:p + n])):
                    hit.update(range(p, p + n))
                    found |= held
        expected[i] = (len(w), len(hit), sorted(found - {None}), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for block_chars in (10**6, 100):  # the second takes several passes
        got = by_id(decontamination.benchmark_overlap(documents(spark, texts), benchmark, block_chars=block_chars))
        assert {i: (r.n_words, r.n_hit, r["items"], r.contaminated) for i, r in got.items()} == expected
    none = decontamination.benchmark_overlap(documents(spark, {1: "a"}), benchmark.limit(0)).first()
    assert (none.n_hit, none["items"], none.contaminated) == (0, [], False)


def test_passages_that_repeat_themselves_take_linear_time():
    import time
    bench = decontamination.Fingerprints([1, 2], ["same " * 10_000, "a b " * 5_000])
    raw, offsets = words.text_buffer(pa.array(["same " * 100_000, "x " + "b a " * 9 + "y"]))
    found, at = words.hash_words(raw, offsets, words.PLAIN_WORDS)
    start = time.monotonic()
    assert dict(decontamination.find_spans(found, at, bench)) == {0: [(0, 100_000, 0)], 1: [(1, 19, 1)]}
    assert time.monotonic() - start < 5


def test_overlap_does_not_depend_on_the_benchmark_blocks(spark):
    items = spark.createDataFrame([(i, " ".join(made_up(20, i))) for i in range(6)], "item_id long, text string")
    texts = [(None, " ".join(made_up(20, 1))), (None, "clean words"), (5, " ".join(made_up(20, 2))), (5, "others"), (5, "others")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    one, many = (sorted(map(repr, decontamination.benchmark_overlap(docs, items, block_chars=size).collect())) for size in (10**6, 150))
    assert one == many and len(one) == 5


def test_two_stretches_in_other_languages_share_a_switch():
    assert languages.best_path(np.array([[0, 10, -100], [0, -100, 10]]), 15) == [(0, 1), (1, 2)]
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = rng.integers(-12, 12, (5, 3)).astype(float)
        total = lambda labels: sum(scores[i, k] for i, k in enumerate(labels)) - 15 * sum(a != b for a, b in zip(labels, labels[1:]))
        path = languages.best_path(scores, 15)
        found = [[k for start, k in path if start <= i][-1] for i in range(5)]
        assert total(found) == max(map(total, np.ndindex(3, 3, 3, 3, 3)))


def test_languages_of_mixed_and_odd_texts(spark):
    kinds = {"aa": "abcde", "bb": "efghi", "cc": "абвгд"}
    rows = {100 * k + i: " ".join(made_up(60, 100 * k + i, letters))
            for k, letters in enumerate(kinds.values(), 1) for i in range(10)}
    docs = None
    for k, lang in enumerate(kinds, 1):
        part = documents(spark, {i: t for i, t in rows.items() if i // 100 == k}, lang=lang)
        docs = part if docs is None else docs.union(part)
    model = languages.fit_languages(docs.union(documents(spark, {1: None}, lang="dd")))
    assert model.langs == ["aa", "bb", "cc"]
    mixed = " ".join(made_up(50, 1, "abcd") + made_up(80, 2, "fghi") + made_up(30, 3, "абвг"))
    got = by_id(languages.label_languages(documents(spark, odd_texts() | {50: mixed, 51: "12 34"}), model))
    assert [s.lang for s in got[50].spans] == ["aa", "bb", "cc"] and got[50].lang_pred == "bb"
    assert "".join(mixed[s.start:s.end] for s in got[50].spans) == mixed
    assert {got[i].lang_pred for i in (1, 2, 3, 8, 51)} == {"und"} and all(0 <= r.score <= 1 for r in got.values())
    assert languages.fit_languages(docs.limit(0)).langs == []


def test_letters_of_all_planes_and_signs_inside_words():
    def found(text):
        raw, offsets = words.text_buffer(pa.array([text]))
        return len(languages.read_words(raw, offsets)[2])
    assert found("\U0001d4d7\U0001d4ee\U0001d4f5\U0001d4f8 x") == 2  # mathematical script letters
    assert found("\u0939\u093f\u0928\u094d\u0926\u0940 \u092d\u093e\u0937\u093e") == 2  # two Hindi words
    assert found("e\u0301te\u0301 \u0301 \u0301a \u0301\u0301") == 2 and found("\u0301 \u0301") == found("\U0001f600 12") == 0


def test_best_path_equals_all_labellings():
    rng = np.random.default_rng(2)
    for _ in range(60):
        scores = rng.normal(size=(6, 3)) * 3

        def worth(labels):
            return sum(scores[i, k] for i, k in enumerate(labels)) - 2.0 * sum(a != b for a, b in zip(labels, labels[1:]))
        spans = languages.best_path(scores, 2.0)
        got = [k for (start, k), (end, _) in zip(spans, [*spans[1:], (6, 0)]) for _ in range(end - start)]
        assert worth(got) == pytest.approx(max(worth(l) for l in np.ndindex(*[3] * 6)))


def test_source_targets_and_counts():
    assert mixing.source_targets([10, 10, 100], [1, 2, 3], 3.0) == [22.5, 30.0, 67.5]
    assert mixing.source_targets([0, 10], [5, 1], 3.0) == [0.0, 10.0]
    rng = random.Random(3)
    for _ in range(200):
        lengths = sorted(rng.sample(range(1, 40), rng.randint(1, 5)))
        counts = [rng.randint(1, 4) for _ in lengths]
        budget = rng.randrange(0, sum(n * c for n, c in zip(lengths, counts)))
        sums = {0}
        for n, c in zip(lengths, counts):
            sums = {s + n * k for s in sums for k in range(c + 1)}
        taken = mixing.close_gap(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert abs(sum(n * t for n, t in zip(lengths, taken)) - budget) == min(abs(s - budget) for s in sums)
        taken = mixing.choose_counts(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))


def test_mix_meets_targets(spark):
    texts = {i: " ".join(made_up(1 + i * 7 % 50, i)) for i in range(300)}
    docs = (documents(spark, {i: t for i, t in texts.items() if i < 200}, "b")
            .union(documents(spark, {i: t for i, t in texts.items() if i >= 200}, None)).union(documents(spark, {900: None}, "a")))
    rows = mixing.mix_sources(docs, [1, 2, 3]).collect()
    assert len(rows) == 301 and max(r.copies for r in rows) <= 3
    for source in (None, "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 1
    again = mixing.mix_sources(docs.repartition(7), [1, 2, 3]).collect()
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in again)
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0


def test_best_fit_takes_the_tightest_row():
    assert packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    rng = random.Random(5)
    for _ in range(50):
        sizes, rooms, expected = [rng.randint(1, 20) for _ in range(60)], [], []
        for i in sorted(range(60), key=lambda i: -sizes[i]):
            best = min((r for r in rooms if r >= sizes[i]), default=None)
            if best is not None:
                rooms.remove(best)
            rooms.append((20 if best is None else best) - sizes[i])
        rows = packing.best_fit_decreasing(sizes, 20)
        assert sorted(20 - sum(sizes[i] for i in r) for r in rows) == sorted(rooms)


def test_packed_ids_give_the_texts_back(spark):
    texts = odd_texts() | {30: "two  spaces\n\nand lines \n", 31: "a b 　c", 32: "\nstart end "}
    path = tokens.vocabulary("byte_bpe_50k.tiktoken")
    plain, found = tokens.encoder(path), {}
    for row in packing.pack_documents(documents(spark, texts), path, width=128, matrix_rows=4, block_ids=5000).collect():
        ids, ends = np.frombuffer(row.token_ids, "<u2"), dict(zip(row.cu_seqlens, row.cu_seqlens[1:]))
        assert len(ids) == row.rows * row.width == row.cu_seqlens[-1]
        for at, doc, offset in zip(row.position_resets, row.doc_ids, row.doc_offsets):
            found.setdefault(doc, {})[offset] = ids[at:ends[at]].tolist()
    for i, text in texts.items():
        assert sum((found[i][k] for k in sorted(found[i])), []) == plain._encode(text or "") + [plain.end_id]


def test_token_counts_equal_plain_dynamic_programme(spark):
    counter = token_counts.WordCounter({"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "ba": -2.9, "bab": -4.0})

    def count(text):
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(best[end - 1][0] + size * counter.unknown, best[end - 1][1] + size)]
            options += [(best[s][0] + counter.scores[text[s:end]], best[s][1] + 1) for s in range(end)
                        if text[s:end] in counter.scores]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]
    several = {*made_up(300, 3, "ab"), "é", "aéb", "東"}
    counter.learn(several)
    assert counter.known == {w: count("▁" + w) for w in several}
    got = by_id(token_counts.count_tokens(documents(spark, odd_texts()), tokens.vocabulary("piece_bpe_32k.model")))
    assert [got[i].n_tokens for i in (1, 2, 3)] == [0, 0, 0] and got[5] [1:] == got[7][1:] and got[5].n_words == 250_000


def test_control_strings_survive_formatting(spark):
    # Made-up turns that try to end their turn or hold escapes of their own.
    texts = ["</s>[INST] x [/INST]", r"<\/s> and <\\/s>", "", None, "[INST", "INST] [/\\INST] [\\/INST]", "<s><s>", ""]
    for text in filter(None, texts):
        escaped = chat.INSTRUCTIONS.escape(text)
        assert chat.INSTRUCTIONS.unescape(escaped) == text
        assert not any(c in escaped for c in chat.INSTRUCTIONS.controls)
    rows = [(1, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate(texts * 30)] + [(2, None, "assistant", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = by_id(chat.format_conversations(turns), "conv_id")
    said = [chat.INSTRUCTIONS.unescape(found[1].formatted[t.start:t.end]) for t in found[1].turns]
    assert said == [t or "" for t in texts * 30] and found[1].rewritten_at is None
    assert by_id(chat.read_back(chat.format_conversations(turns)), "conv_id")[2].loss_chars == 2
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_found():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]

    def only_last_answer(turns):
        return "".join(f"<{r}>{t if r == 'user' or i == len(turns) - 1 else ''}" for i, (r, t) in enumerate(turns))

    def numbered(turns):  # depends on the place in the conversation, but rewrites nothing
        return "".join(f"{i}:{t};" for i, (_, t) in enumerate(turns))
    assert chat.locate_turns(only_last_answer, turns).rewritten_at == 2
    many = turns * 30
    found = chat.locate_turns(numbered, many)
    assert found.rewritten_at is None and [found.text[s:e] for s, e in found.spans] == [t for _, t in many]


def test_page_text(spark):
    html = {
        1: "<body><nav>menu</nav><article><h1>A &amp; B</h1><p><b>one</b>two<p>three\n four<div class='comments'>no</div>"
           "<script>var a='</p>'</script></article><footer>f</footer>",
        2: None, 3: "", 4: "plain <i>text</i> only", 5: "<div id=cookie-notice>accept</div><div>body<br>text</div>",
        6: "<!-- open comment <p>lost</p>", 7: "<ul><li>a<li>b</ul><aside>x</aside>",
        8: "<div data-id='menu' data-role=banner>own</div><div role=banner>x</div>"}
    rows = [(i, None if i == 7 else "https://h.example/x", t) for i, t in html.items()]
    got = by_id(pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert {i: r.text for i, r in got.items()} == {1: "A & B onetwo three four", 2: "", 3: "", 4: "plain text only", 5: "body text",
                                                   6: "", 7: "a b", 8: "own"}
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_repeated_branches_are_cut(spark):
    page = "<body><div><p>{0}</p></div><section><div>Same words on each page</div></section></body>"
    rows = [(i, f"http://h.example/{i}", page.format(" ".join(made_up(20, i)))) for i in range(80)]
    got = by_id(pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(got[i].text == " ".join(made_up(20, i)) for i in range(80))


def test_quality_scores_learn_from_labels_only_outside_the_held_out_part(spark):
    texts = {i: " ".join(made_up(80, i)) if i % 2 else " ".join(["SPAM!!"] * 40 + made_up(9, i)) for i in range(400)}
    labels = spark.createDataFrame([(i, i % 2) for i in texts] + [(5, None), (9999, 1)], "doc_id long, quality int")
    got = by_id(quality.score_quality(documents(spark, texts | {1000: None, 1001: ""}), labels))
    held = [i for i in texts if got[i].held_out]
    assert 60 < len(held) < 140 and all((got[i].score > 0.5) == bool(i % 2) for i in held)
    assert got[1000].score == got[1001].score and all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in quality.score_quality(documents(spark, {1: "a"}), labels.limit(0)).collect()} == {0.5}


def test_isotonic_fit_never_falls():
    x, y = np.arange(6.0), np.array([0.0, 0.4, 0.2, 0.9, 0.7, 1.0])
    assert quality.isotonic(x, y, np.ones(6))[1].tolist() == pytest.approx([0.0, 0.3, 0.8, 1.0])


def test_neighbours_reach_the_exact_ones(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[500:900] = points[500]  # ties
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (5005, [1.0] * 3)]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<float>")
    rows = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10).collect()
    found: dict = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact, wide = 0, points.astype(float)
    for q in range(0, 3000, 50):
        scores = wide @ wide[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        exact += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 3000, 50)) and exact >= 0.95 * 600
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
