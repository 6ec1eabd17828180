"""Corpus operators on small tables made up here, odd rows included, against brute force."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from answerlens.llm import chat_format, host_rules, license_scan, queries, token_files, url_filter
from answerlens.llm.bpe import BacktrackingEncoder, encode_documents
from answerlens.llm.components import component_labels
from answerlens.llm.decontamination import find_leaks, remove_leaks
from answerlens.llm.jaccard_join import join_similar, keep_one_of_each
from answerlens.llm.language_id import fit_language_model, identify_languages, keep_known_languages
from answerlens.llm.quality_model import fit_quality_model, score_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(n: int, seed: int = 1) -> list[str]:
    """Sentences of invented words."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(60, 120))).capitalize() + "." for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Plain, near-equal, equal, empty, null, blank and very long texts."""
    plain = made_up(60)
    near = [plain[0].replace(plain[0].split()[30], "changed", 1), plain[0], plain[1] + " One more word or two."]
    odd = [None, "", "   \n", "one", "one", "!!! ### 123", "İstanbul ΣΑΣ ßtraße 日本 e\u0301 <|endoftext|>x", " ".join(plain) * 20]
    return plain + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def word_spec():
    return queries.tokenizer_spec("word_bpe_49k.json")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_backtracking_encoder_equals_the_library(word_spec):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_str(word_spec), BacktrackingEncoder(word_spec, 500)
    table = token_files.WordCachedTokenizer(word_spec, 500)
    rng = random.Random(5)
    letters = "aaeehhiinnttss'dlm  .,!?-#\n\t éÉß中日İΣςσ12\u0301 😀<|>"
    cases = ["".join(rng.choices(letters, k=rng.randint(0, 30))) + "<|endoftext|>" * (n % 50 == 0) for n in range(3000)]
    expected = [library.encode(c, add_special_tokens=False).ids for c in cases]
    assert [own.encode(c).tolist() for c in cases] == expected
    assert [np.frombuffer(i, "<u4").tolist() for i in table.encode_batch(cases)] == expected
    assert all(own.decode(own.encode(c)).decode() == library.decode(e, skip_special_tokens=False) for c, e in zip(cases, expected))


def test_western_letters_are_encoded_alone(word_spec):
    from tokenizers import Tokenizer

    library, table = Tokenizer.from_str(word_spec), token_files.WordCachedTokenizer(word_spec, 500)
    cases = [w for n in range(1, 0x250) for w in (chr(n), f"a{chr(n)}b", f"{chr(n)}!")]
    assert [np.frombuffer(i, "<u4").tolist() for i in table.encode_batch(cases)] == [e.ids for e in library.encode_batch(cases, add_special_tokens=False)]
    with pytest.raises(ValueError, match="another way to split words"):
        token_files.WordCachedTokenizer(queries.tokenizer_spec("byte_bpe_50k.json"), 500)


def test_encode_documents(docs, none, texts, word_spec):
    got = encode_documents(docs, word_spec, decode=True).collect()
    assert len(got) == len(texts) + 1 and encode_documents(none, word_spec).count() == 0
    assert all(r.n_tokens == 0 for r in got if not (texts[r.doc_id] or "").strip())


def test_wavelet_matrix():
    values = np.random.default_rng(3).integers(0, 70, 3000)
    matrix = token_files.WaveletMatrix.build(values)
    again = token_files.WaveletMatrix(matrix.size, matrix.zeros, [p.tobytes() for p in matrix.planes])
    assert (again.values() == values).all()
    assert [again.access(i) for i in (0, 511, 512, 2999)] == values[[0, 511, 512, 2999]].tolist()
    for value in (0, 5, 69, 127, 500):
        places = np.flatnonzero(values == value)
        assert again.count(value) == len(places) and again.count(value, 100, 900) == ((places >= 100) & (places < 900)).sum()
        assert [again.find(value, n) for n in range(3)] == [*places[:3].tolist(), *[-1] * 3][:3]
    assert token_files.WaveletMatrix.build(np.array([], int)).values().tolist() == []


def test_token_files(spark, docs, none, texts, word_spec, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(word_spec)
    token_files.write_token_files(docs, word_spec, f"{scratch}/t", shard_ids=1000)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect())
    start, expected = 0, []
    for n in sorted([*range(len(texts)), 3]):
        ids = np.array(library.encode(texts[n] or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((n, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected
    corpus = [i for n in sorted([*range(len(texts)), 3]) for i in [*library.encode(texts[n] or "", add_special_tokens=False).ids, 1]]
    counts = Counter(corpus)
    wanted = [1, *list(counts)[:5], 49_000]
    found = {r.token: (r.n, r["first"]) for r in token_files.token_occurrences(spark, f"{scratch}/t", wanted).collect()}
    assert found == {t: (counts[t], corpus.index(t)) for t in wanted if counts[t]}
    token_files.write_token_files(none, word_spec, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def similar_groups(texts):
    """By brute force: each text's number of 5-grams and the first text that links lead to."""
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_jaccard_join_equals_brute_force(spark, docs, none, texts):
    expected = similar_groups(texts)
    for long_list in (40, 1):  # 1: every list is answered through a few of its members
        got = by_id(join_similar(docs, long_list=long_list, slots=1))
        assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
    kept = keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in expected.values()}) and kept.columns == docs.columns
    assert join_similar(none).count() == 0 and keep_one_of_each(none).count() == 0


def test_long_lists_of_sets_of_many_sizes_lose_no_link(spark):
    """Texts that share one rare opening and go on with pieces of three others, so that few members of a list link."""
    stories = [text.split() for text in made_up(3, seed=21)]
    opening = "one two three four five six seven eight"
    texts = [" ".join([opening, *stories[n % 3][:4 + n]]) for n in range(0, 60, 2)]
    texts += [" ".join([*stories[n % 3][n:n + 20], opening]) for n in range(12)]
    expected = similar_groups(texts)
    assert len({g for _, g in expected.values()}) > 5
    for slots in (1, 3):
        found = join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), long_list=2, slots=slots)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


def test_an_id_with_two_texts_loses_no_link(spark):
    a, b = made_up(2, seed=8)
    rows = [(1, a), (1, b), (2, a + " more"), (3, b + " more"), (4, made_up(1, seed=9)[0])]
    found = join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_component_labels(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 45), (45, 50), (7, 7), (3, 2)]
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, 45: 40, 50: 40}


def test_leaks(spark, docs, none, texts):
    item = " ".join(texts[9].split()[10:50])
    items = spark.createDataFrame([(1, item), (2, None), (3, "a b"), (4, made_up(1, seed=9)[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert got == {(9, 1), (len(texts) - 1, 1)} == {(r.doc_id, r.item_id) for r in find_leaks(docs, items, slice_chars=100).collect()}
    left = remove_leaks(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert find_leaks(none, items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_with_a_changed_word(spark):
    items = [(n, " ".join(text.split()[:n])) for n, text in zip(range(16, 40), made_up(24, seed=4))]
    before, after = made_up(2, seed=6)
    edited = []
    for n, item in items:
        for at in range(n):
            words = item.split()
            words[at] = "changed"
            edited.append((n * 100 + at, " ".join([before, *words, after])))
    found = find_leaks(spark.createDataFrame(edited, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.answer_overlap) for r in found.collect()) == [(key, key // 100, None) for key, _ in edited]


def test_leaks_with_many_changed_words(spark):
    """Sentences made up here, of which every seventh word or so is changed."""
    rng = random.Random(2)
    items = [(n, " ".join(text.split()[:rng.randint(20, 100)])) for n, text in enumerate(made_up(100, seed=4))] + [(500, "oneword"), (501, "Two Words")]
    before, after = made_up(2, seed=6)
    edited = [(n, " ".join([before, *["changed" if rng.random() < 0.15 else w for w in item.split()], after])) for n, item in items[:100]]
    edited += [(900 + n, text) for n, text in enumerate(made_up(200, seed=4)[100:])] + [(500, "here is oneword"), (501, "two-words"), (502, "words two")]
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(edited, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert all(doc == item for doc, item in found) and len(found) >= 92 and {(500, 500), (501, 501)} <= found


def test_host_rules(spark, docs, none, texts):
    got = by_id(host_rules.judge_documents(docs))
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert host_rules.judge_documents(none).count() == 0
    # A host where nearly everything fails takes its good documents along; a small one isn't judged by two.
    rows = [(i, texts[i % 60] if i % 10 == 0 else "short", "", "bad" if i < 200 else f"h{i % 40}", 0) for i in range(200)]
    rows += [(1000 + i, texts[i % 60], "", f"good{i % 9}", 0) for i in range(300)] + [(5000, "short", "", "tiny", 0), (5001, texts[0], "", "tiny", 0)]
    kept = by_id(host_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)))
    assert not kept[0].kept and not kept[0].base_failed and kept[1000].kept and kept[5001].kept


def test_license_scan(spark, none):
    cases = {
        "CC BY-NC 4.0, All  rights\nreserved. all rights reserved": (3, 0, 8, "cc-by,reserved"),
        "the GNU General Public License": (1, 2, 2, "gpl"),
        "general public licenses; cc-bye": (0, None, None, ""),
        "\u212A all rights \u00e9 reserved": (0, None, None, ""),
        None: (0, None, None, ""), "": (0, None, None, ""),
    }
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(cases)], SCHEMA)
    got = by_id(license_scan.scan_licenses(df.union(df)))
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for _, r in sorted(got.items())] == list(cases.values())
    edited = license_scan.NOTICES[1][1].replace("software and", "fine software and")
    labels = by_id(license_scan.scan_licenses(spark.createDataFrame([(1, edited, None, None, None)], SCHEMA)))
    words = license_scan.NOTICES[1][1].split()
    turned = " ".join(" ".join(words[i:i + 2]) for i in range(len(words) - 2, -1, -2))
    unlike = [turned, "released under seal; the mit license plate was the mit one"]
    found = license_scan.scan_licenses(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(unlike)], SCHEMA))
    assert {r.labels for r in found.collect()} == {""}
    assert labels[1].labels == "mit" and license_scan.scan_licenses(none).count() == 0


def test_url_filter(spark):
    urls = ["https://WWW.Example.com/en/1", "http://a.example.com/en/2?x", "http://example.com/de/", "x://b.net/fr/1", None, "nothing",
            "http://casino-bets.example.org/win", "http://library-news.example.org/docs", "http://notexample.com?/en/", "ftp://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, queries.URL_RULES, url_filter.fit_url_model(spark)).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(10)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/fr/", "block"), (None, "allow"),
        (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (got[0].host, got[0].path, got[8].host, got[8].path) == ("www.example.com", "/en/1", "notexample.com", "")


def test_chat_format(spark):
    # Chat turns made up for the test; some imitate the markers.
    turns = [(1, 1, "assistant", " b<|end|>\n"), (1, 0, "user", "a"), (1, 2, "assistant", "<\\|turn|> é日😀 "), (2, None, None, None),
             (3, 0, "assistant", ""), (3, 1, "assistant", "x"), (3, 1, "assistant", "x"), (None, 0, "<|says|>", "<")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat_format.format_conversations(df, queries.tokenizer_spec("byte_bpe_50k.json"))
    for r in made.collect():
        own = sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: (t[1] or 0, t[3] or ""))
        assert chat_format.read_turns(r.text) == [(t[2] or "", t[3] or "") for t in own]
        learned = chat_format.learned_texts(r.text, r.starts, r.ends, np.array(r.loss))
        assert learned == [t[3] for t in own if t[2] == "assistant" and t[3]]
    assert chat_format.conversation_digests(made).count() == 4
    assert chat_format.format_conversations(df.limit(0), queries.tokenizer_spec("byte_bpe_50k.json")).count() == 0


def test_learned_models_on_held_out_rows(spark, sf001, docs, none, texts):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    langs = queries.document_languages(spark, sf001).join(documents, "doc_id").where("held_out and lang is not null")
    assert langs.where("lang = lang_pred").count() >= 0.97 * langs.count()
    quality = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out and quality is not null")
    assert quality.where("quality = predicted").count() >= 0.95 * quality.count()
    language, additive = fit_language_model(documents), fit_quality_model(documents, labels)
    found = by_id(identify_languages(docs, language))
    assert {texts[i] for i, r in found.items() if r.lang_pred == "und"} == {None, "", "   \n", "!!! ### 123"}
    assert keep_known_languages(documents, language).count() == documents.count()
    assert {r.text for r in keep_known_languages(docs, language).collect()} == {"one"}  # the others' words are random letters
    assert all(0 <= r.score <= 1 for r in score_quality(docs, additive).collect())
    assert identify_languages(none, language).count() == score_quality(none, additive).count() == keep_known_languages(none, language).count() == 0


def test_models_without_a_labelled_text(none, docs):
    assert identify_languages(none, fit_language_model(none)).count() == keep_known_languages(none, fit_language_model(none)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, fit_language_model(none)).collect()} == {"und"}
    labels = none.select("doc_id", none.n_chars.alias("quality"))
    assert {round(r.score, 3) for r in score_quality(docs, fit_quality_model(docs, labels)).collect()} == {0.5}


def test_only_learned_languages_are_kept(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = queries.is_held_out(documents.doc_id)
    model = fit_language_model(documents.where(~held_out))
    assert keep_known_languages(documents.where(held_out), model).count() == documents.where(held_out).count()
    learned = ["All human beings are born free and equal in dignity and rights.", "Alle Menschen sind frei und gleich an Würde und Rechten geboren."]
    other = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", "Все люди рождаются свободными и равными в своем достоинстве и правах.",
             "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。", *made_up(3)]
    found = keep_known_languages(spark.createDataFrame([(t,) for t in learned + other], "text string"), model)
    assert sorted(r.text for r in found.collect()) == sorted(learned)
