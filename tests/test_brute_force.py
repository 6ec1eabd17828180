"""Reports without a SQL statement, checked against plain-Python versions
over the prepared answers of the sf0.01 tables and the odd-rows copy."""

import collections
import hashlib
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest
import regex

from answerlens.plans import answers, inputs, issues, language, vocabulary

FOLDERS = ["sf0.01", "odd"]
WORD = r"[\p{L}\p{N}_]"
PUNCT = re.compile(r"[!\"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]+")


def key(r):
    return (r["id"], None if pd.isna(r["applicant_id"]) else int(r["applicant_id"]), r["question_id"])


def prepared_rows(spark, data_dir):
    return [r.asDict() for r in inputs.prepared(spark, data_dir).collect()]


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def fold(t):
    return regex.sub(r"\p{M}+", "", unicodedata.normalize("NFKD", t)).replace("ß", "ss")


def drop_stop_words(t, stop):
    out, last = [], 0
    for m in regex.finditer(rf"{WORD}+(?:-{WORD}+)*", t):
        if m.group(0) in stop:
            out.append(t[last:m.start()])
            last = m.end()
    out.append(t[last:])
    return "".join(out)


def clean(t, stop):
    t = re.sub(r"([A-Za-z])-([A-Za-z])", r"\1 \2", t or "").lower()
    t = fold(" ".join(t.split()))
    t = PUNCT.sub(" ", drop_stop_words(t, stop))
    return regex.findall(rf"{WORD}+", t.replace("{", "").replace("}", "").replace("(", "").replace(")", ""))


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    stop = set(pd.read_parquet(f"{d}/stop_words.parquet")["word"])
    return d, stop, prepared_rows(spark, d)


def test_prompt_distance(spark, case):
    d, _, rows = case
    q = pd.read_parquet(f"{d}/questions.parquet")
    prompts = {r.question_id: r.question.strip(" ") for r in q.itertuples() if r.question is not None}
    expected = collections.Counter({(*key(r), levenshtein(r["answer_text"], prompts[r["question_id"]])): 1
                                    for r in rows if r["question_id"] in prompts})
    got = collections.Counter(tuple(x) for x in answers.answer_prompt_distance(spark, d).collect())
    assert got == expected


def test_fold_and_remove_stop_words(spark, case):
    d, stop, rows = case
    folded = collections.Counter((*key(r), fold(r["answer_text"])) for r in rows)
    assert collections.Counter(tuple(x) for x in answers.fold_diacritics(spark, d).collect()) == folded
    removed = collections.Counter((*key(r), drop_stop_words(r["answer_text"].lower(), stop)) for r in rows)
    assert collections.Counter(tuple(x) for x in answers.remove_stop_words(spark, d).collect()) == removed


def test_clean_answer_tokens(spark, case):
    d, stop, rows = case
    expected = collections.Counter((*key(r), tuple(clean(r["answer_text"], stop))) for r in rows)
    got = collections.Counter((r[0], r[1], r[2], tuple(r[3])) for r in answers.clean_answer_tokens(spark, d).collect())
    assert got == expected


def rule_hits(d, rows):
    rules = pd.read_parquet(f"{d}/writing_rules.parquet")
    out = []
    for r in rows:
        for rule in rules.itertuples():
            n = sum(1 for _ in re.finditer(rule.pattern, r["answer_text"]))
            out.append((r, rule, n))
    return out


def test_issue_reports(spark, case):
    d, _, rows = case
    hits = rule_hits(d, rows)
    expected_hits = collections.Counter({(*key(r), rule.rule_id, rule.category, n): 1 for r, rule, n in hits if n})
    got_hits = collections.Counter(tuple(x) for x in issues.writing_issue_hits(spark, d).collect())
    assert got_hits == expected_hits
    per = collections.defaultdict(lambda: collections.Counter())
    for r, rule, n in hits:
        per[(*key(r), r["answer_text"])][rule.category] += n
    totals = collections.Counter({(*k[:3], sum(c.values())): 1 for k, c in per.items()})
    assert collections.Counter(tuple(x) for x in issues.issue_totals(spark, d).collect()) == totals
    cats = collections.Counter({(*k[:3], cat, n): 1 for k, c in per.items() for cat, n in c.items() if n})
    assert collections.Counter(tuple(x) for x in issues.issue_category_counts(spark, d).collect()) == cats
    ten = ["TYPOS", "GRAMMAR", "TYPOGRAPHY", "PUNCTUATION", "REDUNDANCY", "MISC", "CASING", "STYLE",
           "CONFUSED_WORDS", "COLLOCATIONS"]
    pivot = collections.Counter()
    for k, c in per.items():
        total = sum(c.values())
        pivot[(*k[:3], total, *[(c[x] if total else None) for x in ten])] = 1
    assert collections.Counter(tuple(x) for x in issues.issue_category_pivot(spark, d).collect()) == pivot


def split_of(rows):
    by_q = collections.defaultdict(list)
    for r in rows:
        by_q[r["question_id"]].append(r)
    train = []
    for q, rs in by_q.items():
        rs.sort(key=lambda r: (hashlib.md5(f"200:{r['id']}".encode()).hexdigest(), r["answer_text"].encode()))
        k = (8 * len(rs) + 5) // 10
        train += rs[:k]
    return train


def test_term_counts_vocabularies_and_vectors(spark, case):
    d, stop, rows = case
    train = split_of(rows)
    per_q = collections.defaultdict(collections.Counter)
    for r in train:
        per_q[r["question_id"]].update(clean(r["answer_text"], stop))
    got = collections.Counter(tuple(x) for x in vocabulary.question_term_counts(spark, d).collect())
    assert got == collections.Counter({(q, t, n): 1 for q, c in per_q.items() for t, n in c.items()})
    overall = sum(per_q.values(), collections.Counter())
    got_all = collections.Counter(tuple(x) for x in vocabulary.overall_term_counts(spark, d).collect())
    assert got_all == collections.Counter({(t, n): 1 for t, n in overall.items()})

    def top(c):
        return sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:50]

    vocab = {q: [t for t, _ in top(c)] for q, c in per_q.items()}
    got_top = {(r.question_id, r["rank"], r.term, r.term_count) for r in vocabulary.question_top_terms(spark, d).collect()}
    assert got_top == {(q, i + 1, t, n) for q, c in per_q.items() for i, (t, n) in enumerate(top(c))}
    got_all_top = [(r["rank"], r.term, r.term_count) for r in vocabulary.overall_top_terms(spark, d).orderBy("rank").collect()]
    assert got_all_top == [(i + 1, t, n) for i, (t, n) in enumerate(top(overall))]
    vectors = {("v1", r["question_id"], r["id"], tuple(int(t in set(clean(r["answer_text"], stop))) for t in vocab[r["question_id"]]))
               for r in rows if r["question_id"] in vocab}
    got_vec = {(r.version, r.question_id, r.id, tuple(r.vector)) for r in vocabulary.bow_vectors(spark, d).collect()}
    assert got_vec == vectors
    wide = vocabulary.bow_wide(spark, d)
    assert wide.columns == ["id"] + ["w_" + t for t in vocab[94]]
    assert {(r[0], tuple(r[1:])) for r in wide.collect()} == {(v[2], v[3]) for v in vectors if v[1] == 94}


def test_pca_against_numpy(spark, case):
    d, _, _ = case
    vec = vocabulary.bow_vectors(spark, d).toPandas()
    var = {(r.question_id, r.component): r.variance for r in vocabulary.pca_variance(spark, d).collect()}
    cov = {(r.question_id, r.i, r.j): r.covariance for r in vocabulary.pca_covariance(spark, d).collect()}
    for q, g in vec.groupby("question_id"):
        x = np.array(g["vector"].tolist(), dtype=float)
        c = np.cov(x, rowvar=False)
        assert np.allclose([[cov[(q, i + 1, j + 1)] for j in range(c.shape[1])] for i in range(c.shape[0])], c)
        top = np.sort(np.linalg.eigvalsh(c))[::-1][:3]
        assert np.allclose([var[(q, k + 1)] for k in range(3)], top)
    scores = vocabulary.pca_scores(spark, d).toPandas()
    for q, g in scores.groupby("question_id"):
        assert np.allclose(g[["pc1", "pc2", "pc3"]].mean().values, 0, atol=1e-9)
        assert np.allclose(g[["pc1", "pc2", "pc3"]].var(ddof=1).values, [var[(q, k + 1)] for k in range(3)])
    load = vocabulary.pca_loadings(spark, d).toPandas()
    for q, g in load.groupby("question_id"):
        m = g[["pc1", "pc2", "pc3"]].to_numpy()
        assert np.allclose(m.T @ m, np.eye(3), atol=1e-9)


def test_language_accuracy_and_coverage(spark, case):
    d, _, rows = case
    acc = language.language_accuracy(spark, d).toPandas()
    assert acc["correct"].sum() / acc["samples"].sum() >= 0.95
    detected = language.detect_answer_language(spark, d).toPandas()
    assert set(map(tuple, detected[["id", "question_id"]].itertuples(index=False))) == \
        {(r["id"], r["question_id"]) for r in rows}
    no_letter = {key(r) for r in rows if not regex.search(r"\p{L}", r["answer_text"])}
    unknown = {key(r) for r in detected.to_dict("records") if r["lang"] == "UNKNOWN"}
    assert unknown == no_letter
    assert detected["score"].between(0, 1).all()


def spelling_unknown(text, known):
    kept = regex.sub(r"[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]+", "", text.replace("-", " "))
    words = {t.lower() for t in kept.split()}
    return {w for w in words if w not in known and not regex.fullmatch(r"\p{N}+", w)}


def test_feature_training_table(spark, case):
    d, stop, rows = case
    q = pd.read_parquet(f"{d}/questions.parquet")
    prompts = {r.question_id: r.question.strip(" ") for r in q.itertuples() if r.question is not None}
    known = {w.lower() for w in pd.read_parquet(f"{d}/lexicon.parquet")["word"] if w is not None}
    mistakes = collections.Counter()
    for r, _, n in rule_hits(d, rows):
        mistakes[(*key(r), r["answer_text"])] += n
    expected = collections.Counter()
    for r in rows:
        t = r["answer_text"]
        prompt = prompts.get(r["question_id"])
        expected[(*key(r), hashlib.sha256(t.encode()).hexdigest(), len(set(t.split()) & stop),
                  None if prompt is None else levenshtein(t, prompt),
                  len(spelling_unknown(t, known)), mistakes[(*key(r), t)])] += 1
    got = collections.Counter(tuple(x) for x in answers.feature_training_table(spark, d).collect())
    assert got == expected
