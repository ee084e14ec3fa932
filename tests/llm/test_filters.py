"""Language identification, quality rules, secret scans and URL filters on small made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from firelens.llm import language_id, quality_rules, secret_scan, url_filter

ENGLISH = "the house of the old man stands near the water and the trees are green in this part of the land"
GERMAN = "das haus des alten mannes steht nahe am wasser und die baeume sind gruen in diesem teil des landes"


def test_languages(spark, table):
    train = table([ENGLISH, GERMAN, None, "123", ENGLISH], ["en", "de", "en", "de", None])
    profiles = language_id.learn_profiles(train)
    assert profiles.languages == ["de", "en"]
    texts = ["the trees near the house", "die baeume und das haus", None, "", "12 -- !", "中文"]
    rows = [tuple(r) for r in language_id.predict_languages(table(texts), profiles).orderBy("doc_id").collect()]
    assert [r[1] for r in rows[:5]] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r[2] <= 1 for r in rows)
    kept = language_id.keep_languages(table(texts), profiles)
    assert kept.columns == table(texts).columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1}
    # without any labelled text there is no profile, and nothing is predicted
    none = language_id.learn_profiles(table([ENGLISH]))
    assert language_id.predict_languages(table([ENGLISH]), none).first()["lang_pred"] == "und"


def test_long_texts_are_counted_in_parts(monkeypatch):
    whole = dict(zip(*map(np.ndarray.tolist, language_id.count_ngrams("ab cd " * 50))))
    monkeypatch.setattr(language_id, "STEP_CHARS", 60)
    assert dict(zip(*map(np.ndarray.tolist, language_id.count_ngrams("ab cd " * 50)))) == whole


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_document_counts_equal_plain_counting(spark, table, odd_texts):
    texts = [t for t in odd_texts if len(t or "") < 5000] + ["a b c d e f a b c d e g", "same line\nsame line\n\nsame line", "a a a a a a a"]
    rows = quality_rules.measure_documents(table(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [_counts(t) for t in texts]


def test_cutoffs_keep_good_documents(spark):
    """Only a rule that separates good from bad gets a cutoff, and only with enough good labels."""
    columns = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_marks long"
    rows = [(i, 100, 500, 200 if i % 5 == 0 else 0, 0, 0, 0, 0) for i in range(5000)]
    measured = spark.createDataFrame(rows, columns).selectExpr("*", "'all' as stratum")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(5000)] + [(1, None)], "doc_id long, quality int")
    cutoffs = quality_rules.learn_cutoffs(measured, labels)
    assert [(c.rule, c.good_rejected, c.bad_rejected) for c in cutoffs] == [("symbols", 0, 1000)]
    failed = quality_rules.apply_cutoffs(measured, cutoffs).where("size(failed_rules) > 0")
    assert failed.where("doc_id % 5 <> 0").count() == 0 and failed.count() == 1000
    assert quality_rules.learn_cutoffs(measured, labels.where("doc_id < 100")) == []


def test_rules_share_the_limit_of_a_stratum(spark):
    """Two rules that each cost 0.8 % of the good documents, different ones, would exceed 1 % together."""
    columns = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_marks long"
    rows = [(i, 100, 500, 90 * (i % 2 == 0 or i % 250 == 1), 0, 0, 0, 90 * (i % 2 == 0 or i % 250 == 3)) for i in range(40_000)]
    measured = spark.createDataFrame(rows, columns).selectExpr("*", "'all' as stratum")
    labels = spark.range(40_000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    assert quality_rules.learn_cutoffs(measured, labels) == []
    assert {c.rule for c in quality_rules.learn_cutoffs(measured, labels, limit=0.06)} == {"symbols", "marks"}


def test_binomial_chance():
    assert np.isclose(quality_rules.chance_of_at_most(0, 10, 0.1), 0.9**10)
    assert np.isclose(quality_rules.chance_of_at_most(1, 10, 0.1), 0.9**10 + 10 * 0.1 * 0.9**9)
    assert np.isclose(quality_rules.chance_of_at_most(10, 10, 0.1), 1)


# Credentials below are made up for the tests.
SECRET_TEXTS = {
    "say password=abcdefgh12 now": ["assign:4:23"],
    "Secret: token: abcdefgh1": [],
    "api_key : 'short'": [],
    "key AKIAABCDEFGHIJKL12 and AKIASHORT": ["access:4:22"],
    "id 0123456789abcdef0123456789abcdef": ["hex:3:35"],
    "Token=0123456789abcdef0123456789abcdef": ["assign:0:38", "hex:6:38"],
    "é password=é": [],
}


def test_secret_patterns(spark, table):
    found = secret_scan.find_secrets(table([*SECRET_TEXTS, None, ""]), None)
    rows = found.select("doc_id", secret_scan.span_text(found["spans"]).alias("spans")).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows] == [*map(",".join, SECRET_TEXTS.values()), "", ""]
    masked = secret_scan.mask_secrets(table([*SECRET_TEXTS, None]), None).orderBy("doc_id").collect()
    assert masked[0]["text"] == "say [secret] now" and masked[5]["text"] == "[secret]" and masked[-1]["text"] is None


def test_the_field_learns_from_matches(spark, table, prose):
    texts = [f"{prose(i, 30)} password={i:02d}ab{i * 7919:08x}cd {prose(-i, 30)}" for i in range(60)] + [prose(i + 500, 60) for i in range(60)]
    field = secret_scan.learn_field(table(texts))
    finder = secret_scan.SecretFinder(field)
    plain, hidden = prose(900, 60), f"{prose(901, 30)} password->77ab0004d2e1cd {prose(902, 30)}"
    spans = finder.find(pa.array([plain, hidden, None]))
    assert spans[0] == [] and spans[2] == []
    assert [hidden[a:b] for a, b, kind in spans[1] if kind == secret_scan.TAGGED] == ["password->77ab0004d2e1cd"]
    assert secret_scan.learn_field(table([plain])) is None


def test_field_learns_from_short_rows_without_keeping_whole_texts(table, monkeypatch):
    seen = []
    monkeypatch.setattr(secret_scan, "fit_field", lambda rows, tags: seen.extend([*rows, *tags]))
    words = " ".join(f"word{i}" for i in range(500))
    secret_scan.learn_field(table([f"{words} password=a1b2c3d4e5f6 {words}", words]))  # made up for this test
    assert seen and all(part.base is None for part in seen)


def test_best_tags_equal_trying_all():
    rng = np.random.default_rng(3)
    field = secret_scan.Field(np.zeros((0, 3)), rng.normal(size=(3, 3)))
    for _ in range(20):
        scores = rng.normal(size=(5, 3))
        paths = np.stack(np.meshgrid(*[range(3)] * 5, indexing="ij"), -1).reshape(-1, 5)
        steps = np.hstack([np.full((len(paths), 1), secret_scan.OUTSIDE), paths])
        totals = scores[np.arange(5), paths].sum(1) + field.steps[steps[:, :-1], steps[:, 1:]].sum(1)
        assert (field.best_tags(scores) == paths[totals.argmax()]).all()


def test_url_rules(spark):
    urls = {
        "https://example.org/en/7": ("org/", "allow"),
        "https://a.EXAMPLE.org/en/17?x=/es/": ("example.org/en/1", "block"),
        "http://example.org/es/1#top": ("example.org/es/", "block"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://org": (None, "allow"),
        "http://www.spam-farm.example.net/en/1": (None, "block"),
        "http://x.example.com/de/1": ("com/de/", "block"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_filter.filter_urls(pages, url_filter.RULES + url_filter.BLOCKED).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [*urls.values()]
    assert (rows[1]["host"], rows[1]["path"]) == ("a.example.org", "/en/17")
