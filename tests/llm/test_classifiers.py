"""Test the language, quality and URL classifiers on held-out data and edge cases."""

import re
from collections import Counter
from functools import cache, reduce
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from motorledger.llm import queries
from motorledger.llm.language_id import (
    fit_mixtures,
    select_mixtures,
    train_language_identifier,
)
from motorledger.llm.quality import train_quality_classifier, knn_vote
from motorledger.llm.starter_urls import generate_starter_examples
from motorledger.llm.url_filter import fit_logistic, classify_urls, train_url_classifier
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    sort_rows,
    to_sorted_tuples,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    generate_text,
    read_shared_rows,
    table,
)

# Synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ung ber pf öt", "cc": "да ру ми ко ст"}
LANGUAGE_SAMPLE_SCHEMA = "text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"
EXAMPLE_SCHEMA = "url string, verdict string"


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_id(queries.document_languages(spark, medium_dir))
    documents = read_shared_rows(medium_dir, "documents")
    held_out = [row for row in documents if predictions[row["doc_id"]].held_out]
    assert (
        len(predictions) == len(documents)
        and 0.2 < len(held_out) / len(documents) < 0.3
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


@pytest.mark.parametrize("block_size", [1, 32])
def test_language_id_handles_mixtures_and_edge_cases(spark, block_size):
    samples = [
        (generate_text(0, 500, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    edge_cases = [(None, "aa"), ("", "bb"), ("zzz", None), samples[0]]
    train_df = table(spark, samples + edge_cases, LANGUAGE_SAMPLE_SCHEMA)
    identifier = train_language_identifier(train_df, block_size=block_size)
    texts = {
        1: generate_text(1, 300, SYLLABLES["aa"])
        + " "
        + generate_text(1, 700, SYLLABLES["cc"]),
        2: generate_text(2, 300, SYLLABLES["bb"]) + " kalomi",
        3: generate_text(3, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(3, 80_000, SYLLABLES["bb"]),
        4: None,
        5: "",
        6: "12 € — 34",
    }
    documents_df = table(spark, [*texts.items(), (1, texts[1]), (None, "kalo")])
    results = documents_df.select("doc_id", identifier.identify(col("text"))).collect()
    predictions = dict(results)
    assert len(results) == 8 and predictions[None].lang == "aa"
    assert (
        predictions[1].lang == "cc"
        and predictions[1].score == predictions[1].mixture["cc"]
    )
    assert predictions[1].mixture == pytest.approx({"aa": 0.3, "cc": 0.7}, abs=0.01)
    assert predictions[2].mixture == {"bb": 1.0}
    assert predictions[3].mixture == pytest.approx({"aa": 0.2, "bb": 0.8}, abs=0.01)
    assert predictions[4] == predictions[5] == predictions[6] == ("und", 0.0, {})


def test_language_id_without_training_data_returns_undetermined(spark):
    empty_df = table(spark, [], LANGUAGE_SAMPLE_SCHEMA)
    lang_col = train_language_identifier(empty_df).identify(col("text"))["lang"]
    assert empty_df.select(lang_col).collect() == []
    assert to_sorted_tuples(table(spark, [(1, "kalo")]).select(lang_col)) == [("und",)]


def test_distinguishes_hundreds_of_languages_and_breaks_ties_by_name(spark):
    rng = np.random.default_rng(0)
    all_syllables = list(map("".join, product("bdgklmnprstz", "aeiou", "lnrs")))
    syllables_by_lang = {
        f"l{number:03d}": " ".join(rng.choice(all_syllables, 6))
        for number in range(300)
    }
    samples = [
        (generate_text(0, 300, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
    ]
    samples += [(samples[0][0], "l000 twin"), (samples[1][0], "twin of l001")]
    identifier = train_language_identifier(
        table(spark, samples, LANGUAGE_SAMPLE_SCHEMA)
    )
    texts = [
        (generate_text(1, 60, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
    ]
    texts.append((f"{texts[5][0]} {texts[290][0]}", None))
    predictions_df = table(spark, texts, LANGUAGE_SAMPLE_SCHEMA).select(
        "lang", identifier.identify(col("text"))
    )
    predictions = dict(predictions_df.collect())
    assert predictions.pop(None).mixture == pytest.approx(
        {"l005": 0.5, "l290": 0.5}, abs=0.02
    )
    assert {lang: result.lang for lang, result in predictions.items()} == {
        lang: lang for lang in syllables_by_lang
    }


def test_mixture_selection_matches_exhaustive_search():
    def penalised_log_likelihood(likelihoods):
        weights = np.full(len(likelihoods), 1 / len(likelihoods))
        for _ in range(300):
            weights = weights * (likelihoods / (weights @ likelihoods)).mean(axis=1)
        return np.log(weights @ likelihoods).sum() - 10 * len(likelihoods)

    rng = np.random.default_rng(0)
    subset_sizes = set()
    language_probs = rng.dirichlet(np.full(200, 0.2), 5).astype(np.float32) + 1e-5
    subsets = [
        list(subset) for size in range(1, 6) for subset in combinations(range(5), size)
    ]
    for _ in range(25):
        mixture_probs = rng.dirichlet(np.full(5, 0.3)) @ language_probs
        likelihoods = language_probs[
            :, rng.choice(200, 150, p=mixture_probs / mixture_probs.sum())
        ]
        best_subset = max(
            subsets, key=lambda subset: penalised_log_likelihood(likelihoods[subset])
        )
        weights = select_mixtures(
            likelihoods, np.array([150]), np.array([10]), np.ones((5, 1), bool)
        )
        assert np.flatnonzero(weights).tolist() == best_subset
        subset_sizes.add(len(best_subset))
    assert subset_sizes >= {1, 2, 3}


def test_mixture_weights_match_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 400), np.float32) ** np.float32(
        [[4], [6]]
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    grid_log_likelihoods = np.log(
        grid * likelihoods[0] + (1 - grid) * likelihoods[1]
    ).sum(axis=1)
    weights, log_likelihood = fit_mixtures(
        likelihoods, np.array([400]), np.ones((2, 1), bool)
    )
    assert weights[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax(), 0], abs=0.01
    )
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.05)


def test_quality_classifier_recall_on_held_out_documents(spark, medium_dir):
    results = collect_by_id(queries.quality_scores(spark, medium_dir))
    labels = [
        row
        for row in read_shared_rows(medium_dir, "labels")
        if results[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            results[row["doc_id"]].predicted
            for row in labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
    for row in results.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_knn_vote_matches_brute_force_search():
    vectors = np.random.default_rng(0).normal(size=(700, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors = vectors[:600]
    examples = vectors[600:]
    labels = np.arange(100) % 2.0
    expected = []
    for query in query_vectors:
        similarities, neighbour_labels = zip(
            *sorted(zip(examples @ query, labels))[-5:]
        )
        expected.append(
            np.average(neighbour_labels, weights=np.maximum(similarities, 0))
        )
    assert knn_vote(query_vectors, examples, labels, 5) == pytest.approx(expected)
    tied_examples = np.tile(query_vectors[0], (4, 1))
    assert knn_vote(
        query_vectors[:1], tied_examples, np.array([1.0, 1, 1, 0]), 1
    ) == pytest.approx([0.75])


def test_quality_scores_match_reference_implementation(spark, small_dir):
    def splitmix64(value):
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            value = (value ^ value >> shift) * factor % 2**64
        return value ^ value >> 31

    @cache
    def get_feature_ids(word):
        word_hash = splitmix64(
            sum(splitmix64(position << 8 | byte) for position, byte in enumerate(word))
        )
        for pattern, char_class in (
            (rb"[a-z\x80-\xff]", b"a"),
            (rb"[A-Z]", b"A"),
            (rb"\d", b"0"),
        ):
            word = re.sub(pattern, char_class, word)
        shape = (word[0], word[:2][-1], word[-2:][0], word[-1], len(word).bit_length())
        return (
            word_hash % 512,
            512 + reduce(lambda acc, x: splitmix64(acc ^ x), shape, 0) % 256,
        )

    def vectorise(text):
        words = text.encode().split()
        counts = Counter(
            feature_id for word in words for feature_id in get_feature_ids(word)
        )
        trigrams = list(zip(words, words[1:], words[2:]))
        counts.update({768: len(trigrams) - len(set(trigrams)), 769: not words})
        return [
            (counts[feature_id] / max(len(words), 1)) ** 0.5
            for feature_id in range(770)
        ]

    rows = [
        (row["doc_id"], row["text"] or "")
        for row in read_shared_rows(small_dir, "documents")
    ]
    labels = [(doc_id, len(text) % 2) for doc_id, text in rows[:120]]
    features = np.array([vectorise(text) for _, text in rows])
    centred = features - features[:120].mean(axis=0)
    latent = centred @ np.linalg.svd(centred[:120])[2][:32].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    expected = {}
    for (doc_id, _), similarities in zip(rows, latent @ latent[:120].T):
        weights = np.where(
            similarities >= max(np.sort(similarities)[-15] - 1e-9, 0), similarities, 0
        )
        expected[doc_id] = np.average([label for _, label in labels], weights=weights)
    classifier = train_quality_classifier(
        table(spark, rows), table(spark, labels, LABEL_SCHEMA)
    )
    scores_df = table(spark, rows).select("doc_id", classifier.score(col("text")))
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-4)


def test_quality_classifier_handles_edge_cases(spark):
    # Synthetic low-quality documents consist of a single repeated word.
    rows = [
        (i, generate_text(i, 80) if i % 2 else f"{generate_text(i, 1)} " * 80)
        for i in range(60)
    ]
    edge_cases = [
        (60, None),
        (61, ""),
        (62, generate_text(62, 3000)),
        (63, "ka " * 300_000),
        (None, "x"),
        rows[1],
    ]
    labels = [(i, i % 2) for i in range(40)] + [
        (1, 1),
        (None, 1),
        (60, None),
        (61, 7),
        (999, 0),
    ]
    documents_df = table(spark, rows + edge_cases)
    classifier = train_quality_classifier(
        documents_df, table(spark, labels, LABEL_SCHEMA), max_examples=30
    )
    assert len(classifier.examples.value[-1]) == 30
    results = documents_df.select(
        "doc_id", classifier.score(col("text"), neighbours=5)
    ).collect()
    scores = dict(results)
    assert len(results) == 66 and all(round(scores[i]) == i % 2 for i in range(60))
    assert 0 <= scores[60] == scores[61] <= 1
    assert scores[62] > 0.5 > scores[63]


def test_quality_classifier_without_labels_returns_neutral_score(spark):
    classifier = train_quality_classifier(
        table(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    score_col = classifier.score(col("text"))
    assert to_sorted_tuples(
        table(spark, [(1, "kalo"), (2, None)]).select(score_col)
    ) == [(0.5,), (0.5,)]
    assert table(spark, []).select(score_col).collect() == []


def test_url_rules_match_reference_sql(spark, medium_dir):
    classified_df = queries.url_verdicts(spark, medium_dir).drop("block_probability")
    rule_verdicts_df = classified_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_same_rows(rule_verdicts_df, run_reference_query("url_rules", medium_dir))


def test_classifies_edge_case_and_unseen_urls(spark):
    # All URLs are synthetic, and none appears in the starter examples.
    expected = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/a?b/c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://Ñ.example.net/EN/#x", "Ñ.example.net", "/EN/", "net/", "block"),
        ("http://example.net?to=ftp://net/", "example.net", "", None, "allow"),
        ("://net/\n" + "x" * 100_000, "net", "/\n" + "x" * 100_000, "net/", "block"),
        (
            "http://casino.example.org/fr/1",
            "casino.example.org",
            "/fr/1",
            "org/fr/",
            "allow",
        ),
        (
            "http://mega-casino.example.org/en/",
            "mega-casino.example.org",
            "/en/",
            None,
            "block",
        ),
        ("http://xxx-adult.example.com/", "xxx-adult.example.com", "/", None, "block"),
        (
            "http://library.example.com/en/",
            "library.example.com",
            "/en/",
            None,
            "allow",
        ),
    ]
    expected.append(expected[-1])
    pages_df = table(
        spark, [(row[0], 1, 2) for row in expected], "url string, host int, rule int"
    )
    classified_df = classify_urls(
        pages_df,
        train_url_classifier(generate_starter_examples(spark)),
        queries.URL_RULES,
    )
    assert to_sorted_tuples(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert set(CONFLICTING_COLUMN_NAMES) < set(classified_df.columns)


def test_logistic_regression_matches_dense_newton_fit():
    rng, l2_penalty = np.random.default_rng(0), 1e-3
    features = rng.normal(size=(200, 30)) * (rng.random((200, 30)) < 0.3)
    labels = features[:, :3].sum(axis=1) + rng.normal(size=200) > 0
    weights = np.zeros(30)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features / 200 + l2_penalty * np.eye(30)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) / 200 + l2_penalty * weights
        )
    actual = fit_logistic(
        *np.nonzero(features), features[features != 0], labels, l2_penalty
    )
    assert actual == pytest.approx(weights, abs=1e-3)


def test_starter_model_has_low_false_positive_rate_on_held_out_hosts(spark):
    classifier = train_url_classifier(generate_starter_examples(spark))
    assert classifier.wrongly_blocked < 0.1 and classifier.missed < 0.4
    # These URLs are also synthetic, but handwritten. A third of the benign ones resemble blocked names.
    handwritten_df = spark.read.csv(
        str(Path(__file__).with_name("labelled_urls.csv")), header=True
    )
    classified_df = classify_urls(
        handwritten_df.withColumnRenamed("verdict", "label"), classifier
    )
    error_rates = dict(
        classified_df.groupBy("label").agg(expr("avg(int(label != verdict))")).collect()
    )
    assert error_rates["allow"] < 0.1 and error_rates["block"] < 0.4


def test_equal_length_rules_break_ties_by_longer_host(spark):
    rules = {"b.test/en/": "block", "ab.b.test/": "allow"}
    pages_df = table(spark, [("http://ab.b.test/en/",)], "url string")
    classified_df = classify_urls(
        pages_df, train_url_classifier(table(spark, [], EXAMPLE_SCHEMA)), rules
    )
    assert to_sorted_tuples(classified_df, "rule", "verdict") == [
        ("ab.b.test/", "allow")
    ]


def test_url_model_learns_from_host_and_path(spark):
    def make_example(i):
        host, path = (
            ("junk", "page")
            if i % 4 == 0
            else ("site", "junk" if i % 4 == 1 else "page")
        )
        url = f"http://{generate_text(i, 1)}-{host}.example/{path}/{i}"
        return url, "block" if i % 4 < 2 else "allow"

    examples = [
        *map(make_example, range(100)),
        (None, None),
        ("http://junk.example/", "unsure"),
    ]
    classifier = train_url_classifier(table(spark, examples, EXAMPLE_SCHEMA))
    held_out = list(map(make_example, range(100, 200)))
    classified_df = classify_urls(table(spark, held_out, EXAMPLE_SCHEMA), classifier)
    assert to_sorted_tuples(classified_df, "url", "verdict") == sort_rows(held_out)


def test_url_filter_handles_empty_inputs_and_rejects_invalid_rules(spark):
    empty_df = table(spark, [], EXAMPLE_SCHEMA)
    classifier = train_url_classifier(empty_df)
    assert classify_urls(empty_df, classifier).collect() == []
    classified_df = classify_urls(
        table(spark, [("http://a/",)], "url string"), classifier
    )
    assert to_sorted_tuples(classified_df, "block_probability", "verdict") == [
        (0.5, "allow")
    ]
    with pytest.raises(ValueError):
        classify_urls(empty_df, classifier, {"example.com": "block"})
