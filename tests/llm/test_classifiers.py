"""Test the language and toxicity classifiers: held-out accuracy, unseen words and edge cases."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, load_rows, table
from wearline.llm import queries, toxicity
from wearline.llm.batches import hash_strings, mix_hashes
from wearline.llm.language import identify_language, train_language_model
from wearline.llm.tables import read_corpus_table
from wearline.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model

LABELS = "doc_id long, toxic int"


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [
        ("aa", "walking talking singing ringing bringing the the the thing"),
        ("bb", "zeitung leitung meinung übung ing"),
        (None, "unlabelled"),
        ("cc", None),
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, "lang string, text string", rows))
    )


def test_language_model_backs_off_from_words_to_ngrams(spark, two_languages):
    texts = [
        "ING",
        "jumping",
        "Rechnung!",
        "xüx",
        "the 1,übung-zeitung",
        "thing " * 200_000,
    ]
    actual = identify_language(documents(spark, enumerate(texts)), two_languages)
    predicted = [row.lang_pred for row in sorted(actual.collect())]
    assert predicted == ["bb", "aa", "bb", "bb", "bb", "aa"]


def test_texts_without_letters_are_undetermined(spark, two_languages):
    rows = [(1, None), (2, ""), (3, "12 + 3 ́"), (3, "12 + 3 ́"), (None, "...")]
    actual = identify_language(
        with_conflicting_columns(documents(spark, rows)), two_languages
    )
    assert_same_rows(actual, [(doc_id, "und", 0.0) for doc_id, _ in rows])
    unknown_script = identify_language(documents(spark, [(1, "漢字")]), two_languages)
    assert unknown_script.first().lang_pred in two_languages.languages


def test_language_model_handles_ties_and_empty_input(spark):
    docs = documents(spark, [(1, "same")])
    tied = table(spark, "lang string, text string", [("y", "same"), ("x", "same")])
    assert_same_rows(
        identify_language(docs, train_language_model(tied)), [(1, "x", 0.5)]
    )
    untrained = train_language_model(tied.limit(0))
    assert_same_rows(identify_language(docs, untrained), [(1, "und", 0.0)])
    assert identify_language(docs.limit(0), untrained).isEmpty()


def reference_words(text: str | None) -> list[str]:
    tokens = regex.findall(r"[\pL\pM]+", (text or "").lower())
    return [token for token in tokens if regex.search(r"\pL", token)]


def ngrams(word: str, n: int) -> list[str]:
    return [f" {word} "[start : start + n] for start in range(len(word) + 3 - n)]


def test_language_model_vocabulary_covers_training_sample(spark, data):
    texts = [row["text"] for row in load_rows(f"{data}/sf0.1", "documents")]
    model = train_language_model(read_corpus_table(spark, f"{data}/sf0.1", "documents"))
    assert len(model.levels[0][0]) == len(
        set(reference_words(" ".join({*" ".join(texts).split()})))
    )


def test_language_sample_respects_limits_and_includes_rare_languages(spark):
    rng = random.Random(0)
    rows = [
        (lang, "".join(rng.choices("abcdefgh", k=20)))
        for lang in ["bb"] * 100 + ["aa"] * 4900
    ]
    docs = table(
        spark,
        "lang string, text string",
        [*rows, *[rows[0]] * 2500, ("aa", "x " * 9999)],
    )
    for limit in ({"max_examples": 100}, {"max_bytes": 2000}):
        model = train_language_model(docs, **limit)
        assert 90 < len(model.levels[0][0]) <= 100 and sorted(model.languages) == [
            "aa",
            "bb",
        ]


def test_noisy_labels_do_not_break_training_or_drop_words(spark):
    rows = [
        ("aa", "walking talking " * 99 + "rare"),
        *[(f"x{n}", "stray") for n in range(10_001)],
    ]
    model = train_language_model(table(spark, "lang string, text string", rows))
    actual = identify_language(documents(spark, [(1, "rare")]), model)
    assert (len(model.languages), actual.first().lang_pred) == (10_002, "aa")


def test_language_predictions_match_reference_backoff_scorer(spark, tmp_path):
    rng = random.Random(3)
    alphabets = {"aa": "abcde", "bb": "cdeéf", "cc": "aefgß"}
    langs = rng.choices([*alphabets, "aa"], k=120)
    rows = [
        (n, random_text(rng, rng.randint(0, 6), alphabets[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        (n, text, None) for n, text in enumerate([None, "1 2", "ABé,zzgz", "zq"], 200)
    ]

    def extract_features(word: str) -> list[list[str]]:
        return [[word], *[ngrams(word, n) for n in (4, 3, 2, 1)]]

    counts = [{lang: Counter() for lang in alphabets} for _ in range(5)]
    for doc_id, text, lang in rows:
        for word in (
            reference_words(text) if lang and assign_fold(doc_id, 4) != 2 else []
        ):
            for level, features in zip(counts, extract_features(word)):
                level[lang].update(features)

    def log_frequency(word: str, lang: str) -> float:
        for level, features in zip(counts, extract_features(word)):
            if known := [
                f for f in features if any(f in counter for counter in level.values())
            ]:
                floor = 0.25 / max(counter.total() for counter in level.values())
                return np.log(
                    [level[lang][f] / level[lang].total() or floor for f in known]
                ).mean()
        return 0.0

    def predict(text: str | None) -> tuple[str, float]:
        if not (words := reference_words(text)):
            return "und", 0.0
        langs_by_size = sorted(alphabets, key=lambda lang: -counts[0][lang].total())
        scores = np.array(
            [sum(log_frequency(w, lang) for w in words) for lang in langs_by_size]
        )
        return langs_by_size[scores.argmax()], float(
            1 / np.exp(scores - scores.max()).sum()
        )

    docs = table(spark, "doc_id long, text string, lang string", rows)
    actual = queries.document_languages(spark, write_corpus(tmp_path, documents=docs))
    expected = [
        (doc_id, assign_fold(doc_id, 4) == 2, *predict(text))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(actual, expected, tolerance=1e-5)


def test_language_accuracy_on_held_out_documents(spark, typical, tmp_path):
    true_langs = {row["doc_id"]: row["lang"] for row in load_rows(typical, "documents")}
    held_out = [doc_id for doc_id in true_langs if assign_fold(doc_id, 4) == 2]
    masked_lang = when(col("doc_id").isin(held_out), "leaked").otherwise(col("lang"))
    docs = read_corpus_table(spark, typical, "documents").withColumn(
        "lang", masked_lang
    )
    actual = queries.document_languages(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert sorted(row.doc_id for row in actual if row.held_out) == sorted(held_out)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in actual if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "leaked" for row in actual)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic documents and labels; every fourth text has one of two made-up insults."""
    rng = random.Random(0)
    insults = ["snorklewump", "quizzlotz"]
    rows = [
        (i, f"{random_text(rng, 40)} {rng.choice(insults) * (i % 4 == 0)}")
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "x"), (1, None)])
    )
    return docs, table(spark, LABELS, labels)


def test_toxicity_model_detects_unseen_misspellings(spark, labelled):
    rng = random.Random(1)
    toxic = [
        f"{random_text(rng, 15)} {word}"
        for word in ("SNORKLEWUMP!", "snorklewumpp", "quizlotz")
    ]
    non_toxic = [
        random_text(rng, 15),
        random_text(rng, 200_000),
        "unheard of words",
        "",
        "123",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(toxic + non_toxic)))
    scored = score_toxicity(docs, train_toxicity_model(*labelled))
    assert scored.columns == [*docs.columns, "score"]
    scores = [row.score for row in scored.orderBy("doc_id").collect()]
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * 6
    assert all(0 <= score <= 1 for score in scores)


def test_toxicity_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs, labels = labelled
    model, repartitioned_model = (
        train_toxicity_model(df, labels, TrainingConfig(max_examples=100))
        for df in (docs, docs.repartition(7))
    )
    assert len(model.subwords) and np.array_equal(
        model.embeddings, repartitioned_model.embeddings
    )
    sample = toxicity._sample(docs, labels, TrainingConfig(max_bytes=1_000)).collect()
    assert 500 < sum(len(row.text) for row in sample) <= 1_000


def test_learns_toxic_word_that_occurs_less_often_in_clean_texts():
    rng = random.Random(0)
    is_toxic = np.arange(2000) % 4 == 0
    repeats = np.where(is_toxic, 10, np.arange(2000) % 16 < 4)
    texts = pa.array([random_text(rng, 60) + " snorklewump" * n for n in repeats])
    model = toxicity.fit(
        texts[:1000], is_toxic[:1000].astype(int), np.full(1000, 1e-3), TrainingConfig()
    )
    assert ((model.scores(texts[1000:]) >= 0.5) == is_toxic[1000:]).all()


def test_toxicity_scores_match_dense_forward_pass(spark):
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in ((97, 4), (4, 2), 2)]
    embeddings, weights, bias = parameters
    texts = ["Ab, abc abc! Größe", "a", "12", None, random_text(random.Random(0), 300)]

    def embed_word(word: str) -> np.ndarray:
        hashes = [*hash_strings([word])]
        for ngram in [ngram for n in (3, 4, 5) for ngram in ngrams(word, n)]:
            ngram_hash = np.zeros(1, np.uint64)
            for char in ngram:
                ngram_hash = mix_hashes(ngram_hash + ord(char))
            hashes.append(ngram_hash[0])
        return np.mean([embeddings[hash_value % 97] for hash_value in hashes], axis=0)

    def score(text: str | None) -> float:
        vector = np.mean(
            [*map(embed_word, reference_words(text))] or [np.zeros(4)], axis=0
        )
        exp_logits = np.exp(vector @ weights + bias)
        return float(exp_logits[1] / exp_logits.sum())

    model = toxicity.ToxicityModel(97, np.arange(97), *parameters)
    scored = score_toxicity(documents(spark, enumerate(texts)), model).drop("text")
    assert_same_rows(scored, enumerate(map(score, texts)), tolerance=1e-6)
    bags = toxicity.EmbeddingBags(pa.array(texts).fill_null(""), 97)
    values = model.of_buckets()
    assert np.allclose(
        bags.dense(np.arange(97)) @ values, bags.means(values), atol=1e-6
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.random((6, 5))
    labels = rng.integers(0, 2, 6)
    sample_weights = rng.random(6)
    parameters = [rng.normal(size=shape) for shape in ((5, 3), (3, 2), 2)]

    def loss() -> float:
        logits = features @ parameters[0] @ parameters[1] + parameters[2]
        return sample_weights @ (
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(6), labels]
        )

    for param, gradient in zip(
        parameters,
        toxicity.compute_gradients(features, labels, sample_weights, parameters),
    ):
        for index in np.ndindex(param.shape):
            base_loss = loss()
            param[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(
    spark, labelled, labels
):
    docs, _ = labelled
    model = train_toxicity_model(docs, table(spark, LABELS, labels))
    assert score_toxicity(docs, model).filter("NOT score < 0.5").isEmpty()
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_toxicity_f1_on_held_out_documents(spark, data, tmp_path):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in load_rows(f"{data}/sf0.1", "labels")
    }
    flipped = [
        (i, toxic if assign_fold(i, 5) else 1 - toxic)
        for i, toxic in true_labels.items()
    ]
    docs = read_corpus_table(spark, f"{data}/sf0.1", "documents")
    folder = write_corpus(
        tmp_path, documents=docs, labels=table(spark, LABELS, flipped)
    )
    actual = queries.toxicity_scores(spark, folder).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in actual)
    pairs = [
        (r.predicted, true_labels[r.doc_id])
        for r in actual
        if r.held_out and r.doc_id in true_labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.9
