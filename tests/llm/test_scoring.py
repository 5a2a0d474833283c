import math
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from barframe.llm import scoring
from barframe.llm.kernels.window_network import WindowNetwork
from barframe.llm.kernels.words import Words
from barframe.llm.scoring import score_documents, train_window_model
from tests.llm.corpora import (
    as_multiset,
    collect_as_multiset,
    make_document_rows,
    edge_case_rows,
    table,
    words_of,
)


def small_network():
    network = WindowNetwork(
        np.arange(30, 0, -1) ** 2, radius=2, embedding_size=3, hidden_size=5
    )
    return network, np.random.default_rng(0).normal(
        0, 0.5, len(network.initial_parameters(0))
    )


def generate_markov_words(seed):
    """Generate synthetic words from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    states = [rng.randrange(40)]
    while len(states) < 120:
        states.append((7 * states[-1] + rng.choice((1, 12))) % 40)
    return [f"word{state}" for state in states]


def test_predictions_are_normalised_and_use_bidirectional_context_within_document():
    network, parameters = small_network()

    def middle_log_prob(*tokens, lengths=(7,)):
        return network.log_probabilities(
            parameters, np.array(tokens), np.array(lengths)
        )[3]

    assert sum(
        math.exp(middle_log_prob(1, 2, 3, token, 4, 5, 6)) for token in range(30)
    ) == pytest.approx(1)
    baseline = middle_log_prob(1, 2, 3, 9, 4, 5, 6)
    assert middle_log_prob(0, 2, 3, 9, 4, 5, 0) == pytest.approx(baseline)
    assert middle_log_prob(1, 0, 3, 9, 4, 5, 6) != pytest.approx(
        baseline
    ) and middle_log_prob(1, 2, 3, 9, 4, 0, 6) != pytest.approx(baseline)
    assert middle_log_prob(1, 2, 3, 9, 4, 5, 6, lengths=(4, 0, 3)) == pytest.approx(
        middle_log_prob(1, 2, 3, 9, lengths=(4,))
    )


def test_gradient_matches_finite_differences():
    network, parameters = small_network()
    rng = np.random.default_rng(1)
    batch = rng.integers(0, 30, 50), np.array([20, 30])
    gradient = network.gradient(parameters, *batch)
    for direction in rng.normal(0, 1e-4, (10, len(parameters))):
        perturbed = parameters - direction, parameters + direction
        score_minus, score_plus = (
            network.log_probabilities(point, *batch).sum(dtype=float)
            for point in perturbed
        )
        assert (score_minus - score_plus) / 2 == pytest.approx(
            gradient @ direction, abs=2e-5
        )


def test_every_word_is_a_training_target(spark, monkeypatch):
    original_average = scoring._average
    example_counts = []

    def spy_average(replicas):
        example_counts.extend(
            row.weight for row in replicas.where("strip = 0").collect()
        )
        return original_average(replicas)

    monkeypatch.setattr(scoring, "_average", spy_average)
    train_window_model(
        table(
            spark,
            make_document_rows(
                [" ".join(generate_markov_words(seed)) for seed in range(20)]
            ),
        ),
        n_syncs=2,
    )
    assert sum(example_counts) == 20 * 120


@pytest.mark.parametrize("settings", [{}, {"mask_rate": 2}], ids=["default", "twice"])
def test_held_out_text_has_lower_perplexity_than_scrambled_text_or_gibberish(
    spark, settings
):
    corpus = table(
        spark,
        make_document_rows(
            [" ".join(generate_markov_words(seed)) for seed in range(600)]
        ),
    )
    model = train_window_model(corpus, **settings)
    held_out = [generate_markov_words(seed) for seed in range(1000, 1020)]
    variants = {
        "fluent": held_out,
        "scrambled": [random.Random(0).sample(words, len(words)) for words in held_out],
        "gibberish": [[word[::-1] for word in words] for words in held_out],
    }
    rows = [
        (None, " ".join(words), variant)
        for variant, texts in variants.items()
        for words in texts
    ]
    scored = (
        score_documents(table(spark, rows), model)
        .toArrow()
        .to_pandas()
        .groupby("source")
        .pseudo_perplexity
    )
    # A unigram model would give both fluent and scrambled text a perplexity of 40.
    assert scored.max()["fluent"] < 2
    assert (
        scored.min()["scrambled"] > 40
        and scored.min()["gibberish"] > scored.max()["scrambled"]
    )


def test_rare_word_probability_is_proportional_to_count(spark):
    # These synthetic rare words have the same word shape and byte bigrams, so only their counts differ.
    counts = {"abacadaing": 4, "acabadaing": 2, "adacabaing": 1, "abadacaing": 0}
    common_text = " ".join(f"common{i}" for i in range(7000))
    corpus = table(
        spark,
        make_document_rows(
            5 * [common_text] + [f"{word} " * count for word, count in counts.items()]
        ),
    )
    model = pickle.loads(pickle.dumps(train_window_model(corpus, n_syncs=1)))
    scores = dict(
        collect_as_multiset(
            score_documents(table(spark, make_document_rows(counts)), model),
            "text",
            "log_likelihood",
        )
    )
    seen_four_times, seen_twice, seen_once, unseen = (scores[word] for word in counts)
    assert (seen_four_times - seen_once, seen_twice - seen_once) == pytest.approx(
        (math.log(4), math.log(2)), abs=1e-4
    )
    assert -math.inf < unseen < seen_once


def test_word_shape_probability_is_split_between_rare_and_unseen_words(spark):
    corpus = table(spark, make_document_rows(["the " * 9 + "sing sing sing ring"]))
    model = train_window_model(corpus, n_frequent_words=1, n_syncs=1)
    # The shape has four occurrences of two distinct words, so 3/7 of its probability mass is reserved for unseen words.
    within_class_probs = {
        "the the": 1,
        "sing the ring sing": 3 * 1 * 3 / 7**3,
        "ring": 1 / 7,
    }
    scores = dict(
        collect_as_multiset(
            score_documents(
                table(spark, make_document_rows(within_class_probs)), model
            ),
            "text",
            "log_likelihood",
        )
    )
    for text, probability in within_class_probs.items():
        words = Words(pa.array([text]))
        tokens, _ = model.vocabulary.tokenize(words)
        class_log_probs = model.network.log_probabilities(
            model.parameters, tokens, words.counts
        )
        assert scores[text] == pytest.approx(
            class_log_probs.sum() + math.log(probability), abs=1e-4
        )


def test_edge_case_rows_are_scored_independently(spark):
    docs = table(spark, edge_case_rows())
    model = train_window_model(docs, n_syncs=2)
    scored = score_documents(docs, model)
    assert collect_as_multiset(scored, "doc_id", "n_words") == as_multiset(
        (row[0], len(words_of(row[1]))) for row in edge_case_rows()
    )
    single_partition_scores = {
        row.text: row.log_likelihood
        for row in score_documents(docs.coalesce(1), model).collect()
    }
    for row in scored.collect():
        assert row.log_likelihood == pytest.approx(
            single_partition_scores[row.text], rel=1e-5
        )
        if row.n_words:
            assert row.log_likelihood < 0 and 1 < row.pseudo_perplexity < math.inf
        else:
            assert (row.log_likelihood, row.pseudo_perplexity) == (0, None)
