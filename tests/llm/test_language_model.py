"""Scoring with a small model and random vectors."""

import numpy as np

from relaypoint.llm import language_model as lm


def model():
    words = [(f"w{i}".encode(), 2000 - i) for i in range(600)]
    totals, sizes = np.zeros(lm.SHARED_CLASSES), np.zeros(lm.SHARED_CLASSES)
    for word, n in words:
        totals[lm.shared_class(word)] += n + 5
        sizes[lm.shared_class(word)] += 2
    made = lm.Model(lm.make_vocabulary(words, totals, sizes))
    made.rows[:, :-1] = np.random.default_rng(3).normal(0, 0.5, (len(made.rows), 3 * lm.WIDTH))
    made.start_scoring()
    return made


def symbols(made, n):
    word = np.random.default_rng(5).choice(np.r_[:lm.OWN_CLASS, lm.CLASSES:len(made.rows) - 1], n)
    return lm.contexts(word, np.array([n]), len(made.rows) - 1)


def test_probabilities_add_up_over_all_words():
    made = model()
    every = np.r_[:lm.OWN_CLASS, lm.CLASSES:len(made.rows) - 1]
    for before2, before1 in ((3, 500), (len(made.rows) - 1, 7)):
        found = made.log_probabilities(np.full(len(every), before2), np.full(len(every), before1), every)
        context = made.far[before2] + made.near[before1]
        scores = made.out[:lm.CLASSES] @ context + made.bias[:lm.CLASSES]
        np.testing.assert_allclose(found[:lm.OWN_CLASS], (scores - np.log(np.exp(scores).sum()))[:lm.OWN_CLASS], atol=1e-4)
        used = np.unique(made.classes[every])
        assert abs(np.exp(found).sum() - np.exp(scores[used]).sum() / np.exp(scores).sum()) < 1e-4


def test_repeated_text_needs_no_more_exponentials(monkeypatch):
    made, counted, exp = model(), [0], np.exp

    def counting(x, *args, **options):
        counted[0] += np.size(x)
        return exp(x, *args, **options)

    monkeypatch.setattr(np, "exp", counting)
    before2, before1, word = symbols(made, 500)
    once = made.log_probabilities(before2, before1, word)
    first, counted[0] = counted[0], 0
    again = made.log_probabilities(*(np.tile(x, 10) for x in (before2, before1, word)))
    np.testing.assert_allclose(again, np.tile(once, 10), atol=1e-5)
    assert counted[0] == first


def test_words_with_one_ending_do_not_crowd_a_class():
    words = [(f"{i}ing".encode(), 5000 - i) for i in range(3000)]
    totals, sizes = np.zeros(lm.SHARED_CLASSES), np.zeros(lm.SHARED_CLASSES)
    totals[lm.shared_class(b"ing")], sizes[lm.shared_class(b"ing")] = sum(n for _, n in words) + 50, 3010
    vocabulary = lm.make_vocabulary(words, totals, sizes)
    assert np.bincount(vocabulary.classes[vocabulary.n_classes:-1]).max() <= lm.ROOM + 1  # and the words outside
    assert vocabulary.counts[:vocabulary.n_classes].sum() == totals.sum()
    made = lm.Model(vocabulary)
    made.start_scoring()
    every = np.r_[:lm.OWN_CLASS, vocabulary.n_classes:len(made.rows) - 1]
    found = made.log_probabilities(np.full(len(every), 3), np.full(len(every), 500), every)
    assert abs(np.exp(found).sum() - 1) < 1e-3
