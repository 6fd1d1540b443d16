"""Toxicity scores against the noisy-or worked out sentence by sentence. The insult is made up."""

import math
import re

import pytest

from stagedoor.llm.toxicity import SentenceModel, drop_toxic, score_toxicity

MODEL = SentenceModel(-5.0, {"zorgling": 6.0, "zorg*": 1.0, "you": 0.5})


def noisy_or(text):
    clean = 1.0
    for sentence in re.findall(r"[^.!?\n]+", text or ""):
        words = set(re.findall(r"\w+", sentence.lower()))
        odds = -5.0 + 7.0 * ("zorgling" in words) + 1.0 * ("zorgles" in words) + 0.5 * ("you" in words)
        clean *= 1 - 1 / (1 + math.exp(-odds))
    return 1 - clean


def test_scores_are_the_noisy_or_of_all_sentences(spark):
    texts = ["Fine. Good! Nice?", "You zorgling. Good day.", "zorgles", "One sentence", None, "", "a.\n" * 400, "YOU you. ZORGLING!"]
    docs = spark.createDataFrame([(i, text, 0.5) for i, text in enumerate(texts)], "doc_id long, text string, score double")
    found = {row.doc_id: row for row in score_toxicity(docs, MODEL).collect()}
    assert [found[i].score for i in range(len(texts))] == pytest.approx([noisy_or(text) for text in texts])
    assert 0 < found[3].score < found[0].score < found[1].score and found[4].score == found[5].score == 0
    assert [(s.start, s.end) for s in found[1].sentences] == [(0, 12)]
    assert {row.doc_id for row in drop_toxic(docs, MODEL).collect()} == {
        i for i, text in enumerate(texts) if noisy_or(text) < 0.5}
