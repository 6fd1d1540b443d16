"""License phrases and notices on made-up rows, against a comparison of every block with every template."""

import random

from stagedoor.llm.licenses import PHRASES, TEMPLATES, find_licenses, words_of

SCHEMA = "doc_id long, text string, label string, row long"


def every_notice(text, containment=0.8):
    words, stride = words_of(text), max(len(words_of(template)) for _, template in TEMPLATES)
    found = []
    for start in range(0, len(words), stride):
        block = set(words[start:start + 2 * stride])
        for label, template in TEMPLATES:
            tokens = set(words_of(template))
            if len(tokens & block) / len(tokens) >= containment - 1e-12:
                found.append((start, label, len(tokens & block) / len(tokens)))
    return sorted(found)


def every_phrase(text):
    words = words_of(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def made_up_texts():
    """Filler around whole, shortened and reordered notices, and odd texts."""
    draw = random.Random(3)
    filler = "the of and software under terms license free to any work is öl in Ünder Kelvin x2".split()
    found = []
    for i in range(80):
        notice = TEMPLATES[i % len(TEMPLATES)][1].split()
        for _ in range(draw.randint(0, len(notice) // 3)):
            notice[draw.randrange(len(notice))] = "changed"
        draw.random() < 0.3 and draw.shuffle(notice)
        before, after = (draw.choices(filler, k=draw.randint(0, 90)) for _ in range(2))
        found.append(" ".join(before + notice + after))
    return found + [None, "", " \n.,", "MIT\nLicense (mit-license) cc by/CC-BY", "gnu general public", "GNU General Public License" * 3,
                    " ".join(text for _, text in TEMPLATES) * 20, "İ cc by x", "the " * 5000 + "Apache License"]


def test_every_phrase_and_notice_is_found(spark):
    texts = made_up_texts()
    rows = [(i, text, "kept", 1) for i, text in enumerate(texts)] + [(3, texts[3], None, None), (None, texts[4], "x", 2)]
    found = find_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = sorted((-1 if i is None else i, len(words_of(text or "")), every_phrase(text or ""), every_notice(text or ""))
                      for i, text, _, _ in rows)
    assert expected == sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, [tuple(p) for p in r.phrases],
                               [tuple(n) for n in r.notices]) for r in found)
    assert sum(len(notices) for *_, notices in expected) > 40


def test_an_empty_table_gives_no_rows(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
