"""The text operators on small rows made up here, odd ones included, against brute force."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagedoor.llm import (context_tree, jaccard_join, language_id, mixing, packing, quality_rules, secrets,
                           topk_search, toxicity, url_blocks)
from stagedoor.llm.frames import written
from stagedoor.llm.graph import connected_components

SCHEMA = "doc_id long, text string, source string, lang string, score double, row long"
SYLLABLES = {"en": "the ing on er ly and th ea".split(), "fr": "que é eau ou è ment le ç".split()}


def made_up_text(draw: random.Random, lang: str = "en", words: int = 60) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, a near copy, a repeated row, and null, empty, blank and long texts."""
    draw = random.Random(5)
    found = [made_up_text(draw, "fr" if i % 3 == 0 else "en") for i in range(60)]
    words = found[1].split()
    found += [found[1], " ".join(words[:30] + ["changed"] + words[31:]), None, "", " \n\t", "short text",
              found[2] * 40, "a\x1cb it's <|endoftext|> ẞΣ 12"]
    rows = [(i, text, None if i % 7 == 0 else "s", "fr" if i % 3 == 0 else "en", 1.0, 2) for i, text in enumerate(found)]
    return rows + [rows[3], (None, found[4], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return written(spark.createDataFrame(texts, SCHEMA), "test-docs")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_id_in_gapless_sequences(docs, nothing, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_sequences(docs, path, capacity=256, partition_rows=20).toPandas()
    plain, wanted = Tokenizer.from_file(path), []
    for doc_id, text, *_ in texts:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = ids[at:at + 256]
            wanted.append((-1 if doc_id is None else doc_id, piece, at, len(part),
                           zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted(packed[packing.PIECE_COLUMNS].fillna(-1).astype(int).itertuples(index=False, name=None)) == sorted(wanted)
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]] and rows["length"].sum() <= 256
    assert packing.pack_sequences(nothing, path).isEmpty()


def test_a_worker_forgets_words_when_its_task_ends(texts):
    class InThisProcess:
        """Runs the step of a frame here, where the worker's memory can be seen."""

        def select(self, *columns):
            return self

        def mapInArrow(self, step, schema):
            return list(step(iter([pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [texts[0][1], texts[1][1]]})])))

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    assert sum(batch.num_rows for batch in packing.token_pieces(InThisProcess(), path, 2048)) == 2
    assert not packing.WordTokenizer.load(path).words


def test_words_give_the_ids_of_the_plain_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "WORDS_KEPT", 50)
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    draw, plain = random.Random(7), Tokenizer.from_file(path)
    # Made-up jumbles: marks that join letters, letters that fall apart, added tokens, rare white space.
    signs = ["a", "B", "É", "ß", "Σ", "İ", "ǰ", "क़", "각", "\u1100", "\u1161", "T", "\u0308", "\u0301", "'s", ".", ",", "?!", "|",
             "7", "<|endoftext|>", " ", " ", " ", "\n", "\x1c", "\u00a0", "x" * 50]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(3000)]
    wanted = [np.array(found.ids, "<u4").tobytes() for found in plain.encode_batch(texts, add_special_tokens=False)]
    assert packing.WordTokenizer(path).encode(texts) == wanted


def test_words_of_letters_skip_the_patterns_of_the_tokenizer(monkeypatch, texts):
    import tokenizers

    class Watched:
        """A tokenizer that notes which texts take the whole, slow way."""

        def __init__(self, tokenizer):
            self.tokenizer, self.slow = tokenizer, []

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, found, **options):
            self.slow += found
            return self.tokenizer.encode_batch_fast(found, **options)

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    watched = Watched(tokenizers.Tokenizer.from_file(path))
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Loader", (), {"from_file": lambda path: watched}))
    packing.WordTokenizer(path).encode([text for _, text, *_ in texts[:60]])
    assert watched.slow == ["."]


def test_lower_bound_counts_pieces_that_cannot_share():
    counts = np.zeros(11, int)
    counts[6] = 5
    assert packing.least_sequences(counts) == 5
    assert len(packing.best_fit_decreasing(np.array([6, 4, 5, 5, 3, 7]), 10)[2]) == 3


def test_near_duplicates_match_brute_force(docs, nothing, texts):
    found = jaccard_join.similar_documents(docs).select("doc_id", "class_id", "n_links", "is_first", "text").collect()
    assert len(found) == len(texts)
    sets = {text: frozenset(jaccard_join.word_runs(text).tolist()) for _, text, *_ in texts if text and text.strip()}
    for row in found:
        mine = sets.get(row.text)
        near = {s for s in set(sets.values()) if mine and s != mine and len(s & mine) >= 0.8 * len(s | mine)}
        assert row.n_links == len(near)
    classes = {row.doc_id: row.class_id for row in found}
    assert classes[60] == classes[61] == classes[1] == 1 and classes[0] == 0
    assert sum(row.is_first for row in found if row.class_id == 1) == 1
    assert jaccard_join.similar_documents(nothing).isEmpty()


def test_short_near_copies_meet_as_often_as_long_ones(spark):
    draw = random.Random(8)
    rows = []
    for i in range(400):  # Made-up texts of 8 runs, each with a copy two words longer: 8 of 10 runs are shared.
        words = [f"w{draw.randrange(10 ** 9)}" for _ in range(14)]
        rows += [(2 * i, " ".join(words[:12])), (2 * i + 1, " ".join(words))]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("n_links = 1").count() >= 0.99 * len(rows)


def test_blocks_give_the_same_links_as_one_task(docs):
    whole = jaccard_join.similar_documents(docs).select("doc_id", "class_id", "n_links").collect()
    cut = jaccard_join.similar_documents(docs, block_chars=200, block_rows=1).select("doc_id", "class_id", "n_links").collect()
    assert Counter(whole) == Counter(cut)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def test_largest_inner_products_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 9, (700, 6))
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [rows[5], (None, [1] * 6), (900, None), (901, [None] * 6)],
                                  "vec_id long, vector array<long>")
    found = topk_search.largest_inner_products(table, table.filter("vec_id % 20 = 0"), k=5, shard_rows=200).toPandas()
    for query, best in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        best = best.sort_values("rank")
        assert best["vec_id"].tolist() == order and best["score"].tolist() == scores[order].tolist()
    assert found["query_id"].nunique() == 35
    assert topk_search.largest_inner_products(table.limit(0), table, k=5).isEmpty()


def test_quality_measures_match_brute_force(docs, nothing, texts):
    found = quality_rules.judge_quality(docs).collect()
    wanted = Counter()
    for doc_id, text, *_ in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen, covered = Counter(runs), set()
        for i, run in enumerate(runs):
            covered |= set(range(i, i + 8)) if seen[run] > 1 else set()
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        wanted[doc_id, len(words), sum(map(len, words)), len(covered), failed, not failed] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words, r.base_failed, r.kept) for r in found) == wanted
    assert quality_rules.judge_quality(nothing).isEmpty()


def test_lines_that_many_documents_share_reject_all_but_the_first(spark):
    draw = random.Random(1)
    shared = made_up_text(draw, words=40)
    rows = [(i, f"{shared}\n{made_up_text(draw, words=5)}", "h") for i in range(12)] + [(99, made_up_text(draw), "h")]
    kept = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), line_limit=10)
    assert kept.filter("kept").count() == 2 and kept.filter("doc_id = 99 AND kept").count() == 1


def test_lines_of_exact_copies_are_counted_in_every_copy(spark):
    page = made_up_text(random.Random(9), words=40)
    rows = [(i, page, "h") for i in range(12)] + [(0, page, "h")] + [(100 + i, page, "few") for i in range(10)]
    kept = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), line_limit=10)
    found = Counter(row.doc_id for row in kept.filter("kept").collect())
    # The first document stays with its repeated row, and so do all of the host with few copies.
    assert len([i for i in found if i < 100]) == 1 and len([i for i in found if i >= 100]) == 10


def test_blocks_reach_aliases_unless_allowed(spark):
    rules = [url_blocks.Rule("block", "bad.com"), url_blocks.Rule("allow", "bad.com", "/ok/")]
    urls = ["http://WWW.Bad.com/x?q", "http://alias.org/a", "http://other.org/", "http://m.bad.com/ok/1", "no address",
            None, "http://b.org/", "http://notbad.com/", "http://bad.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([(urls[1], urls[0]), (urls[6], urls[3]), (urls[6], urls[0]), (None, urls[2])],
                                  "url string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_blocks.filter_urls(pages, links, rules).collect()}
    assert found[0] == ("www.bad.com", "/x", "bad.com/", "block") and found[3][2:] == ("bad.com/ok/", "allow")
    # One alias of this group is allowed, which stands against the block of another.
    assert found[1] == ("alias.org", "/a", None, "allow") and found[6][3] == "allow"
    assert found[4] == found[5] == ("", "", None, "allow") and found[7][2] is None and found[8][2] is None
    only = links.filter(F.col("url") == urls[1])
    assert {r.page_id: r.verdict for r in url_blocks.filter_urls(pages, only, rules).collect()}[1] == "block"


def test_links_are_read_in_any_case_and_relative_to_the_page(spark):
    from urllib.parse import urljoin

    url = "http://a.org/x/y?q"
    targets = ["/en/page", "next", "../up?z=1", "./", "//b.org/p", "https://c.org/", "?r"]
    pages = [(url, f'<LINK REL="CANONICAL" HREF="{target}">') for target in targets] + [(url, "<p>canonical</p>")]
    found = url_blocks.links_in_html(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(row.target for row in found) == sorted(urljoin(url, target) for target in targets)


def test_mixture_meets_its_targets(docs, nothing):
    domains = docs.select("doc_id", F.col("lang").alias("domain"))
    mixed = mixing.mix_documents(docs, domains, {"en": 0.3, "fr": 0.7})
    share = mixed.agg(F.sum(F.expr("rate * n_tokens * domains['fr']")) / F.sum(F.expr("rate * n_tokens"))).first()[0]
    assert share == pytest.approx(0.7, abs=0.01) and mixed.filter("rate < 0").isEmpty() and mixed.count() == docs.count()
    again = mixing.repeat_documents(docs, domains, {"en": 0.3, "fr": 0.7})
    assert again.columns == docs.columns and again.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mixing.mix_documents(nothing, domains, {"en": 1.0}).isEmpty()
    assert mixing.mix_documents(docs, domains.limit(0), {"en": 1.0}).filter("rate != 1").isEmpty()


def test_a_rare_domain_reaches_a_large_share(spark):
    draw = random.Random(7)
    rows = [(i, made_up_text(draw, "en" if i < 3 else "fr"), "en" if i < 3 else "fr") for i in range(150)]
    table = written(spark.createDataFrame(rows, "doc_id long, text string, domain string"), "test-docs")
    model = mixing.fit_domains(table, table.select("doc_id", "domain"))
    members = written(model.read(table), "test-members")
    for lowest in (0.0, 1.0):
        mixture = mixing.fit_rates(members, model, {"en": 0.4, "fr": 0.6}, lowest)
        assert mixture.totals["en"] / sum(mixture.totals.values()) == pytest.approx(0.4, abs=0.002)
        assert members.filter(mixture.rate() < lowest).isEmpty()


def test_rates_follow_from_projected_gradient_steps(spark):
    """Rates told by the fitted steps equal those of the same steps taken one by one over all documents."""
    draw = np.random.default_rng(4)
    p = draw.dirichlet(np.full(3, 0.4), 400)
    tokens = draw.integers(0, 500, 400)
    members = spark.createDataFrame(
        [(i, int(n), x.tolist()) for i, (n, x) in enumerate(zip(tokens, p))], "doc_id long, n_tokens long, p array<double>")
    model = mixing.DomainModel(["a", "b", "c"], np.zeros(3), np.zeros((3, 1)))
    for lowest, weights in ((0.0, {"a": 0.8, "b": 0.15, "c": 0.05}), (1.0, {"a": 0.5, "b": 0.3, "c": 0.2})):
        mixture = mixing.fit_rates(members, model, weights, lowest)
        rates = np.ones(400)
        for pull in mixture.steps:
            rates = np.maximum(lowest, rates - p @ pull)
        told = [row.r for row in members.select("doc_id", mixture.rate().alias("r")).orderBy("doc_id").collect()]
        assert mixture.steps and np.allclose(told, rates) and (rates >= lowest).all()
        totals = (tokens * rates) @ p
        assert np.allclose(totals, [mixture.totals[name] for name in "abc"])
        assert totals / totals.sum() == pytest.approx([weights[name] for name in "abc"], abs=2e-3)


def test_shares_that_no_rates_meet_are_told(spark):
    members = spark.createDataFrame([(5, [0.5, 0.5]), (7, [0.5, 0.5])], "n_tokens long, p array<double>")
    model = mixing.DomainModel(["a", "b"], np.zeros(2), np.zeros((2, 1)))
    with pytest.warns(UserWarning, match="tokens reached"):
        mixture = mixing.fit_rates(members, model, {"a": 0.9, "b": 0.1})
    assert mixture.totals["a"] == pytest.approx(mixture.totals["b"])


def test_toxic_sentences_are_found_from_document_labels(spark, nothing):
    draw = random.Random(2)
    rows = []
    for i in range(200):
        sentences = [made_up_text(draw, words=8) for _ in range(5)]
        if i % 4 == 0:  # A made-up insult, never labelled by sentence.
            sentences[i % 5] = "You zorgling " + sentences[i % 5]
        rows.append((i, " ".join(sentences), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_sentence_model(table, table.filter("doc_id % 3 != 0").select("doc_id", "toxic"))
    for row in toxicity.score_toxicity(table, model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0 and row.doc_id != 900)
        assert all("zorgling" in rows[row.doc_id][1][s.start:s.end] for s in row.sentences)
    assert toxicity.drop_toxic(table, model).count() == 151
    assert toxicity.score_toxicity(nothing, model).isEmpty()


def test_toxic_documents_are_found_where_most_labels_are_toxic(spark):
    draw = random.Random(3)
    rows = []
    for i in range(200):  # A made-up insult in three documents of four.
        rows.append((i, ("You zorgling. " if i % 4 else "") + made_up_text(draw, words=20), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_sentence_model(table, table.select("doc_id", "toxic"))
    assert all((row.score >= 0.5) == (row.doc_id % 4 > 0) for row in toxicity.score_toxicity(table, model).collect())


def test_language_is_told_on_held_out_texts(docs, nothing):
    known = language_id.language_dictionaries(docs.filter("doc_id % 2 = 0"))
    found = language_id.identify_language(docs, known).join(docs.select("doc_id", "lang", "text"), "doc_id")
    held_out = found.filter("doc_id % 2 = 1 AND doc_id < 60")
    assert held_out.filter("lang = lang_pred").count() >= 0.95 * held_out.count()
    assert found.filter("text IS NULL OR trim(text) = ''").filter("lang_pred != 'und' OR score != 0").isEmpty()
    assert language_id.identify_language(nothing, known).isEmpty()


def test_learned_formats_add_secrets_that_no_pattern_announces(spark, nothing):
    draw = random.Random(4)
    code = lambda: "".join(draw.choices("0123456789ABCDEF", k=40))
    rows = [(i, f"{made_up_text(draw)} {made_up_text(draw, words=1)[:-1] * 4} token = {code()} end") for i in range(120)]
    hidden = code()  # A made-up credential without a word that announces it.
    table = spark.createDataFrame([*rows, (500, f"see {hidden} now"), (501, None)], "doc_id long, text string")
    formats = secrets.learn_formats(table)
    found = {r.doc_id: r for r in secrets.scan_secrets(table, formats).collect()}
    assert found[500].n_assign == 0 and found[500].spans.endswith(":4:44") and found[501].spans == ""
    assert all(found[i].n_assign == 1 for i in range(120))
    redacted = {r.doc_id: r.text for r in secrets.redact_secrets(table, formats).collect()}
    assert redacted[500] == "see [secret] now" and redacted[501] is None
    assert secrets.scan_secrets(nothing, formats).isEmpty()


def test_scores_are_probabilities_and_words_are_counted_exactly(docs, nothing, texts):
    train = docs.filter("doc_id < 50")
    counts = written(context_tree.corpus_counts(train), "test-counts")
    # Every next byte after a context of the corpus, and after one it never holds.
    after = [int.from_bytes(context[::-1], "little") << 8 for context in (b"\0\0\0\0\0", b"g the", b"\1\2\3\4\5")]
    wanted = docs.sparkSession.createDataFrame([(context + byte,) for context in after for byte in range(256)], "key long")
    chances = context_tree.sequence_scores(counts, wanted).groupBy(F.shiftright("key", 8)).agg(
        F.sum(F.pow(F.lit(10.0), "log10p")), F.count("*")).collect()
    assert len(chances) == 3 and all(n == 256 and total == pytest.approx(1) for _, total, n in chances)
    words = lambda text: [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))] + [None]
    seen = Counter(w for doc_id, text, *_ in texts if doc_id is not None and doc_id < 50 for w in words(text))
    total, base = sum(seen.values()), {}
    for doc_id, text, *_ in texts:
        base[doc_id] = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words(text))
    found = context_tree.score_texts(docs, counts, common_words=20).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.base_score == pytest.approx(base[row.doc_id]) and row.train_tokens == total and row.score < 0
    assert context_tree.score_texts(nothing, counts).isEmpty()
    empty = written(context_tree.corpus_counts(nothing), "test-counts")
    assert context_tree.score_texts(docs, empty).filter("base_score != 0").isEmpty()


def test_rare_contexts_count_as_in_a_tree_of_all_contexts(spark):
    """A context that is one of very many still tells what follows it, as in a tree worked out node by node."""
    draw = random.Random(6)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(100)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = written(context_tree.corpus_counts(table), "test-counts")
    seen: dict = {}
    for text in texts:
        stream = bytes(5) + text.encode() + b"\0"
        for at in range(5, len(stream)):
            for i in range(8):
                node, bit = (256 | stream[at]) >> (8 - i), stream[at] >> (7 - i) & 1
                for depth in range(6):
                    seen.setdefault((stream[at - depth:at], node), [0, 0])[bit] += 1
    own, whole, below = {}, {}, Counter()
    for context, node in sorted(seen, key=lambda x: -len(x[0])):
        a, b = seen[context, node]
        alone = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)
        rest = below[context, node] if len(context) < 5 else alone
        whole[context, node] = np.logaddexp(alone, rest) - math.log(2)
        own[context, node] = math.exp(alone - math.log(2) - whole[context, node]) if len(context) < 5 else 1.0
        if context:
            below[context[1:], node] += whole[context, node]

    def chance(context: bytes, node: int) -> float:
        mixed, left, estimate = 0.0, 1.0, 0.5
        for depth in range(6):
            key = context[5 - depth:], node
            if key not in seen:
                break
            estimate = (seen[key][1] + 0.5) / (sum(seen[key]) + 1)
            mixed, left = mixed + left * own[key] * estimate, left * (1 - own[key])
        return mixed + left * estimate

    new = spark.createDataFrame([(0, texts[0]), (1, "never " + texts[1][:50])], "doc_id long, text string")
    for row in context_tree.score_texts(new, counts).join(new, "doc_id").collect():
        stream, wanted = bytes(5) + row.text.encode() + b"\0", 0.0
        for at in range(5, len(stream)):
            for i in range(8):
                one = chance(stream[at - 5:at], (256 | stream[at]) >> (8 - i))
                wanted += math.log10(one if stream[at] >> (7 - i) & 1 else 1 - one)
        assert row.score == pytest.approx(wanted, rel=1e-6)
