"""Every text operator on small rows: odd inputs, brute-force results and held-out accuracy.

The texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridwise.llm.byte_pairs import decode_documents, encode_documents
from gridwise.llm.components import connected_components
from gridwise.llm.fingerprints import fingerprint_documents
from gridwise.llm.language_id import equal_parts, identify_languages
from gridwise.llm.license_scan import license_notices
from gridwise.llm.mixing import _quota_table, mix_report, mix_sources, split_quotas
from gridwise.llm.near_duplicates import near_duplicate_groups
from gridwise.llm.pseudo_likelihood import score_documents, word_counts
from gridwise.llm.quality_rules import passing_documents, quality_verdicts
from gridwise.llm.repeated_passages import remove_repeated_passages
from gridwise.llm.suffix_runs import front_code, repeated_strings
from gridwise.llm.toxicity import score_toxicity
from gridwise.llm.words import NOT_SPACE, utf8, word_hashes, word_spans

_random = random.Random(4)
_WORDS = ["".join(_random.choices("abcdeéß", k=6)) for _ in range(300)]


def _prose(n):
    return " ".join(_random.choices(_WORDS, k=n))


_BASE, _PASSAGE = _prose(200), _prose(90)
ROWS = [
    (0, None, "en", None), (1, "", "en", ""), (2, " \n\t ", None, "s"), (3, "a b c a b c a b", "de", "s"),
    (4, _BASE, "en", "s"), (5, _BASE, "en", "é"), (6, _BASE.replace(_BASE.split()[50], "other", 1), "en", "s"),
    (7, f"{_prose(60)} {_PASSAGE} {_prose(60)}", "fr", "t"), (8, f"{_prose(9)} {_PASSAGE}", "fr", None),
    (9, "x" * 1500, None, "t"), (10, "CC-BY and CC by. ALL rights\nreserved <|endoftext|> # 漢字 😀", "en", "t"),
    (11, _prose(3000), "en", "long"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # `n_words`, `id` and `band` clash with names that the operators use themselves.
    rows = [(*r, 7, 8, "x") for r in ROWS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_words int, id int, band string").repartition(3)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def _labels(spark):
    return spark.createDataFrame([(4, 1), (7, 0), (8, None)], "doc_id long, toxic int")


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for operator in (quality_verdicts, near_duplicate_groups, remove_repeated_passages, mix_report, encode_documents,
                     fingerprint_documents, identify_languages, license_notices, score_documents):
        assert operator(none).count() == 0, operator.__name__
    assert score_toxicity(none, _labels(spark)).count() == 0


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text, *_ in ROWS:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    got = _by_id(near_duplicate_groups(docs))
    for i, own in sets.items():
        near = [j for j, other in sets.items() if own and 100 * len(own & other) >= 85 * len(own | other)]
        assert (got[i].n_shingles, got[i].component_id) == (len(own), min([i, *near]))
        assert got[i].kept == (got[i].component_id == i)


def test_texts_under_one_id_keep_their_own_links(spark):
    one, other = _prose(120), _prose(130)
    rows = [(1, one), (1, other), (1, other), (2, other + " end"), (3, one + " end"), (4, _prose(100)), (5, one)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1)] * 3 + [(2, 1), (3, 1), (4, 4), (5, 1)]


def test_components_join_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20, 50)] + [(99, k) for k in range(60, 80)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 20 for k in range(20, 51)} | {k: 60 for k in [*range(60, 80), 99]}


def test_repeated_passages_equal_brute_force(docs):
    raw = {i: (text or "").encode() for i, text, *_ in ROWS}
    seen = Counter(b[p:p + 400] for b in raw.values() for p in range(len(b) - 399))
    got = _by_id(remove_repeated_passages(docs))
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 399):
            if seen[b[p:p + 400]] > 1:
                gone[p:p + 400] = True
        left = bytes(x for x, g in zip(b, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(b), gone.sum())
        assert got[i].kept_sha256 == hashlib.sha256(left).hexdigest()
    assert got[7].n_removed >= len(_PASSAGE.encode()) and got[11].n_removed == 0


def test_loser_tree_finds_strings_of_several_runs():
    rnd = random.Random(1)
    runs = [sorted({bytes(rnd.choices(b"ab", k=8)) for _ in range(40)}) for _ in range(5)]
    count = Counter(x for run in runs for x in run)
    coded = [front_code(run, [False] * len(run)) for run in runs]
    assert [*repeated_strings(coded, 8)] == sorted(x for x, n in count.items() if n > 1)


def test_mix_meets_targets(docs):
    rows = mix_report(docs).collect()
    assert len(rows) == len(ROWS)
    assert sum(r.target / r.source_size * r.size for r in rows if r.source_size) == pytest.approx(sum(r.size for r in rows))
    assert all(r.taken <= 3 * r.size for r in rows)
    assert abs(sum(r.taken for r in rows) - sum(r.size for r in rows)) <= 5
    assert rows and sorted(rows) == sorted(mix_report(docs).collect())


def test_rows_without_an_id_are_one_document_of_the_mix(spark):
    rows = [(None, "a b c", "s"), (None, "d", "s"), (1, "e f", "s")]
    got = mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.size, r.taken) for r in got) == [(1, 4), (2, 2), (3, 4)]


def test_huge_mixes_have_longer_blocks_and_more_shards(spark):
    targets = spark.createDataFrame([("a", 9 * 10**12, 9e12), ("b", 10**13, 1e13)], "source string, source_size long, target double")
    rows = _quota_table(targets, 64, 2048, 11).collect()
    assert all(r.ends[-1] == r.blocks and r.blocks * r.block_words >= r.target for r in rows)
    assert sum(r.blocks for r in rows) < 10**9 and rows[0].parts * 64 * 50_000_000 >= 19 * 10**12


def test_shards_of_a_leaf_share_its_words(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('word ', 50) text", "if(id % 4 = 0, 'a', 'b') source")
    whole, _ = mix_sources(docs, shards=4, block_words=100)
    parted, _ = mix_sources(docs, shards=4, block_words=100, shard_words=10_000)
    sizes = {r.shard: r.n for r in parted.groupBy("shard").agg(F.sum("words").alias("n")).collect()}
    assert sorted(sizes) == [*range(20)] and max(sizes.values()) < 1.1 * min(sizes.values())
    both = parted.withColumnRenamed("shard", "part").join(whole, ["doc_id", "copy"])
    assert both.count() == whole.count() and both.where("shard <> part div 5").count() == 0


def test_quotas_are_exact():
    blocks = np.array([100, 0, 7, 33])
    quotas = split_quotas(blocks, 8, seed=1)
    assert (quotas.sum(axis=1) == blocks).all() and np.ptp(quotas.sum(axis=0)) <= 1


def test_encoding_equals_the_tokenizers_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = _by_id(encode_documents(docs, with_ids=True))
    for i, text, *_ in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_stored_ids_decode_to_their_texts(docs):
    texts = {r.doc_id: r.text for r in decode_documents(encode_documents(docs, with_ids=True)).collect()}
    assert texts == {i: text or "" for i, text, *_ in ROWS}


def test_fingerprints(docs):
    got = _by_id(fingerprint_documents(docs))
    assert got[4].fingerprint == got[5].fingerprint != got[6].fingerprint
    assert got[5].near_next == 1 and got[6].near_next > 0.8 and got[8].near_next < 0.7
    text, after = ROWS[11][1], ROWS[10][1]
    cut = len(text) // 3
    assert got[11].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert 0.3 < got[11].near_edited < 0.9


def _weighted_terms(text):
    words = text.split()
    return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4)) or Counter([tuple(words)] if words else [])


def test_likeness_equals_generalised_jaccard(spark):
    # Pairs of texts that share a part; in every other pair that part says the same thing over and over.
    pairs = []
    for k in range(120):
        shared = "buy now " * _random.randrange(50, 300) if k % 2 else _prose(_random.randrange(50, 600))
        pairs += [f"{shared} {_prose(200)}", f"{shared} {_prose(_random.randrange(50, 400))}"]
    docs = spark.createDataFrame([*enumerate(pairs)], "doc_id long, text string")
    got = _by_id(fingerprint_documents(docs))
    errors = []
    for k in range(0, len(pairs), 2):
        a, b = _weighted_terms(pairs[k + 1]), _weighted_terms(pairs[k])
        errors.append(got[k + 1].near_next - (a & b).total() / (a | b).total())
    for part in (errors[::2], errors[1::2]):
        assert abs(np.mean(part)) < 0.04 and np.std(part) < 0.09


def test_quality_and_licences(docs):
    got = _by_id(quality_verdicts(docs))
    assert (got[3].n_words, got[3].n_repeat_words, got[3].base_failed) == (8, 8, True)
    assert not any(got[i].kept for i in (0, 1, 2, 9))
    assert {r.doc_id for r in passing_documents(docs).collect()} == {i for i, r in got.items() if r.kept}
    found = _by_id(license_notices(docs))
    assert (found[10].n_base, found[10].first_word, found[10].base_labels) == (3, 0, "cc-by,reserved")
    assert found[0].n_words == 0 and found[0].first_word is None and found[4].labels == ""


def test_language_model_scores(docs):
    got = _by_id(score_documents(docs))
    assert got[4].log_probability == pytest.approx(got[5].log_probability) and got[4].log_probability < 0
    assert got[0].n_tokens == 0 and got[0].per_token is None


def test_language_model_tells_rare_words_apart(spark):
    # Two of the many words outside the frequent ones, of one class, in the same surroundings.
    words = [f"w{k}" for k in range(4000)]
    frequent = [f"f{k}" for k in range(191)]
    column = pa.array(words)
    data, ends = utf8(column)
    first, last, _ = word_spans(data, ends, NOT_SPACE)
    classes = word_hashes(data, first, last) % np.uint64(64)
    often, once = np.flatnonzero(classes == classes[0])[:2].tolist()
    rows = [(0, " ".join(frequent * 60)), (1, " ".join(words)), (2, " ".join([words[often]] * 30)),
            (3, f"f1 f2 {words[often]} f3 f4"), (4, f"f1 f2 {words[once]} f3 f4"), (4, f"f1 f2 {words[once]} f3 f4")]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).where("doc_id > 2").collect()
    score = {r.doc_id: r.log_probability for r in got}
    assert len(got) == 3 and score[3] - score[4] == pytest.approx(np.log(32 / 3), abs=1e-4)


def test_language_model_beats_word_frequencies(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    counts = np.array([r.n for r in word_counts(table).collect()])
    score, n = score_documents(table).selectExpr("sum(log_probability)", "sum(n_tokens)").first()
    assert n == counts.sum() and score > (counts * np.log(counts / n)).sum()


def test_languages_and_toxicity_on_held_out_documents(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = identify_languages(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.98 * found.count()
    scored = score_toxicity(table, labels).where("held_out").join(labels, "doc_id")
    toxic = scored.where("toxic = 1")
    assert toxic.where("predicted = 1").count() > 0.75 * toxic.count()
    assert scored.where("toxic = 0 and predicted = 1").count() < 0.01 * scored.count()


def test_languages_with_thousands_of_letters(spark):
    # Random characters, not real sentences.
    pools = {"zh": range(0x4E00, 0x4E00 + 900), "ko": range(0xAC00, 0xAC00 + 900), "en": range(97, 123)}
    rows = [(k, "".join(chr(c) for c in _random.choices(pools[lang], k=80)), lang)
            for k, lang in enumerate([*pools] * 60)]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {k: lang for k, _, lang in rows}


def test_every_sampled_document_has_its_part():
    texts = [np.full(n, k + 1, np.uint8) for k, n in enumerate((500, 10, 90, 300))]
    assert np.bincount(equal_parts(texts, 300)).tolist() == [4, 100, 10, 90, 100]


def test_missing_texts_have_a_language_and_a_score(spark, docs):
    got = _by_id(identify_languages(docs))
    assert all(got[i].lang_pred == "und" for i in (0, 1, 2))
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, _labels(spark)).collect())
