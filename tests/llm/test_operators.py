"""Each operator against a plain version of what it computes, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglake.llm import (
    html_text, language_id, line_dedup, repeated_spans, simhash, source_mix, subword_codec, text_fingerprints, token_counts,
    vector_search,
)
from loglake.llm.common import tokenizer_file
from loglake.llm.components import connected_components

# Made-up texts: ordinary ones, white space only, signs of many scripts, repeats, special strings, one very long word.
PROSE = "The river ran past the old mill, and nobody had opened its doors since the winter of the great flood. "
TEXTS = [
    PROSE * 4, PROSE * 4, "Once more: " + PROSE * 3 + "The end.", PROSE[:90], None, "", " \n\t ", "a", "é́漢字🙂 \x00 x\x85y",
    "<|endoftext|> it's  we'll <s>", "word " * 300, "z" * 3000, "line one\nline two\nline one", "Stop.", "stop.", "One two",
]
SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 else "en", f"s{i % 3}" if i % 4 else None, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.collect() if r["doc_id"] is not None}


def test_token_counts_equal_the_library(spark, docs, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = tokenizer_file(spark, "byte_bpe_50k.json")
    found = by_id(token_counts.count_tokens(docs, vocabulary, limit=512), "n_bytes", "n_tokens", "over_limit")
    for i, text in enumerate(TEXTS):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), count, count > 512)
    assert token_counts.count_tokens(nothing, vocabulary, limit=512).count() == 0


def test_pieces_equal_the_library_and_spans_cover_the_text(spark, docs, nothing):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = tokenizer_file(spark, "piece_bpe_32k.model")
    found = by_id(subword_codec.encode_texts(docs, model).select("doc_id", "pieces.*"), "ids", "starts", "ends")
    digests = by_id(subword_codec.piece_digests(docs, model), "n_tokens", "decoded_sha256")
    for i, text in enumerate(TEXTS):
        ids, starts, ends = found[i]
        assert ids == library.encode(text or "")
        assert digests[i] == (len(ids), hashlib.sha256(library.decode(ids).encode()).hexdigest())
        assert [0, *ends][: len(ids)] == starts and (not ids or ends[-1] == len(text.encode()))
    assert subword_codec.piece_digests(nothing, model).count() == 0


def test_spans_under_a_character_map_equal_the_library():
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        spec = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = True
    codec, library = (kind(model_proto=spec.SerializeToString()) if kind is SentencePieceProcessor else kind(spec.SerializeToString())
                      for kind in (subword_codec.PieceCodec, SentencePieceProcessor))
    for text in ["ﬁne ①½  ﾊﾞ Å", "  a  b  ", "", " ", "ＡＢＣ　ｘ", *(t for t in TEXTS if t)]:
        ids, starts, ends = codec.encode(text)
        expected = library.encode(text, return_type="proto").pieces
        assert list(zip(ids.tolist(), starts.tolist(), ends.tolist())) == [(p.id, p.begin, p.end) for p in expected]


def test_mix_reaches_its_targets(spark, nothing):
    rows = [(i, "w " * (1 + i % 7), None, None if i % 10 == 9 else f"s{i % 10 // 4}", None) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mix.mix_sources(source_mix.sized(docs), weights=(3, 1, 2)).cache()
    sources = mixed.groupBy("source").agg(F.sum("size"), F.first("source_size"), F.first("target"), F.sum("taken")).collect()
    total = sum(r[1] for r in sources)
    assert sum(r[3] for r in sources) == pytest.approx(1.5 * total)
    for _, size, source_size, target, taken in sources:
        assert size == source_size and target <= 2 * size + 1e-6 and abs(taken - target) <= 8
    assert mixed.where("taken > 2 * size or copies > 2").count() == 0
    again = source_mix.mix_sources(source_mix.sized(docs.repartition(7)), weights=(3, 1, 2))
    assert by_id(again, "taken") == by_id(mixed, "taken")
    assert source_mix.mix_sources(source_mix.sized(nothing), weights=(3, 1, 2)).count() == 0


def test_mix_of_odd_rows_and_preferences(docs):
    sized = source_mix.sized(docs.withColumn("liking", F.when(F.col("doc_id") < 3, 1.0)))
    mixed = by_id(source_mix.mix_sources(sized, weights=(1,), preference="liking"), "copies", "size")
    assert len(mixed) == len(TEXTS) and all(copies == 0 for i, (copies, _) in mixed.items() if i >= 3)


def test_preferred_documents_reach_the_target_although_some_are_full(spark):
    rows = [(i, "word " * (5 + i % 7), None, "ab"[i % 2], None) for i in range(4000)]
    docs = source_mix.sized(spark.createDataFrame(rows, SCHEMA)).withColumns(
        {"scale": F.when(F.col("doc_id") % 10 < 2, 500).otherwise(1 + F.col("doc_id") % 3), "cut": F.lit("own"), "liked": F.lit("own")})
    mixed = source_mix.mix_sources(docs, weights=(1, 1), share=1.0, preference="scale").cache()
    for target, taken in mixed.groupBy("source").agg(F.first("target"), F.sum("taken")).select("first(target)", "sum(taken)").collect():
        assert abs(taken - target) <= 11
    copies = dict(mixed.groupBy("scale").agg(F.avg("copies")).collect())
    assert copies[500] == 2 and copies[2] / copies[1] == pytest.approx(2, rel=0.2) and copies[3] / copies[1] == pytest.approx(3, rel=0.2)
    assert mixed.where("cut = 'own' and liked = 'own'").count() == len(rows)


def test_boilerplate_lines_go_by_their_share_of_the_site(spark, docs, nothing):
    rows = [(i, f"own {i}\nmenu\n{'half' if i % 2 else i}\n", None, "a" if i < 40 else "b", None) for i in range(60)]
    rows += [(100 + i, "copied article", None, "b", None) for i in range(30)]
    found = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), "source", max_ratio=0.6), "text", "dropped_lines")
    assert found[0] == ("own 0\n0\n", 1) and found[1] == ("own 1\nhalf\n", 1)
    assert found[100] == ("copied article", 0)
    odd = by_id(line_dedup.drop_boilerplate(docs, "source"), "text", "dropped_lines")
    assert odd == {i: (text, 0) for i, text in enumerate(TEXTS)}
    assert line_dedup.drop_boilerplate(nothing, "source").count() == 0


def test_near_copies_are_no_boilerplate_but_long_notices_are(spark):
    # Made-up site: a menu on all pages, a notice longer than all else on short ones, an article with many near copies.
    notice, article = "All rights reserved. " * 9, [f"Sentence {i} of the article about the mill." for i in range(6)]
    rows = [(i, f"menu\nNews of day {i}, in short.\n{notice}", None, "a", None) for i in range(100)]
    for i in range(100, 160):
        changed = [line if j != i % 6 else f"{line} Edited {i}." for j, line in enumerate(article)]
        rows.append((i, "\n".join(["menu", *changed, f"copy {i}"]), None, "a", None))
    found = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), "source"), "text", "dropped_lines")
    for i, text, *_ in rows:
        kept = [line for line in text.split("\n") if line not in ("menu", notice)]
        assert found[i] == ("\n".join(kept), 2 if i < 100 else 1)


def test_a_menu_longer_than_the_rest_of_its_pages_goes(spark):
    # Made-up site: every page has a long menu and one sentence of its own.
    menu, own = [f"Menu entry {i:02}" for i in range(20)], "On day {} the mill by the river was open to visitors from near and far."
    rows = [(i, "\n".join([*menu, own.format(i)]), None, "a", None) for i in range(100)]
    found = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), "source"), "text", "dropped_lines")
    assert found == {i: (own.format(i), 20) for i in range(100)}


def test_a_menu_goes_on_a_site_of_few_pages(spark):
    rows = [(i, f"menu\nAbout day {i} there is more to say.", None, "a" if i < 2 else "b", None) for i in range(6)]
    found = by_id(line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), "source"), "text", "dropped_lines")
    assert found == {i: (f"About day {i} there is more to say.", 1) for i in range(6)}


def removed_by_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        yield len(d), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(d, np.uint8)[~gone].tobytes()).hexdigest()


def test_repeated_strings_equal_brute_force(spark, nothing, monkeypatch):
    rng = np.random.default_rng(5)
    parts = ["".join(rng.choice(list("abcdé "), n)) for n in (150, 199, 200, 201, 260, 700, 40)]
    texts = [*TEXTS, *("".join(parts[j] for j in rng.integers(0, len(parts), 6)) + str(i) for i in range(60))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in repeated_spans.find_repeats(table).collect()}
    for i, expected in enumerate(removed_by_force(texts)):
        r = found[i]
        assert (r.n_bytes, sum(r.ends) - sum(r.starts), len(r.starts), r.kept_sha256) == expected
    assert repeated_spans.find_repeats(nothing).count() == 0
    # Looking at long texts in slices changes nothing.
    data = [t.encode() for t in texts if t]
    whole = {(*x,) for levels in repeated_spans.find_ranges(data, []) for x in zip(levels[0][2].tolist(), levels[0][3].tolist())}
    monkeypatch.setattr(repeated_spans, "AT_ONCE", 500)
    sliced = [x for levels in repeated_spans.find_ranges(data, []) for x in zip(levels[0][2].tolist(), levels[0][3].tolist())]
    assert sum(b - a + 1 for a, b in sliced) == sum(b - a + 1 for a, b in whole)


def test_near_duplicate_groups_equal_brute_force(spark, docs, nothing):
    texts = [*TEXTS, *(PROSE * 20 + f"note {i}" for i in range(40))]
    table = spark.createDataFrame([(i + 7, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = by_id(simhash.near_duplicates(table, shingle=3, distance=2), "fingerprint", "component_id")
    marks = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [int(x) % 2**64 for x in _spark_hashes(spark, shingles)]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(7, 7 + len(texts)))
    while True:
        new = [min(label[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 2) for a in marks]
        if new == label:
            break
        label = new
    assert found == {i + 7: (f"{mark:016x}", label[i]) for i, mark in enumerate(marks)}
    assert simhash.near_duplicates(docs, shingle=3, distance=2).count() == docs.count()
    assert simhash.near_duplicates(nothing, shingle=3, distance=2).count() == 0


def _spark_hashes(spark, strings):
    """Spark's own xxhash64 has the seed 42."""
    rows = spark.createDataFrame(list(enumerate(strings)), "i int, s string")
    return [r.h for r in rows.select("i", F.xxhash64("s").alias("h")).orderBy("i").collect()]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 260)] + [(9, 9), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 5 for i in (5, *range(200, 260))}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (700, 5))
    vectors[10:60] = vectors[10]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [1, None, 2, 3, 4]), (None, [1] * 5), (9002, [7])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(4)
    found = vector_search.top_k(table, table.where("vec_id % 100 = 0"), k=6).collect()
    scores, expected = vectors @ vectors.T, set()
    for q in range(0, 700, 100):
        best = [i for i in sorted(range(700), key=lambda i: (-scores[q, i], i)) if i != q][:6]
        expected |= {(q, rank, i, int(scores[q, i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.top_k(table.limit(0), table.limit(0), k=6).count() == 0


def test_fingerprints_and_edits(docs, nothing):
    table = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in text_fingerprints.compare_with_edits(table).collect()}
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].same_start == len(os.path.commonprefix([text, following]))
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (text == edited)
        assert 0 <= found[i].near_next <= 1
    assert found[0].near_next == 1 and found[2].near_edited > found[2].near_next
    assert text_fingerprints.compare_with_edits(docs).count() == docs.count()
    assert text_fingerprints.compare_with_edits(nothing).count() == 0


def test_common_extension_from_any_start():
    a, b = text_fingerprints.PrefixHashes("xxabcdefgh1"), text_fingerprints.PrefixHashes("yabcdefgh2")
    assert a.common_extension(b, 2, 1) == 8 and a.common_extension(b) == 0


def test_language_of_held_out_documents(spark, data_root, docs, nothing):
    found = language_id.document_languages(spark, f"{data_root}/sf0.01").alias("f").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id")
    known = found.where("held_out and lang is not null and lang_pred <> 'und'")
    assert known.where("lang = lang_pred").count() >= 0.97 * known.count() > 0
    odd = by_id(language_id.identify_language(docs, language_id.learn_prototypes(docs)), "lang_pred", "score")
    assert odd[4] == odd[5] == odd[6] == ("und", 0.0) and odd[0][0] == "en" and odd[0][1] > 0.5
    assert language_id.identify_language(nothing, language_id.learn_prototypes(nothing)).count() == 0


def test_copies_of_a_text_weigh_once_in_a_language(spark):
    rows = [(i, f"{PROSE[i:]} {i}", "en", None, None) for i in range(20)]
    once, often = (language_id.learn_prototypes(spark.createDataFrame(r, SCHEMA)) for r in (rows, rows + rows[:1] * 300))
    assert once[0] == often[0] == ["en"] and np.allclose(once[1], often[1], atol=1e-6)


def test_main_text_of_pages(spark):
    # Made-up pages with what articles are usually surrounded by.
    article = f"<article><h1>Mill</h1><p>{PROSE}<p>Short.<br>{PROSE} &amp; more&nbsp;<a href='x'>here</a></article>"
    page = (f"<head><title>No</title><style>p{{}}</style></head><nav><a>Home</a></nav><div class='cookie-notice'><p>{PROSE}</div>"
            f"<!-- <p>no --><script>'</p>'</script><main>{article}<section id=comments><p>{PROSE}</p></section></main><footer>c 2020</footer>")
    bare = f"<div><a>Home</a> <a>News</a></div><div><p>{PROSE * 2}</p><p>{PROSE * 2}</p></div><form>{PROSE}</form>"
    rows = spark.createDataFrame([(1, page), (2, bare), (3, None), (4, ""), (5, "<p"), (6, "<div " * 500)], "page_id int, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(rows, html_text.train_tree(spark)).collect()}
    prose = PROSE.strip()
    assert found[1][0] == f"Mill {prose} Short. {prose} & more here"
    assert found[2][0] == " ".join([prose] * 4)
    assert [found[i] for i in (3, 4, 5, 6)] == [("", 0)] * 4


@pytest.mark.parametrize("start, end", [
    ("<main class='has-sidebar'>", "</main>"),
    ("<div class='content no-sidebar'>", "</div>"),
    ("<article class='post comments-open'>", "</article>"),
    ("<article class='post widget'>", "</article>"),
    ("<div class='widget blog'><article>", "</article></div>"),
    ("<main><div id=search><article>", "</article></div></main>"),
    ("<div class=banner><main>", "</main></div>"),
])
def test_names_of_wrappers_do_not_hide_the_article(spark, start, end):
    # Made-up page: blogs put comments and teasers into article elements, too.
    others = (f"<div class='comments-area'><ol class=comment-list><li><article class=comment-body><p>{PROSE}</article></ol></div>"
              f"<div class=related-posts><article><p>{PROSE}</article></div><div class='site-footer'><p>{PROSE}</div>")
    text = html_text.main_text(f"<nav><a>Home</a></nav>{start}<p>{PROSE * 2}</p><p>{PROSE * 3}</p>{end}{others}", html_text.train_tree(spark))
    assert text == " ".join([PROSE.strip()] * 5)


def test_several_long_notices_on_every_page_go(spark):
    notices = [f"Notice {i}: " + "all rights to the texts and pictures of this site are reserved by their owners. " * 3 for i in range(3)]
    pages = [(i, "\n".join([notices[0], f"Only page {i} says that the {i}th boat came in late.", *notices[1:]]), "a", "own") for i in range(200)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, line_site string, kept_lines string")
    found = line_dedup.drop_boilerplate(docs, site="line_site").collect()
    assert len(found) == 200 and all(r.text == f"Only page {r.doc_id} says that the {r.doc_id}th boat came in late." for r in found)
    assert {(r.dropped_lines, r.line_site, r.kept_lines) for r in found} == {(3, "a", "own")}


@pytest.mark.parametrize("tag", ["<p class=it's>", "<p data-x=5\">", "<p title = \"a > b\">", "<p title='>' id=a'b>", "<p \">"])
def test_stray_quotes_in_a_tag_lose_no_text(tag):
    blocks = html_text.text_blocks(f"<main>{tag}Don't stop here</p><p>it's next</p></main>")
    assert [b[0] for b in blocks] == ["Don't stop here", "it's next"]
