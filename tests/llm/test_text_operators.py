"""Text operators against the libraries they follow, and against plain Python on small made-up rows."""

import os
import random

import numpy as np
import pytest

from marketlens.llm import (
    benchmark_overlap,
    compression_quality,
    fuzzy_lines,
    license_blocks,
    piece_codec,
    secret_spans,
    shared_passages,
    shingle_join,
    token_counts,
    url_rules,
)

ODD = [None, "", " ", "\n\n", "a", "ünï  çödé 漢字 \U0001f600\n\tx\x1c\x85 y", "word " * 3000, "x" * 5000, "<|endoftext|> <s>", "a", "a"]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_token_counts_equal_the_library(texts):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    got = by_id(token_counts.count_tokens(texts(*ODD), path))
    assert [got[i].n_tokens for i in range(len(ODD))] == [len(library.encode(t or "", add_special_tokens=False)) for t in ODD]


def test_pieces_equal_the_library_and_decode(texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = by_id(piece_codec.encode_documents(texts(*ODD), path))
    assert [got[i].ids for i in range(len(ODD))] == [library.encode(t or "") for t in ODD]
    assert all(row.exact for row in piece_codec.round_trip(texts("a b", "ünï"), path).collect())


def test_benchmark_words_are_found_wherever_they_stand(spark, texts):
    item = prose(1, 14)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "two words"), (9, None)], "item_id long, text string")
    docs = texts("x " + " ".join(item[:12]).upper() + " y", " ".join(item[:9]), "one Two, words", None, "")
    got = by_id(benchmark_overlap.contamination(docs, benchmark))
    assert [(got[i].n_hit, got[i].items) for i in range(5)] == [(12, ["7"]), (0, []), (2, ["8"]), (0, []), (0, [])]
    assert [r.doc_id for r in benchmark_overlap.without_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [1, 3, 4]


def test_quality_measures_and_verdict(spark, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = texts("a b c d e f a b c d e", " ".join(prose(2, 80)), None, "x y\nx y\n\n#")
    got = by_id(compression_quality.judged(compression_quality.measure(docs), labels))
    assert [(got[i].n_words, got[i].n_repeat_words, got[i].n_dup_lines, got[i].kept) for i in range(4)] == [
        (11, 10, 0, False), (80, 0, 0, True), (0, 0, 0, False), (5, 0, 1, False)
    ]


def test_long_documents_get_limits_from_the_nearest_lengths(spark):
    good = [(i, 500, 10_000 if i < 40 else 50_000, 1.7 + i % 10 / 100) for i in range(41)]
    rows = [(i, n, 0, 0, 0, 0, size, ratio, ratio) for i, n, size, ratio in [*good, (90, 500, 50_000, 2.8), (91, 500, 50_000, 1.75)]]
    labels = spark.createDataFrame([(i, 1) for i in range(41)], "doc_id long, quality int")
    got = by_id(compression_quality.judged(spark.createDataFrame(rows, compression_quality.MEASURES), labels))
    assert [got[i].kept for i in (40, 90, 91)] == [True, False, True]


def test_near_duplicates_form_components(texts):
    base = prose(3, 120)
    near = base[:60] + ["changed"] + base[61:]
    got = by_id(shingle_join.near_duplicates(texts(" ".join(prose(4, 120)), " ".join(base), " ".join(near), " ".join(base), None, "", "a", "A")))
    assert [got[i].component_id for i in range(8)] == [0, 1, 1, 1, 4, 5, 6, 6]


def components(sets: dict[int, set], similar: int) -> dict[int, int]:
    """The smallest id that links lead to from each id, by comparing all pairs."""
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= similar * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def edited_copies(base: list[str], n: int, edits: range) -> list[str]:
    """Copies made up for these tests: words are replaced, removed or added at a few places."""
    rng, out = random.Random(21), []
    for i in range(n):
        words = list(base)
        for _ in range(rng.choice(edits)):
            at = rng.randrange(len(words))
            words[at : at + rng.choice([0, 1, 1])] = [f"w{rng.randrange(4)}"] if rng.random() < 0.7 else []
        out.append(" ".join(words))
    return out


def test_large_groups_of_near_copies_lose_no_link(texts):
    rows = edited_copies(prose(22, 60), 220, range(1, 6)) + edited_copies(prose(23, 9), 60, range(3)) + ["a b", "a b c", "", "a b"]
    sets = {}
    for i, text in enumerate(rows):
        words = text.split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    got = by_id(shingle_join.near_duplicates(texts(*rows), n_words=4, similar=85))
    assert {i: row.component_id for i, row in got.items()} == components(sets, 85)
    assert {i: row.n_shingles for i, row in got.items()} == {i: len(s) for i, s in sets.items()}


def test_large_groups_of_edited_copies_are_not_compared_pair_by_pair(texts, monkeypatch):
    compared_pairs = []
    link_groups = shingle_join.link_groups

    def watched(members, compared, similar, *others):
        def counted(pairs):
            compared_pairs.append(pairs.count())
            return compared(pairs)

        return link_groups(members, counted, similar, *others)

    monkeypatch.setattr(shingle_join, "link_groups", watched)
    rng, base, rows = random.Random(61), prose(60, 150), []
    for i in range(300):  # copies made up for this test: up to 8 words are replaced by words that no other copy has
        places = rng.sample(range(150), rng.randrange(1, 9))
        rows.append(" ".join(f"w{i}x{k}" if k in places else word for k, word in enumerate(base)))
    sets = {i: {tuple(words[k : k + 4]) for k in range(147)} for i, words in enumerate(map(str.split, rows))}
    got = by_id(shingle_join.near_duplicates(texts(*rows), n_words=4, similar=85))
    assert {i: row.component_id for i, row in got.items()} == components(sets, 85)
    assert 0 < sum(compared_pairs) < 4 * len(rows)


@pytest.mark.parametrize("similar", [50, 80, 85, 99])
def test_similar_sets_share_enough_first_shingles(similar):
    rng = np.random.default_rng(similar)
    common = rng.integers(0, 5, shingle_join.CLASSES)
    for size in [*range(1, 40), 300, 1000]:
        union = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        apart = rng.permutation(size)[: size * (100 - similar) // 100]
        for cut in {0, len(apart) // 2, len(apart)} if len(apart) else ():
            one, other = (shingle_join.first_shingles(np.delete(union, part), common, similar) for part in (apart[:cut], apart[cut:]))
            assert len(np.intersect1d(one, other)) >= shingle_join.least_shared(similar)


def test_documents_with_a_common_half_are_not_compared(texts, monkeypatch):
    candidates = []
    link_groups = shingle_join.link_groups

    def watched(members, compared, similar, *others):
        candidates.extend(rows.count() for rows in (members, *others))
        return link_groups(members, compared, similar, *others)

    monkeypatch.setattr(shingle_join, "link_groups", watched)
    common = " ".join(prose(50, 150))
    got = by_id(shingle_join.near_duplicates(texts(*(f"{common} {' '.join(prose(100 + i, 150))}" for i in range(60)))))
    assert all(row.component_id == i for i, row in got.items())
    assert not any(candidates)


def test_large_groups_of_near_lines_lose_no_link(texts):
    rows = edited_copies(prose(24, 14), 250, range(1, 4)) + ["short", "short", "x"]
    sets = {i: {line[k : k + 8] for k in range(max(1, len(line) - 7))} for i, line in enumerate(rows)}
    first = components(sets, fuzzy_lines.SIMILAR)
    kept = {row.doc_id for row in fuzzy_lines.without_repeated_lines(texts(*rows)).collect()}
    assert kept == {i for i, low in first.items() if i == low}


def test_first_of_similar_lines_stays(texts):
    line = " ".join(prose(5, 20))
    docs = texts(f"{line}\nkeep", f"other\n{line}.\n", line, None, "")
    got = {r.doc_id: r.text for r in fuzzy_lines.without_repeated_lines(docs).collect()}
    assert got == {0: f"{line}\nkeep", 1: "other\n", 3: None, 4: ""}


def test_shared_passages_are_located(texts):
    passage = prose(6, 60)
    docs = texts(" ".join(prose(7, 30) + passage), " ".join(passage + prose(8, 90)), " ".join(prose(9, 200)), None)
    got = sorted((r.doc_id, r.start, r.n_words, r.other_doc) for r in shared_passages.shared_passages(docs).collect())
    assert got == [(0, 30, 60, 1), (1, 0, 60, 0)]


def test_passages_with_inserted_words_are_shared(texts):
    passage = prose(10, 960)
    # a copy made up for this test, with one more word after every 48
    copy = [word for i in range(0, 960, 48) for word in [*passage[i : i + 48], f"more{i}"]]
    docs = texts(" ".join(prose(11, 20) + passage), " ".join(copy + prose(12, 30)))
    got = sorted((r.doc_id, r.start, r.n_words, r.other_doc, r.other_start) for r in shared_passages.shared_passages(docs).collect())
    assert got == [(0, 20, 960, 1, 0), (1, 0, 979, 0, 20)]


def test_every_edited_copy_of_a_passage_finds_the_original(texts):
    # copies made up for this test: one word of each is replaced, and the original is in the middle
    passage, rng, rows = prose(13, 50), random.Random(14), []
    for i in range(120):
        at = rng.randrange(5, 45)
        copy = passage if i == 60 else [*passage[:at], f"other{i}", *passage[at + 1 :]]
        rows.append(" ".join(prose(100 + i, 20) + copy + prose(300 + i, 20)))
    docs = texts(*rows)
    anchors = docs.select("doc_id", "text").mapInArrow(shared_passages._anchors, "key bigint, wide bigint, doc_id bigint, at bigint")
    keys = anchors.where("doc_id = 60").select("key").distinct()
    meet = {r.doc_id for r in anchors.join(keys, "key").select("doc_id").distinct().collect()}
    assert len(meet) > 60
    assert meet <= {r.doc_id for r in shared_passages.shared_passages(docs).collect()}


def test_passages_are_whole_where_texts_meet_at_another_shift():
    # the beginnings agree, but the places at which these texts meet are not opposite each other
    words = np.arange(1, 61, dtype=np.uint64)
    assert shared_passages.passages_of_pair(words, words.copy(), [(3, 0)]) == {(0, 60, 0, 60)}


def test_repeated_words_have_few_places_and_are_still_covered(texts):
    docs = texts("turn " * 3000, "turn " * 400, " ".join(prose(15, 80)))
    anchors = docs.select("doc_id", "text").mapInArrow(shared_passages._anchors, "key bigint, wide bigint, doc_id bigint, at bigint")
    assert anchors.where("doc_id < 2").count() < 3400 / 4
    covered = {0: set(), 1: set()}
    for r in shared_passages.shared_passages(docs).collect():
        covered[r.doc_id].update(range(r.start, r.start + r.n_words))
    assert covered == {0: set(range(3000)), 1: set(range(400))}


def test_licenses_by_name_and_by_notice(texts):
    got = by_id(license_blocks.scan_licenses(texts("the MIT-License", "Released under the MIT License.\nAll rights reserved", None)))
    assert [(got[i].n_base, got[i].first_word, got[i].labels) for i in range(3)] == [
        (1, 1, "mit"), (1, 3, "all-rights-reserved,mit"), (0, None, "")
    ]


def test_scattered_words_are_no_notice(texts):
    def among(words: str) -> str:
        return " ".join(word for i, part in enumerate(words.split()) for word in [*prose(30 + i, 9), part])

    rows = [among("all rights reserved"), among("released under the mit license"), among("all rights reserved").replace(" ", "\n"), "All rights  reserved"]
    got = by_id(license_blocks.scan_licenses(texts(*rows)))
    assert [(got[i].labels, got[i].score) for i in range(4)] == [("", 0.0), ("", 0.0), ("", 0.0), ("all-rights-reserved", 1.0)]


def test_wrapped_notices_are_found(texts):
    import textwrap

    labels = ["bsd", "gpl", "isc", "mit"]
    longest = [max((n for at, n in license_blocks.NOTICES if at == label), key=len) for label in labels]
    rows = ["\n".join(f" * {line}" for line in textwrap.wrap(" ".join(prose(16, 33)) + " " + n, 70)) for n in longest]
    got = by_id(license_blocks.scan_licenses(texts(*rows)))
    assert [(got[i].labels, got[i].score) for i in range(4)] == [(label, 1.0) for label in labels]


def test_secrets_have_exact_places(texts):
    # the credentials are made up for this test
    text = "\U0001f600 token: short secret = 'abcdefgh12' " + "0f" * 16
    got = by_id(secret_spans.scan_secrets(texts(text, None)))
    assert [(s.kind, text[s.start : s.end]) for s in got[0].base] == [("assign", "secret = 'abcdefgh12"), ("hex", "0f" * 16)]
    assert got[1].spans == []


@pytest.mark.parametrize("url, verdict", [
    ("http://a.example.NET/en/1", ("example.net/en/", "allow")), ("http://a.example.net/fr/1", ("net/", "block")),
    ("http://net", (None, "allow")), ("no url", (None, "allow")), (None, (None, "allow")),
])
def test_longest_listed_rule_wins(spark, url, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = url_rules.judge_urls(pages, spark.createDataFrame([("http://b.org/x", True)], "url string, bad boolean")).first()
    assert (row.rule, row.verdict) == verdict


@pytest.mark.parametrize("find", [
    shingle_join.near_duplicates, fuzzy_lines.without_repeated_lines, shared_passages.shared_passages,
    license_blocks.scan_licenses, secret_spans.scan_secrets, compression_quality.measure,
])
def test_empty_tables_give_no_rows(texts, find):
    assert find(texts("a").limit(0)).count() == 0


def test_line_deduplication_leaves_columns_of_any_name(spark):
    line = " ".join(prose(11, 12))
    rows = [(1, line, 5, "a"), (2, f"{line}\nother words here", 6, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _repeated_doc long, _doc string")
    got = sorted(map(tuple, fuzzy_lines.without_repeated_lines(docs).collect()))
    assert got == [(1, line, 5, "a"), (2, "other words here", 6, "b")]
