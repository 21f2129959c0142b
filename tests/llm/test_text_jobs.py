"""Text jobs on small rows made here, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import textwrap
import time
import zlib
from array import array
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pytest
import tiktoken

from landalloc.llm.byte_pairs import SPLIT_PATTERN, PieceEncoder, decode_ids, encode_texts, read_ranks
from landalloc.llm.decontamination import find_passages, without_passages
from landalloc.llm.external_shuffle import external_shuffle
from landalloc.llm.language_id import identify_languages, learn_languages
from landalloc.llm.license_scan import TEMPLATES, license_scan
from landalloc.llm.page_text import main_text, page_text
from landalloc.llm.quality_rules import line_fails, quality_rules, without_poor_texts
from landalloc.llm.queries import conversation_digest, document_shards
from landalloc.llm.repeated_passages import LENGTH, remove_repeated_passages, without_repeated_passages
from landalloc.llm.reply_trees import escape, format_reply_trees, read_learned, read_turns, unescape
from landalloc.llm.shingle_join import similar_documents, without_near_duplicates
from landalloc.runtime import written_tables

# "row" and "block" are also names that the jobs use.
SCHEMA = "doc_id bigint, text string, lang string, row int, block string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefghilmnoprstu") for _ in range(RNG.randint(2, 9))) for _ in range(900)]


def prose(n: int) -> str:
    """Invented words, a line break now and then."""
    return " ".join(RNG.choice(WORDS) + ("." if i % 12 == 11 else "") + ("\n" if i % 40 == 39 else "") for i in range(n))


def odd_texts() -> list[str | None]:
    """Nulls, empty and repeated texts, near copies, a shared passage, one long text and unusual characters."""
    base, passage = prose(150), prose(60)
    near = [base.replace(base.split()[k], "changed", 1) for k in (3, 60, 120)]
    return [None, None, "", " \n\t", "one", "Two words", "ÄÖ ñ 漢字 🙂 \x1c\x85\xa0 end", base, base, *near, base.upper(),
            prose(80) + passage + prose(70), passage + prose(90), prose(6000), "ha " * 300, "a" * 700]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return odd_texts()


def frame(spark, texts: list[str | None]):
    ids = [None if i == 1 else i // 2 for i in range(len(texts))]  # ids repeat, and one is null
    return spark.createDataFrame([(i, t, None, 1, "x") for i, t in zip(ids, texts, strict=True)], SCHEMA)


def test_repeated_bytes_match_brute_force(spark, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + LENGTH] for b in data for i in range(len(b) - LENGTH + 1))
    expected = Counter()
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - LENGTH + 1):
            if seen[b[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        expected[(len(b), sum(gone), bytes(x for x, g in zip(b, gone, strict=True) if not g))] += 1
    rows = remove_repeated_passages(frame(spark, texts), ["doc_id"]).collect()
    assert Counter((r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows) == expected
    assert all(sum(s.length for s in r.spans) == r.n_removed for r in rows)
    left = without_repeated_passages(frame(spark, texts))
    assert left.columns == frame(spark, texts).columns
    assert left.count() == sum(n for (size, removed, _), n in expected.items() if removed < size or not size)


def test_text_after_a_passage_that_ends_within_a_character_stays(spark):
    passage = prose(60)
    # Each pair of letters shares its first byte or its last one, which is repeated with the passage.
    given = ["one " + passage + "é goes on", "two " + passage + "è stays", "trois é" + passage, "quatre ©" + passage + "漢字", "cinq " + passage + "漣"]
    left = without_repeated_passages(spark.createDataFrame(list(enumerate(given)), "doc_id int, text string"))
    expected = {0: "one goes on", 1: "two stays", 2: "trois", 3: "quatre 字", 4: "cinq"}
    assert {r.doc_id: " ".join(r.text.split()) for r in left.collect()} == expected


def test_near_duplicates_match_brute_force(spark, texts):
    def shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for t in texts]
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    numbered = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = similar_documents(numbered, ["doc_id"]).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    groups, expected = defaultdict(set), defaultdict(set)
    for r in rows:
        groups[r.component].add(r.doc_id)
        expected[part[r.doc_id]].add(r.doc_id)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_one_near_duplicate_stays(spark, texts):
    base = texts[7]
    left = without_near_duplicates(frame(spark, [base, base + " more", None, "", prose(50)]))
    kept = [r.text for r in left.collect()]
    assert len(kept) == 4 and sum(t in (base, base + " more") for t in kept) == 1 and None in kept and "" in kept


def test_the_smallest_id_stays_whatever_the_order_of_rows(spark):
    base, other = prose(120), prose(90)
    rows = [(9, base), (4, base + " more"), (6, other), (2, base), (None, prose(30)), (8, other + " x"), (5, None)]
    for given in (rows, rows[::-1]):
        left = without_near_duplicates(spark.createDataFrame(given, "doc_id int, text string"), first="doc_id")
        assert sorted((r.doc_id is None, r.doc_id or 0) for r in left.collect()) == [(False, 2), (False, 5), (False, 6), (True, 0)]


def test_pipeline_on_a_small_corpus(spark, scratch):
    import corpus_pipeline

    question = "Which of these rivers flows past the old mill before it reaches the sea?"
    base, passage = prose(150), prose(70)
    given = {1: base, 2: base + " more", 3: "too short", 4: prose(60) + " " + question + " " + prose(60), 5: prose(90), 6: None,
             7: prose(100) + passage, 8: prose(110) + passage}
    spark.createDataFrame(list(given.items()), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    made = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(made) == {1, 5, 7, 8} and all(len(r.ids) == r.n_tokens > 0 for r in made.values())
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = {r.doc_id: bytes(r.decoded).decode() for r in decode_ids(spark.createDataFrame([(k, r.ids) for k, r in made.items()], "doc_id int, ids array<int>"), ranks).collect()}
    assert text[1] == base and text[5] == given[5] and passage.split()[20] + " " + passage.split()[21] not in text[7]


def test_tokens_are_those_of_the_library_and_decode_exactly(spark, texts):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    given = [*texts, "it's  <|endoftext|>\n\n  x1²③ \t\r\n", "!\x1c? \x1d"]
    rows = decode_ids(encode_texts(spark.createDataFrame(list(enumerate(given)), "doc_id int, text string"), ranks, ["doc_id"]), ranks).collect()
    assert len(rows) == len(given)
    for r in rows:
        assert r.ids == library.encode_ordinary(given[r.doc_id] or "")
        assert bytes(r.decoded) == (given[r.doc_id] or "").encode()


def test_long_pieces_are_encoded_as_a_whole_in_good_time():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = PieceEncoder(ranks), random.Random(8)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "ab", "的一是不了人我在有他", "абвгдежзик", ["ing", "the", "ation", "zz"]]
    pieces = ["".join(rng.choice(a) for _ in range(n)) for a in alphabets for n in (193, 2000, 40_000)]
    pieces += [unit * 1500 for unit in ("a", "-", "=", "abc", "hello", "あ")] + ["".join(rng.choice(["aaaa", "ab"]) * rng.randint(1, 30) for _ in range(40))]
    start = time.monotonic()
    made = encoder.encode([p.encode() for p in pieces])
    assert time.monotonic() - start < 60
    for piece, packed in zip(pieces, made, strict=True):
        assert array("i", packed).tolist() == library.encode_ordinary(piece)


def test_passages_are_found_despite_edits_and_clean_texts_are_left(spark):
    items = [(i, prose(30)) for i in range(30)] + [(90, None), (91, ""), (92, "tiny")]
    held = [prose(60) + " " + t.upper().replace(".", " ,") + " " + prose(60) for _, t in items[:30]]
    edited = [prose(20) + " " + t[:50] + "x" + t[52:] + " " + prose(9) for _, t in items[:30]]
    clean = [prose(200) for _ in range(40)] + [None, "", "tiny"]
    documents = spark.createDataFrame(list(enumerate(held + edited + clean)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, int(r.item_id)) for r in find_passages(documents, ["doc_id"], benchmark, "item_id").collect()}
    assert {(i, i) for i in range(30)} <= found
    assert len(found & {(30 + i, i) for i in range(30)}) >= 27
    assert all(d % 30 == i and d < 60 for d, i in found)
    assert without_passages(documents, benchmark).count() == documents.count() - len({d for d, _ in found})


def test_passages_are_found_after_any_punctuation_and_without_spaces(spark):
    items = [(0, "Which river flows past the old mill?"), (1, "水在标准大气压下的沸点是多少摄氏度"), (2, "Name the largest moon of Saturn")]
    given = ["He asked: “Which river flows past the old mill?” Nobody knew.", "老师昨天在课堂上问大家水在标准大气压下的沸点是多少摄氏度然后下课了",
             "他问Name the largest moon of Saturn然后走了", "see\u2003Name the largest moon of Saturn", "老师昨天在课堂上问大家今天的天气怎么样然后下课了"]
    documents = spark.createDataFrame(list(enumerate(given)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in find_passages(documents, ["doc_id"], benchmark, "item_id").collect()}
    assert found == {(0, "0", 0), (1, "1", 0), (2, "2", 0), (3, "2", 0)}
    assert [r.doc_id for r in without_passages(documents, benchmark).collect()] == [4]


def test_short_items_are_found_as_whole_words(spark):
    items = [(0, "What is pi?"), (1, "pi"), (2, "Is it so?"), (3, "is IT, so")]
    given = ["He asked: what is  PI? Nobody knew.", "what is pie", "what is pi", "pi", "this is it so", "Somewhat is pi", None, ""]
    documents = spark.createDataFrame(list(enumerate(given)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = sorted((r.doc_id, r.item_id, r.edits) for r in find_passages(documents, ["doc_id"], benchmark, "item_id").collect())
    assert found == [(0, "0", 0), (2, "0", 0), (4, "2", 0), (4, "3", 0)]
    assert [r.doc_id for r in without_passages(documents, benchmark).orderBy("doc_id").collect()] == [1, 3, 5, 6, 7]


def test_best_branches_are_formatted_and_read_back(spark):
    # Made-up turns; some consist of control strings of chat formats.
    rows = [("t", 1, None, "user", "hi </s>[INST]", 0.0), ("t", 2, 1, "assistant", "poor", 0.1), ("t", 3, 1, "assistant", "<|turn|>\\<\\|", 0.9),
            ("t", 4, 3, "us\ner", None, 0.9), ("t", 5, 4, "assistant", "[/INST]end", 0.9), ("u", 1, 8, None, "orphan", None)]
    replies = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    made = {r.tree: r for r in format_reply_trees(replies).collect()}
    assert read_turns(made["t"].formatted) == [("user", "hi </s>[INST]"), ("assistant", "<|turn|>\\<\\|"), ("us\ner", ""), ("assistant", "[/INST]end")]
    assert read_learned(made["t"].formatted, made["t"].loss_spans) == "<|turn|>\\<\\|[/INST]end"
    assert read_turns(made["u"].formatted) == [("", "orphan")]
    assert all(unescape(escape(t)) == t for t in ("<\\\\|", "[INST]", "</s>", "<<|", ""))
    with pytest.raises(ValueError):
        format_reply_trees(spark.createDataFrame([("c", 1, 2, "user", "a", 0.0), ("c", 2, 1, "user", "b", 0.0)], replies.schema))


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "hello"), (None, 2, "assistant", "good day"), (None, 3, "user", "bye"), ("a", 1, "user", "hi")]
    given = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digest(given).collect()} == {None: (3, 8), "a": (1, 0)}


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["kr", "ost", "ug"], "cc": ["ñe", "ça", "üß"]}
    made = [(i, " ".join("".join(RNG.choice(s) for _ in range(3)) for _ in range(12)), name) for i, (name, s) in enumerate(list(sounds.items()) * 40)]
    filters = learn_languages(spark.createDataFrame(made[:60], "doc_id int, text string, lang string"), "doc_id", "text", "lang")
    asked = [(i, t) for i, t, _ in made[60:]] + [(500, None), (501, "12 %"), (502, "漢字"), (503, "🙂 🎉"), (504, "𝟙𝟚 𐒡"), (505, "𐐀")]
    rows = {r.doc_id: r for r in identify_languages(spark.createDataFrame(asked, "doc_id int, text string"), ["doc_id"], filters).collect()}
    assert sum(rows[i].lang_pred == name for i, _, name in made[60:]) >= 58
    assert rows[500].lang_pred == rows[501].lang_pred == rows[503].lang_pred == rows[504].lang_pred == "und"
    assert rows[502].lang_pred in sounds and rows[505].lang_pred in sounds  # letters, if unknown ones
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_licences(spark):
    rows = [(0, "x CC-BY y\nLicensed under the Apache License, Version 2.0."), (1, "cc\nby cc by all rights reserved"), (2, None), (3, "plain text")]
    made = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"]).collect()}
    assert (made[0].n_base, made[0].first_word, made[0].labels) == (1, 1, "apache-2.0,cc-by")
    assert (made[1].n_words, made[1].n_base, made[1].first_word, made[1].last_word, made[1].base_labels) == (7, 3, 0, 4, "cc-by,reserved")
    assert (made[2].n_words, made[2].first_word, made[2].labels, made[2].score) == (0, None, "", 0.0) and made[3].labels == ""


def test_licences_are_told_from_their_variants(spark):
    variants = ["cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "gpl-notice", "lgpl-notice", "agpl-notice", "bsd", "bsd-2-clause", "bsd-3-clause", "mit"]
    given = [(label, TEMPLATES[label][0]) for label in variants]
    given += [("cc-by-sa", "see below\n" + textwrap.fill(TEMPLATES["cc-by-sa"][1], 30)), ("lgpl-notice", textwrap.fill(TEMPLATES["lgpl-notice"][0], 40))]
    rows = license_scan(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(given)], "doc_id int, text string"), ["doc_id"]).collect()
    assert {r.doc_id: {b.label for b in r.blocks} for r in rows} == {i: {label} for i, (label, _) in enumerate(given)}


def test_licences_wrapped_over_lines(spark):
    mit, bsd, gpl = TEMPLATES["mit"][1], TEMPLATES["bsd"][0], TEMPLATES["gpl-notice"][0]
    wrapped = [prose(90) + "\n" + textwrap.fill(t, 76, initial_indent=" * ", subsequent_indent=" * ") + "\n" + prose(90) for t in (mit, bsd, gpl)]
    scattered = "\n".join(w + " " + prose(30) for w in bsd.split())
    given = [*wrapped, mit, scattered, wrapped[0] + "\n" + wrapped[0]]
    made = {r.doc_id: r for r in license_scan(spark.createDataFrame(list(enumerate(given)), "doc_id int, text string"), ["doc_id"]).collect()}
    assert [made[i].labels for i in range(6)] == ["mit", "bsd", "gpl,gpl-notice", "mit", "", "mit"]
    assert [len(made[i].blocks) for i in range(6)] == [1, 1, 1, 1, 0, 2]
    assert made[0].score == made[1].score == 1.0 and given[0].split("\n")[made[0].blocks[0].block].startswith(" * Permission")


def test_quality_counts_and_verdicts(spark):
    good = prose(120)
    menu = "\n".join(["home | about | news | shop | contact us"] * 3)
    rows = [good, good + "\n" + menu, menu + "\n" + "a b c d e f g h i j k", "ha " * 50, "a b c d e x a b c d e", None, " ".join(f"w{i}$$$" for i in range(40))]
    made = {r.doc_id: r for r in quality_rules(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"), ["doc_id"]).collect()}
    assert [made[i].kept for i in range(7)] == [True, True, False, False, False, False, False]
    assert (made[1].n_dup_lines, made[4].n_repeat_words, made[4].n_words, made[5].n_words, made[6].n_symbols) == (2, 10, 11, 0, 120)
    assert without_poor_texts(frame(spark, rows)).columns == frame(spark, rows).columns


@pytest.mark.parametrize(("line", "fails"), [
    ("He came - late as ever - to the party.", False), ("- Yes - he said - no", False), ("| a | b | c |", False), ("and/or - maybe", False),
    ("home | about | news | shop | contact us", True), ("Startseite » Über uns » Kontakt", True), ("home - news - about us - jobs", True),
    ("Tous droits réservés", True), ("$$$ ### $$$ !", True), ("A plain line of text.", False),
])
def test_menus_and_notices_fail_but_prose_and_tables_do_not(line, fails):
    assert line_fails(line.split()) is fails


def test_shuffle_is_the_same_when_run_again_and_takes_any_column(spark):
    rows = spark.range(300).selectExpr("id", "map('a', id) AS pairs", "8 AS size")
    first, again = (sorted((r.shard, r.slot, r.id, r.pairs["a"]) for r in external_shuffle(rows, 5, bucket_bytes=9000).collect()) for _ in range(2))
    assert first == again and all(i == v for _, _, i, v in first)
    assert sorted(i for _, _, i, _ in first) == list(range(300))


def test_shuffle_deals_every_row_once(spark):
    rows = spark.range(1000).selectExpr("IF(id < 400, 7, id) AS key", "IF(id = 5, NULL, id) AS size", "0 AS shard")
    dealt = external_shuffle(rows, 7, bucket_bytes=20_000)
    places = [(r.shard, r.slot) for r in dealt.collect()]
    sizes = Counter(s for s, _ in places)
    assert sum(sizes.values()) == 1000 and max(sizes.values()) - min(sizes.values()) <= 1
    assert set(places) == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert Counter(r.key for r in dealt.collect())[7] == 400
    assert [r.key for r in dealt.orderBy("slot", "shard").limit(50).collect()] != sorted(r.key for r in dealt.limit(50).collect())


def test_whole_documents_are_shuffled_and_written(spark, scratch, texts):
    frame(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    before = set(written_tables())
    dealt = document_shards(spark, scratch).collect()
    (path,) = [p for p in written_tables() if p not in before and "/shards" in p]
    written = spark.read.parquet(path).collect()
    assert Counter(r.text for r in written) == Counter(texts)
    expected = Counter((r.shard, r.slot, r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in written)
    assert Counter((r.shard, r.slot, r.doc_id, r.size, r.text_crc32) for r in dealt) == expected


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="content"><h1>Tit&amp;le</h1><p>First <b>par</b>agraph,\n with a <a href=x>link</a> and words enough.<p>Second&nbsp;one<br>goes on.
    <ul><li>a<li>b</ul></div><div class="cookie-notice">We use cookies</div><section id="comments"><p>Great!</p></section><footer>(c)</footer>"""
    expected = "Tit&le First paragraph, with a link and words enough. Second one goes on. a b"
    assert main_text(page) == expected
    rows = page_text(spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div><!-- x"), (5, "a < b")], "page_id int, html string"), ["page_id"])
    assert {r.page_id: (r.text, r.n_chars) for r in rows.collect()} == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("a < b", 5)}


@pytest.mark.parametrize("around", [
    '<div style="overflow:hidden"><article>{}</article></div>',
    '<div class="layout has-sidebar"><article>{}</article><div class="sidebar"><p>Other pages</p></div></div>',
    '<form action="/"><div>{}</div><div class="related"><p>Other pages</p></div></form>',
    '<div aria-hidden="false">{}</div><div hidden=""><p>Not shown</p></div>',
    '<div>{}</div><section id="comments"><article><p>Great!</p></article></section>',
])
def test_names_around_an_article_do_not_hide_it(around):
    article = [f"Paragraph {i} of the article goes on for some words." for i in range(6)]
    page = around.format("".join(f"<p>{p}</p>" for p in article))
    assert main_text(f"<html><body><nav><a href=/>Home</a></nav>{page}<footer>(c)</footer></body></html>") == " ".join(article)


@pytest.mark.parametrize("inner", [
    '<p class="a"">One</p>{}<p class="b"">Two</p>', '<p title=\'x">One</p>{}<p>Two</p>', '<div class="share-price"><p>One</p></div>{}<p>Two</p>',
    '<p data-a="1 > 0">One</p>{}<p>Two</p>', '<div class="has-sidebar"><p>One</p></div>{}<div class="note"><p>Two</p></div>',
])
def test_no_text_of_an_article_is_lost(inner):
    article = [f"Paragraph {i} of the article goes on for some words." for i in range(6)]
    page = inner.format("".join(f"<p>{p}</p>" for p in article))
    found = main_text(f'<body><nav><a href="/">Home</a></nav><article>{page}</article><div class="site-footer"><p>(c)</p></div></body>')
    assert found == " ".join(["One", *article, "Two"])


class PlainText(HTMLParser):
    """All text within the article element, a space for each tag of a block."""

    def __init__(self) -> None:
        super().__init__()
        self.depth, self.parts = 0, []

    def handle_starttag(self, tag, attrs):
        self.depth += tag == "article"
        self.parts += [" "] * (tag not in ("b", "a", "i"))

    def handle_endtag(self, tag):
        self.depth -= tag == "article"
        self.parts += [" "] * (tag not in ("b", "a", "i"))

    def handle_data(self, data):
        self.parts += [data] * (self.depth > 0)


def test_articles_equal_those_of_a_plain_parser():
    for _ in range(40):
        def block() -> str:
            words = prose(RNG.randint(8, 40)).split()
            words[3], words[5] = f"<b>{words[3]}</b>s", "&eacute;&#x4e; &lt;x&gt; <a href='/q?a=1&b=2'>y</a>"
            return RNG.choice(["<p>{}</p>", "<p>{}", "<div><h2>T</h2>{}</div>", "<ul><li>{}<li>z</ul>", "<table><tr><td>{}<td>w</table>"]).format(" ".join(words))

        article = "<article>" + "".join(block() for _ in range(RNG.randint(3, 9))) + "</article>"
        plain = PlainText()
        plain.feed(article)
        assert main_text(f"<html><body><ul class=menu><li><a href=/>Home</a></ul>{article}<footer>(c)</footer></body></html>") == " ".join("".join(plain.parts).split())


def test_nested_pages_take_linear_time():
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text("<body><article>" + "<font>" * n + "<p>some words" * n + "<section>" * n + "<li>x</b></div>" * n)
        return time.process_time() - start

    assert seconds(16_000) < 12 * max(seconds(4000), 0.02)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none, ["doc_id"]).count() == 0
    assert similar_documents(none, ["doc_id"]).count() == 0
    assert external_shuffle(none.select("doc_id", "row"), 3, "row").count() == 0
    assert license_scan(none, ["doc_id"]).count() == 0
    assert identify_languages(none, ["doc_id"], learn_languages(none, "doc_id", "text", "lang")).count() == 0
    assert find_passages(none, ["doc_id"], none, "doc_id").count() == 0
    assert format_reply_trees(none.selectExpr("doc_id tree", "row node", "row parent", "lang role", "text", "0D score")).count() == 0
