"""The corpus operators against brute force, on small invented texts with odd rows among them."""

from __future__ import annotations

import glob
import os
import random
import time
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tankflow.llm import (
    html_wrapper,
    language_id,
    metric_tree,
    ngram_join,
    packing,
    repeated_phrases,
    repetition_rules,
    sentencepiece_codec,
    token_counts,
    token_store,
)
from tankflow.llm.encoding import WordEncoder, pack_ids
from tankflow.llm.perfect_hash import PerfectHash

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS, PIECES = (
    os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, count: int = 60) -> list[str]:
    """Made-up texts: random words, edited copies, a shared passage, and odd cases."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(200)]
    passage = " ".join(pick.choices(words, k=20))
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 90))) for _ in range(count)]
    for k in range(count):
        copy = texts[pick.randrange(count)].split(" ")
        for _ in range(pick.randint(0, 4)):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(" ".join(copy))
    texts += [f"{text} {passage}\n{text[:40]}" for text in texts[:20]]
    odd = ["", " ", "a", "A b", "a  B\t\nc d", "x " * 40, "Don't it's  we'LL <|endoftext|> a\x1cb", "日本語。 ok 😀", "..., 12 3"]
    return texts + odd


@pytest.fixture(scope="module")
def documents(spark):
    """Ids in random order, one null text, and a column with a name that operators use."""
    texts = [*invented(1), None]
    ids = random.Random(2).sample(range(1000), len(texts))
    rows = [(i, text, "x") for i, text in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string").repartition(3), dict(zip(ids, texts))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_encoder_equals_library(path):
    encoder = WordEncoder(path, memo_bytes=20_000)
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "a", "B", ".", ",", "é", "'s", "1", "<|endoftext|>", "　", "İ", "word"]
    texts = invented(4) + ["".join(pick.choices(parts, k=pick.randint(1, 20))) for _ in range(2000)]
    for text in texts:
        assert encoder.encode(text) == pack_ids(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_marks_behind_words_do_not_slow_the_encoder(path):
    encoder = WordEncoder(path, memo_bytes=20_000)
    pick = random.Random(5)
    marks = [*"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~", "<|", "|>", ""]
    words = [
        "".join([pick.choice(["Word", "été", "endoftext"]), *pick.choices(marks, k=pick.randint(0, 4)), pick.choice(["", "\n", "\nnext?!"])])
        for _ in range(3000)
    ]
    text, whole = " ".join(words), []
    expected = pack_ids(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
    encode = encoder._whole
    encoder._whole = lambda part: whole.append(part) or encode(part)
    assert encoder.encode(text) == expected
    assert whole == words[:1]


def test_chunked_counts_equal_whole():
    tokenizer = Tokenizer.from_file(BYTES)
    pick = random.Random(6)
    unspaced = ["".join(pick.choices("天地人。，\nab1's.²!?", k=300)) for _ in range(20)]
    for text in [*invented(5), "a" * 500, " " * 100 + "b", *unspaced]:
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        for chunk, overlap in ((10, 3), (50, 9)):
            assert token_counts.count_by_chunks(tokenizer, text, chunk, overlap) == whole


def test_long_texts_without_spaces_take_no_longer_a_character():
    tokenizer, times = Tokenizer.from_file(BYTES), []
    for sentences in (2_000, 16_000):
        text = "天地玄黄宇宙洪荒日月盈昃，辰宿列张。" * sentences
        start = time.process_time()
        token_counts.count_by_chunks(tokenizer, text, 4096, 256)
        times.append((time.process_time() - start) / sentences)
    assert times[1] < 3 * times[0]


def test_token_counts(documents, empty):
    frame, texts = documents
    tokenizer, found = Tokenizer.from_file(BYTES), by_id(token_counts.token_counts(frame, BYTES, limit=20))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        count = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        row = found[i]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), count, count > 20)
    assert token_counts.token_counts(empty, BYTES).count() == 0


def test_token_store_round_trip(spark, documents, empty, scratch):
    frame, texts = documents
    token_store.write_store(frame, f"{scratch}/store", BYTES)
    tokenizer, found, start = Tokenizer.from_file(BYTES), by_id(token_store.read_store(spark, f"{scratch}/store")), 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, bytes(found[i].ids)) == (start, pack_ids(ids))
        start += len(ids)
    twice = spark.createDataFrame([(1, "a"), (1, "b c"), (2, None)], "doc_id long, text string")
    token_store.write_store(twice, f"{scratch}/twice", BYTES)
    assert token_store.read_store(spark, f"{scratch}/twice").count() == 3
    token_store.write_store(empty, f"{scratch}/empty", BYTES)
    assert token_store.read_store(spark, f"{scratch}/empty").count() == 0


def test_token_store_remembers_the_words_of_a_large_vocabulary():
    memo, encoded = WordEncoder(BYTES, token_store.MEMO_BYTES).words, []
    memo.encode = lambda word: encoded.append(word) or b""
    for _ in range(2):
        for number in range(300_000):
            memo[str(number)]
    assert len(encoded) == 300_000


def test_token_store_lookup_reads_only_wanted_shards(spark, scratch):
    rows = [(2 * i, f"text number {i} of the store") for i in range(300)] + [(40, "a copy of the id")]
    path = f"{scratch}/lookup"
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, text string"), path, BYTES, shard_ids=20)
    files = [pq.ParquetFile(file).metadata for file in glob.glob(f"{path}/shards/*.parquet")]
    assert sum(one.num_row_groups for one in files) == sum(one.num_rows for one in files) > len(files)
    everything = sorted(map(tuple, token_store.read_store(spark, path).collect()))
    found = sorted(map(tuple, token_store.find_documents(spark, path, [40, 598, 41, -7, 10**9]).collect()))
    assert found == [row for row in everything if row[0] in (40, 598)] and len(found) == 3
    assert token_store.find_documents(spark, path, []).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(10**15), 10**15, 5000))
    index = PerfectHash.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys + 10**16) >= 0).mean() < 0.001


def test_sentencepiece_parity(documents, empty):
    frame, texts = documents
    library = SentencePieceProcessor(model_file=PIECES)
    for i, row in by_id(sentencepiece_codec.sentencepiece_ids(frame, PIECES)).items():
        ids = library.encode(texts[i] or "")
        assert (bytes(row.ids), row.decoded, row.mismatches) == (pack_ids(ids), library.decode(ids), 0)
    assert sentencepiece_codec.sentencepiece_ids(empty, PIECES).count() == 0


def test_every_text_reports_its_own_mismatches():
    class Other:
        """Encodes one word unlike the model."""

        def encode(self, parts, num_threads):
            return [[1] if part == "odd" else ids for part, ids in zip(parts, library.encode(parts))]

    library, codec = SentencePieceProcessor(model_file=PIECES), sentencepiece_codec.Codec(PIECES)
    codec.check = Other()
    assert codec.encode(["an odd odd word", "a word", None])[1] == [2, 0, 0]
    assert codec.encode(["odd"]) == ([pack_ids(library.encode("odd"))], [1])


def test_packing_covers_every_token_without_padding(documents, empty):
    frame, texts = documents
    tokenizer = Tokenizer.from_file(WORDS)
    rows = packing.pack_documents(frame, WORDS, window=64, block_tokens=2000).collect()
    sequences: dict[int, list] = {}
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = pack_ids([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        assert b"".join(bytes(r.ids) for r in pieces) == ids
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= 64 and total & (total - 1) == 0
    assert packing.pack_documents(empty, WORDS).count() == 0


def test_near_duplicates(documents, empty):
    frame, texts = documents
    sets = {}
    for i, text in texts.items():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    before = None
    while before != group:  # spread the least id along links
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = by_id(ngram_join.near_duplicates(frame))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len({*group.values()}) < len(group) - 10
    assert ngram_join.near_duplicates(empty).count() == 0


def test_repeated_passages(documents, empty):
    frame, texts = documents
    seen, expected = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = by_id(repeated_phrases.remove_repeats(frame, shard_bytes=3000, automaton_phrases=100))
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in found.items()} == expected
    assert sum(n for _, n, _ in expected.values()) > 100
    assert repeated_phrases.remove_repeats(empty).count() == 0


def test_repeats_equal_brute_force():
    pick = random.Random(6)
    for _ in range(200):
        words = np.array(pick.choices(range(4), k=pick.randint(1, 25)), np.uint64)
        n, longest = len(words), []
        for a in range(n):
            best = 0
            for b in range(n):
                k = 0
                while a != b and max(a, b) + k < n and words[a + k] == words[b + k]:
                    k += 1
                best = max(best, k)
            longest.append(best)
        assert repetition_rules.repeats(words).tolist() == longest


def test_repetition_measures(documents, empty):
    frame, texts = documents
    for i, row in by_id(repetition_rules.measure_repetition(frame)).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        grams = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if grams[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        )
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (len(lines) - len({*lines}), len(again), failed)
        assert not (failed and row.kept)
    assert repetition_rules.measure_repetition(empty).count() == 0


def test_long_repeats_have_a_limit_of_their_own(spark):
    words = [f"w{k}" for k in range(200)]
    rows = [(size, " ".join(words + words[:size])) for size in (8, 15, 30)]
    found = by_id(repetition_rules.measure_repetition(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (row.base_failed, row.kept) for i, row in found.items()} == {8: (False, True), 15: (False, False), 30: (True, False)}


def test_language_of_held_out_texts(spark, empty):
    pick, parts = random.Random(7), {"xa": ["ba", "do", "gu"], "xb": ["ké", "lü", "ba"]}
    rows = [(k, " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(30)), lang) for k in range(200) for lang in parts]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_filter(frame.where("doc_id < 150"))
    found = language_id.identify_language(frame.where("doc_id >= 150"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_language(odd, model).collect()} == {("und", 0.0)}
    nothing = language_id.train_language_filter(frame.where("false"))
    assert {r.lang_pred for r in language_id.identify_language(frame, nothing).collect()} == {"und"}
    assert language_id.identify_language(empty, model).count() == 0


def test_small_language_beside_a_large_one(spark):
    pick, parts = random.Random(9), {"xa": ["ba", "do", "gu"], "xb": ["ba", "do", "lü"]}
    sizes = {"xa": 4000, "xb": 40}
    rows = [(" ".join("".join(pick.choices(parts[k], k=3)) for _ in range(30)), k) for k in parts for _ in range(sizes[k])]
    frame = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train_language_filter(frame, sample_rows=400)
    found = language_id.identify_language(frame.where("lang = 'xb'"), model).collect()
    assert {r.lang_pred for r in found} == {"xb"} and min(r.score for r in found) > 0.9
    # Without a sample the large language has a hundred times the texts.
    model = language_id.train_language_filter(frame)
    found = language_id.identify_language(frame.where("lang = 'xb'"), model).collect()
    assert {r.lang_pred for r in found} == {"xb"} and min(r.score for r in found) > 0.9


def test_more_languages_than_bits_in_a_mask():
    names, grams = [f"x{k:02}" for k in range(70)], np.arange(70, dtype=np.uint64)
    model = language_id.LanguageFilter.build(names, grams, np.arange(70))
    assert model.shares(grams, np.arange(70), 70).argmax(1).tolist() == list(range(70))


def test_top_products(spark):
    random_ = np.random.default_rng(8)
    vectors = random_.integers(-9, 9, (700, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = metric_tree.top_products(frame, frame.where("vec_id % 50 = 0"), tree_rows=300, query_rows=5).collect()
    for i in range(0, 700, 50):
        scores = vectors @ vectors[i]
        best = [k for k in np.lexsort((np.arange(700), -scores)) if k != i][:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == i)
        assert mine == [(n + 1, k, scores[k]) for n, k in enumerate(best)]
    assert len(found) == 140
    assert metric_tree.top_products(frame.where("false"), frame.where("false")).count() == 0


def test_products_beyond_floating_point_are_exact():
    random = np.random.default_rng(8)
    vectors = 10**8 + random.integers(-3, 4, (1500, 16))
    tree = metric_tree.MetricTree(np.arange(1500), vectors)
    for i in range(0, 1500, 100):
        scores = vectors @ vectors[i]  # fits in 64 bits
        best = [k for k in np.lexsort((np.arange(1500), -scores)) if k != i][:10]
        assert tree.search(i, vectors[i], 10) == [(scores[k], k) for k in best]


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li>Menu</ul></nav>"
        "<div class='ad'>Buy</div>{}<div id=comments><p>Nice!</p></div><footer>&copy; x</footer></body></html>"
    )
    bodies = {
        1: ("<article><h1>A &amp;\n b</h1><p>one <b>t</b>wo<br><p>three<form>f</form></article>", "A & b one two three"),
        2: ("<div><p>no article</p> tail</div>", "no article tail"),
        3: ("", ""),
    }
    rows = [(k, "http://h.example/1", page.format(body)) for k, (body, _) in bodies.items()]
    rows += [(4, None, None), (5, "http://h.example/2", ""), (6, "x", "a < b & c")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_wrapper.extract_main_text(frame).collect()}
    assert found == {k: text for k, (_, text) in bodies.items()} | {4: "", 5: "", 6: "a < b & c"}
    assert html_wrapper.extract_main_text(frame.where("false")).count() == 0


def test_template_text_is_left_out(spark):
    rows = [(k, "http://h.example/", f"<article><p>Share this</p><p>story {k}</p></article>") for k in range(20)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in html_wrapper.extract_main_text(frame).collect()} == {f"story {k}" for k in range(20)}


def test_passages_that_articles_share_are_kept(spark):
    shared = "<h1>Weekly letter</h1><p>This passage opens every letter.</p>"
    rows = [(k, "http://a.example/", f"<article>{shared}<p>story {k}</p></article>") for k in range(20)]
    rows += [(k, "http://b.example/", "<div><p>One text, many copies</p></div>") for k in range(20, 40)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_wrapper.extract_main_text(frame).collect()}
    letters = {k: f"Weekly letter This passage opens every letter. story {k}" for k in range(20)}
    assert found == letters | {k: "One text, many copies" for k in range(20, 40)}


@pytest.mark.parametrize(
    "html, text",
    [
        ("<div>The text</div><aside><article>A teaser</article></aside>", "The text"),
        ("<div>The text</div><div class=comments><article>Nice</article></div>", "The text"),
        ("<article>The text</article><div class=comments><article>Nice</article></div>", "The text"),
        ("<body class='has-sidebar'><p>The text</p></body>", "The text"),
        ("<body class='sidebar'><main class='comments'><p>The text</p></main></body>", "The text"),
        ("<div class='sidebar right'><article>The text</article></div><p>x</p>", "The text x"),
        ("<div class='menu'><main>The text</main></div>", "The text"),
        ("<div class='article-header'><h1>Headline</h1></div><p>The text</p>", "Headline The text"),
        ("<article><div class='header'><h1>Headline</h1></div><p>The text</p></article>", "Headline The text"),
        ("<div class='header'>Site</div><p>The text</p>", "The text"),
        ("<article><h2 id='copyright'>Copyright law</h2><h2 id='menu'>Menus</h2><p>The text</p></article>", "Copyright law Menus The text"),
        ("<article><section id='social'>Social life</section><section id='comments'>Nice</section></article>", "Social life"),
        ("<div>The text of a long story, told in full</div><article class='teaser'>Next story</article>", "The text of a long story, told in full"),
        ("<div>The text of a long story, told in full</div><article>Next</article>", "The text of a long story, told in full"),
    ],
)
def test_labels_do_not_hide_the_article(html, text):
    assert " ".join(block.text for block in html_wrapper.content_blocks(html)) == text


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a <svg/>b</p><p>c</p>", "a b c"),
        ("<div><p>a</p><button>Buy</div><p>b</p>", "a b"),
        ("<p>a <button>Buy <b>now</b></button>b <select><option>1<option>2</select>c", "a b c"),
        ("<p title=it's>Hello, don't worry</p>", "Hello, don't worry"),
        ('<p class="x"">a</p>', "a"),
        ('<p title="1 > 0">a</p>', "a"),
        ("a<!-- > --><b>b</b><!-->c<!doctype x></ >d<!-- e", "abcd"),
        ("a < b <script>if (a<b) '</p>'</script >c <style>d", "a < b c"),
        ("<p>a</i></p></div></section>b<a href='", "a b"),
    ],
)
def test_broken_markup_keeps_its_text(html, text):
    assert " ".join(block.text for block in html_wrapper.content_blocks(html)) == text


@pytest.mark.parametrize("part", ["<div>", "<article>x", "<ul><li>", "<a b='", "<", "<!--", "</div>", "<p x=\">\"", "<button><p>"])
def test_time_grows_with_the_page(part):
    start = time.process_time()
    html_wrapper.content_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10


def test_short_text_that_all_articles_have_is_kept(spark):
    rows = [(k, "http://h.example/", "h", f"<article><p>Pasta</p><ul><li>Red wine</ul><p>dish {k}</p></article>") for k in range(20)]
    frame = spark.createDataFrame(rows, "page long, url string, wrapper string, html string")
    found = html_wrapper.extract_main_text(frame)
    assert found.columns == ["page", "url", "wrapper", "text"]
    assert {(r.page, r.wrapper, r.text) for r in found.collect()} == {(k, "h", f"Pasta Red wine dish {k}") for k in range(20)}


def test_template_is_found_by_aligned_nodes(spark, monkeypatch):
    monkeypatch.setattr(html_wrapper, "PART_PAGES", 7)
    rows = []
    for k in range(30):
        links = f"<div id='box-{k}'><ul><li>Home<li>Contact us</ul></div>"
        links = f"<div>{links}</div>" if k % 2 else links
        extra = f"<ul><li>point {k}</ul>" if k % 3 else ""
        quote = "<blockquote>Home</blockquote>" if k < 9 else ""
        rows.append((k, "http://h.example/", f"{extra}{links}<p>story {k}</p>{quote}"))
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_wrapper.extract_main_text(frame).collect()}
    assert found == {k: (f"point {k} " if k % 3 else "") + f"story {k}" + (" Home" if k < 9 else "") for k in range(30)}


def test_word_hashes_of_a_long_text():
    from tankflow.llm.words import split_words

    text = "ab " * 200_000 + "x" * 400_000 + " ab"
    words = split_words(pa.array([text, None, "ab"]))
    assert np.diff(words.first).tolist() == [200_002, 0, 1] and len(np.unique(words.hashes)) == 2
