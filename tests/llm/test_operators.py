"""Each operator against a plain restatement of what it returns, on rows made up for the tests."""

import hashlib
import os
import random
import re
import time
import zlib
from itertools import pairwise

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqdex.llm import (
    byte_bpe,
    decontaminate,
    fingerprints,
    license_scan,
    main_text,
    pii,
    quality,
    secret_scan,
    token_files,
)
from seqdex.llm.license_texts import LICENSE_TEXTS

ODD_TEXTS = ["", None, " ", "\n\n", "one", "Ünïcode — 漢字 🙂 é", "a" * 70_000, "x" + " " * 60_000 + "y z", "tab\tand\x1ccontrol\x00",
             "It's 'quoted', isn't it?  I'LL <|endoftext|> 12,345.6", "same", "same", "word. " * 3000]
SCHEMA = "doc_id long, text string, score string, N_TOKENS int"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a null id, a repeated row and columns named like results."""
    rows = [(i * 7 - 20, t, "s", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_in_order(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_token_files_round_trip(spark, odd, empty, scratch):
    file = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    token_files.write_tokens(odd, f"{scratch}/tokens", file, 1)
    got = sorted((r.start, r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist())
                 for r in token_files.read_tokens(spark, f"{scratch}/tokens").collect())
    want, start = [], 0
    for doc_id, text in texts_in_order(odd):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        want.append((start, doc_id, len(ids), ids))
        start += len(ids)
    assert got == want
    token_files.write_tokens(empty, f"{scratch}/none", file, 1)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("ids", [[], [7], [2**32 - 1] * 300, [0] * 255 + [2**32 - 1] + [5] * 40,
                                 np.random.default_rng(1).zipf(1.3, 5000) % 49408])
@pytest.mark.parametrize("fits", [0.5, 0.97, 1.0])
def test_segments_unpack_any_range(ids, fits):
    ids = np.array(ids, "<u4")
    segment = token_files.Segment(token_files.pack_segment(ids, np.array([len(ids)]), fits))
    for a, b in [(0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids), len(ids))]:
        assert segment.ids(a, b).tolist() == ids[a:b].tolist()


def test_byte_bpe_equals_the_library(odd, empty):
    file = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as f:
        library = byte_bpe.encoding(f.read())
    assert isinstance(library, tiktoken.Encoding)
    got = byte_bpe.encode_texts(odd, file).collect()
    assert sorted((r.decoded.decode() for r in got)) == sorted(t for _, t in texts_in_order(odd))
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.decoded.decode())
        assert r.n_tokens * 4 == len(r.ids)
    assert byte_bpe.encode_texts(empty, file).count() == 0
    assert library.decode(byte_bpe.encode(library, "x" + " " * 2_000_000 + "y").tolist()).count(" ") == 2_000_000


def hits_by_comparing_windows(text, items, size):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, source in items:
        source = split(source)
        n = min(size, len(source))
        windows = {tuple(source[i:i + n]) for i in range(len(source) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("block", [2_000_000, 60])
def test_contamination_equals_comparing_all_windows(spark, odd, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    passage = "the quick brown fox jumps over the lazy dog and runs on to the far end of the wood"
    items = [("2", passage), ("10", "short item"), ("3", "short item"), ("4", None), ("5", "!"), (None, "lonely"), ("7", "aa aa aa aa aa")]
    texts = [*ODD_TEXTS, passage.upper(), "x " * 400 + passage, "x " * 300 + "quick brown fox jumps", "a SHORT, item lonely",
             passage[4:60] + " and", "aa " * 9, passage * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_hit long, text string").withColumnRenamed("n_hit", "doc_id")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in decontaminate.find_contamination(docs, benchmark, window=5).collect():
        assert (r.n_words, r.n_hit, r.hit_items) == hits_by_comparing_windows(texts[r.doc_id], items, 5), r.doc_id
        assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)
    assert not decontaminate.find_contamination(odd, benchmark.limit(0)).where("contaminated").count()


def test_secrets(odd, empty):
    random_key = "wJalrXUtnFEMI/K7MDENG+bPxRfiCYzEXAMPLEzKEY"  # made up, not a credential
    text = (f"a {random_key} AKIA{'Q7' * 8} 'Api_Key' : \"abc123\" token=abc deadbeef{'0' * 16} "
            f"{'a' * 40} 123e4567-e89b-12d3-a456-426614174000 getElementsByTagNameAndMore /usr/local/share/applications")
    docs = odd.limit(1).select(F.lit(1).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    found = secret_scan.find_secrets(docs, vocabulary("byte_bpe_50k.tiktoken")).first().secrets
    got = [(s.kind, text[s.start:s.end]) for s in found]
    assert ("random", random_key) in got and ("access", f"AKIA{'Q7' * 8}") in got
    assert ("assign", "Api_Key' : \"abc123") in got and ("hex", f"deadbeef{'0' * 16}") in got
    assert [x for k, x in got if k == "random"] == [random_key, f"AKIA{'Q7' * 8}"] or len([k for k, _ in got if k == "random"]) <= 3
    assert not any("getElements" in x or "/usr" in x or "123e4567" in x for _, x in got)
    assert secret_scan.find_secrets(odd, vocabulary("byte_bpe_50k.tiktoken")).count() == odd.count()
    assert secret_scan.find_secrets(empty, vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_random_letters_and_joined_groups_are_secrets(spark):
    keys = ["XKQZ-4821-PLVW-9034-TRNB", "qzxkvjwpfhgbqxzjkvwmtrpqxgzvbnkj", "QZXKVJWPFHGBQXZJKVWMTRPQXGZVBNKJ"]  # made up, not credentials
    plain = ["some_longer_snake_case_name", "internationalization", "HttpRequestHandlerFactory2", "usr/share/doc/packages/readme"]
    docs = spark.createDataFrame(list(enumerate(keys + plain)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets]
             for r in secret_scan.find_secrets(docs, vocabulary("byte_bpe_50k.tiktoken")).collect()}
    assert [found[i] for i in range(7)] == [[("random", 0, len(k))] for k in keys] + [[]] * 4


def test_fingerprints_follow_the_next_document(odd, empty):
    rows = texts_in_order(odd)
    texts = [t for _, t in rows]
    want = []
    for (i, text), after in zip(rows, texts[1:] + texts[:1], strict=True):
        cut = len(text) // 4
        want.append((i, len(text), hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()))
    got = fingerprints.compare_with_edits(odd).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=key) == sorted(want, key=key)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert fingerprints.compare_with_edits(empty).count() == 0
    assert fingerprints.fingerprint_documents(odd).count() == odd.count()


def test_fingerprints_estimate_likeness_and_containment():
    words = [f"w{i}" for i in range(30_000)]
    whole, part, half = " ".join(words), " ".join(words[:6000]), " ".join(words[:15_000])
    a, b, c = fingerprints.sketches([whole, part, half])
    assert fingerprints.containment(b, a) == 1 and abs(fingerprints.containment(a, b) - .2) < .05
    assert abs(fingerprints.likeness(a, c) - .5) < .06
    assert fingerprints.merge(b, c).tolist() == c.tolist()
    assert fingerprints.from_text(fingerprints.to_text(a)).tolist() == a.tolist()


def test_fingerprints_of_texts_of_all_lengths_estimate_their_shingles(spark, sf001):
    texts = [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts += ["", " ", "one", "One", "two", "one two three four five six", "one two three four five seven"]
    own = [fingerprints.edited(a, b) for a, b in pairwise(texts)]
    off = []
    for a, b, s, t in zip(texts, own, fingerprints.sketches(texts), fingerprints.sketches(own), strict=False):
        x, y = (set(fingerprints.shingle_hashes(fingerprints.texts_words([w])[0], 5).tolist()) for w in (a, b))
        limit = fingerprints.FRACTION * 2**64
        assert s[1:].tolist() == sorted(h for h in x if h < limit)
        exact = len(x & y) / len(x | y) if x | y else 1
        off.append((fingerprints.likeness(s, t) - exact) * min(len(x | y), 10_000) ** .5)
    assert abs(np.mean(off)) < .1 and np.std(off) < 1.2  # unbiased, and as near as a quarter of the shingles allows
    same = fingerprints.sketches(["", None, "one", "One", "two"])
    assert [fingerprints.likeness(same[i], same[j]) for i, j in [(0, 1), (2, 3), (0, 2)]] == [1, 1, 0]


def test_personal_data_and_disclosing_words(spark, odd, empty):
    rows = [(i, f"filler{i} words here. Ask Zebulon about it{i} jo@ex.org today{i}. " + "plain text follows " * 9) for i in range(4)]
    rows += [(i, f"plain text number{i} follows here about words today") for i in range(4, 300)]
    rows += [(900, "call +1 (202) 555-0143, card 4111 1111 1111 1111, host 10.0.0.300 or 10.0.0.30")]  # invented
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in pii.remove_personal_data(docs, disclosure=0.75).collect()}
    assert cleaned[900] == "call [PHONE], card [CARD], host 10.0.0.300 or [IP]"
    assert "Zebulon" not in cleaned[2] and "Ask" not in cleaned[2] and "[EMAIL]" in cleaned[2] and "about" in cleaned[2]
    assert cleaned[50] == rows[50][1] and len(cleaned) == len(rows)
    kept = pii.remove_personal_data(odd)
    assert kept.columns == odd.columns and sorted(map(str, kept.collect())) == sorted(map(str, odd.collect()))
    assert pii.remove_personal_data(empty).count() == 0


def test_copies_of_a_text_hide_no_disclosing_word(spark):
    # made-up people and addresses
    texts = [f"filler{i} words here. Ask Zebulon about it{i} jo@ex.org today{i}." for i in range(4)]
    texts += [texts[0]] * 200 + [f"plain text number{i} follows here about words today" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in pii.remove_personal_data(docs, disclosure=0.75).collect()}
    assert not any("Zebulon" in t for t in cleaned.values()) and cleaned[3].count("[EMAIL]") == 1


def test_a_name_is_found_far_from_an_address_that_occurs_once(spark):
    # made-up people and addresses
    texts = [f"Plain text number{i % 50} follows here about words today, version{i}" for i in range(6000)]
    texts[7] = "Zebulon follows here. " + "Plain text about words today. " * 20 + "Write to zq@ex.org today"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in pii.remove_personal_data(docs).collect()}
    assert cleaned[7].startswith("[NAME] follows here. Plain text about words today.") and "[EMAIL] today" in cleaned[7]
    assert all(cleaned[i] == t for i, t in enumerate(texts) if i != 7)


def test_names_beside_addresses_are_told_from_rare_words(spark):
    """Precision and recall on made-up people: 60 in one text each, 20 in three texts each with their names in small letters."""
    rnd = random.Random(4)
    rare = lambda: "".join(rnd.choices("bcdfghklmnprst", k=9))
    people = [rare().capitalize() for _ in range(60)] + [rare() for _ in range(20)] * 3
    texts = []
    for i in range(6000):
        words = [f"common{rnd.randrange(300)}" for _ in range(30)] + [rare(), rare()]
        if i < len(people):
            words += [people[i], f"u{people.index(people[i])}@ex.org"]
        rnd.shuffle(words)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    cleaned = {r.row: r.text for r in pii.remove_personal_data(docs, "row").collect()}
    assert sorted(cleaned) == list(range(6000)) and all(cleaned[i] == texts[i] for i in range(len(people), 6000))
    gone = [{w for w in texts[i].split() if "@" not in w} - set(cleaned[i].split()) for i in range(len(people))]
    found = sum(name in words for name, words in zip(people, gone, strict=True))
    assert found >= .95 * len(people) and found >= .95 * sum(map(len, gone))


def test_words_are_counted_by_different_texts(spark):
    rnd = random.Random(8)
    texts = [" ".join(f"w{int(rnd.paretovariate(.6)) % 3000}" for _ in range(25)) for _ in range(800)]
    texts += [texts[0]] * 50 + texts[:100] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    words = sorted({w for t in texts for w in (t or "").split()})
    hashes = pii.word_hashes("\n".join(words).encode(), pii.NOT_WORD)[0].view(np.int64).tolist()
    terms = spark.createDataFrame([(h,) for h in hashes], "term long")
    repeated = docs.groupBy(F.xxhash64("text").alias("copy")).count().where("count > 1").select("copy")
    got = {r.term: r.n_docs for r in pii._document_frequency(docs, "text", terms, repeated, 20).collect()}
    different = [set(t.split()) for t in set(texts) - {None}]
    for word, term in zip(words, hashes, strict=True):
        exact = sum(word in t for t in different)
        assert got[term] == exact if exact <= 20 else got[term] > 20, word


def test_known_forms_equal_the_plain_patterns():
    """Random strings of the characters that matter, with the patterns written out plainly."""
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    plain = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)]
    rnd = random.Random(2)
    for _ in range(20_000):
        text = "".join(rnd.choices(rnd.choice(["0123456789.", "0123456789 -", "+0123456789 ().-", "ab.@-", "a1.@+ é-"]), k=rnd.randint(1, 40)))
        want = [(kind, *m.span()) for kind, pattern, passes in plain for m in re.finditer(pattern, text) if passes(m[0])]
        assert pii.known_spans(text) == want, text


def test_emails_equal_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ["a@b a@b.c@d.e x@@y.z", "@.a@b.c.", "a.b@c-d.e.f+g@h.i", "é@b.c ü.x@y.z"]:
        assert [s[1:] for s in pii.known_spans(text) if s[0] == "email"] == [m.span() for m in pattern.finditer(text)]


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<nav><a href=x>Home</a></nav>", ""), ("just text", "just text"),
    ("<body><nav>menu</nav><article><h1>Title</h1><p>One,\n two &amp; <b>three</b>.<br>Four<p>Five</article><footer>end</footer>",
     "Title One, two & three. Four Five"),
    ("<div class=sidebar><p>see, also, this</p></div><div id=c><p>A long, long story.</p><p>Its end.</p>"
     "<div class='comments'><p>Nice, one, indeed!</p></div><form>Sign up</form></div><script>if (a<b) '<p>no</p>'</script>",
     "A long, long story. Its end."),
    ("<article><p>One <svg viewBox='0 0 1 1'/>two <svg><text>no</text></svg>three.</p></article>", "One two three."),
    ("<article><p>One.</p><svg class=x><p>Two.</p><iframe src=x><p>Three.</p><iframe><noscript><p>Four.</p></article>",
     "One. Two. Three. Four."),
    ("<main><article><p>" + "One, two, three, four. " * 9 + "</p></article><article><p>" + "Five, six, seven. " * 9 + "</p></article></main>",
     ("One, two, three, four. " * 9 + "Five, six, seven. " * 9).strip()),
    ("<article><p>cut off <", "cut off <"), ("<article><p>cut off <a href='", "cut off")])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


ARTICLE = "<p>A first paragraph, long enough, with commas.</p><p>Another one, also long enough, with words.</p>"


@pytest.mark.parametrize("names", ["content has-sidebar", "no-sidebar", "single-post with-comments", "header-image-article"])
def test_main_text_of_an_element_that_only_mentions_other_parts(names):
    page = (f'<div class="nav-menu"><a href="/">Home</a></div><div class="{names}">{ARTICLE}</div><div class="comment-list"><p>Nice, thanks.</p></div>'
            f'<div id=comments><p>{"A long comment, really. " * 40}</p></div>')
    assert main_text.main_text(page) == "A first paragraph, long enough, with commas. Another one, also long enough, with words."


def test_main_text_of_deeply_nested_elements():
    start = time.process_time()
    assert main_text.main_text("<div>some words, " * 8000).endswith("some words,")
    assert time.process_time() - start < 2


def test_main_text_keeps_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, "<p>x</p>", None)], "page_id long, html string, text string")
    assert sorted(r.text for r in main_text.extract_main_text(pages).collect()) == ["", "x"]


def test_licenses_are_found_changed_and_unchanged(spark, odd, empty):
    texts = [f"é some words before. {w.replace('software', 'program')} And after it more words." for _, w in LICENSE_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in license_scan.find_licenses(docs).collect():
        name, wording = LICENSE_TEXTS[r.doc_id]
        found = [x for x in r.licenses if x.license == name]
        assert len(found) == len(r.licenses) == 1 and found[0].coverage > .8, name
        assert texts[r.doc_id][found[0].start:found[0].end][:8] == wording[:8]
    assert not license_scan.find_licenses(odd).where(F.size("licenses") > 0).count()
    assert license_scan.find_licenses(empty).count() == 0


def test_whole_licenses_are_covered_and_told_apart():
    index = license_scan.LicenseIndex(LICENSE_TEXTS)
    ends = {"MIT": "DEALINGS IN THE SOFTWARE.", "ISC": "PERFORMANCE OF THIS SOFTWARE.", "BSD-2-Clause": "POSSIBILITY OF SUCH DAMAGE.",
            "BSD-3-Clause": "POSSIBILITY OF SUCH DAMAGE.", "Apache-2.0": "END OF TERMS AND CONDITIONS"}
    for name, end in ends.items():
        wording = max((w for n, w in LICENSE_TEXTS if n == name), key=len)
        assert " ".join(wording.split()).endswith(end)
        words = license_scan.texts_words([f"Some words before. {wording} And after."], license_scan.NOT_WORD)[0]
        assert index.find(words, .8) == [(name, 1.0, 3, len(words) - 2)]


def test_quality_on_held_out_rows(spark, odd, empty, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels).join(labels, "doc_id").where("held_out")
    rows = scored.select("doc_id", "predicted", "quality").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= .9 * len(rows)
    got = quality.score_quality(odd, labels)
    assert got.count() == odd.count() and not got.where("score is null or score < 0 or score > 1").count()
    assert quality.score_quality(empty, labels.limit(0)).count() == 0
    assert {r.score for r in quality.score_quality(odd, labels.limit(0)).collect()} == {0.5}
