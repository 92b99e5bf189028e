"""Per-text functions against plain or brute-force versions.  All texts are made up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from hopdelta.llm import decontamination, license_scan, page_text, personal_data, simhash
from hopdelta.llm.chat import ChatTemplate
from hopdelta.llm.columns import WORD_BYTES
from hopdelta.llm.sequence_model import SequenceModel
from hopdelta.llm.spans import SpanSet
from hopdelta.llm.text_statistics import STATISTICS, statistics

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def random_texts(alphabet, n=3000, longest=40, seed=3):
    r = random.Random(seed)
    return ["".join(r.choice(alphabet) for _ in range(r.randint(0, longest))) for _ in range(n)]


def test_words_match_their_pattern():
    for text in random_texts("aZé9 -\n梦._\x7f"):
        assert [w.decode() for w in text.encode().translate(WORD_BYTES).split()] == re.findall(WORD, lower(text))


@pytest.mark.parametrize("role, text", [("user", "\\### Assistant: </turn> ok"), ("a:b\\", "### ####\\\\</turn></turn"), ("", "")])
def test_formatted_turns_read_back(role, text):
    template = ChatTemplate()
    written = "".join(part for part, _ in template.segments(role, text))
    assert list(template.read(written * 3)) == [(role, text)] * 3


def test_random_turns_read_back():
    template = ChatTemplate()
    for text in random_texts(["#", "\\", "</turn>", "###", " ", "<", "\n", "a"], longest=9):
        written = "".join(part for part, _ in template.segments("assistant", text))
        assert list(template.read(written)) == [("assistant", text)]


def test_patterns_match_plain_regular_expressions():
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ip = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
    for text in random_texts("a.@1-2+ ", 20000, 16):
        want = [("email", *m.span()) for m in re.finditer(email, text)]
        want += [("ip", *m.span()) for m in re.finditer(ip, text) if max(map(int, m[0].split("."))) < 256]
        assert [s for s in personal_data.pattern_spans(text) if s[0] in ("email", "ip")] == want


def test_cards_need_their_check_digit_and_phones_their_length():
    text = "4111 1111 1111 1111 and 4111 1111 1111 1112, +1 (555) 010-9999 or +12 34"
    assert personal_data.pattern_spans(text) == [("card", 0, 19), ("phone", 45, 62)]


def test_patterns_are_linear_in_long_texts():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1 " * 100_000):
        personal_data.pattern_spans(text)


def test_sequence_model_decodes_the_best_path():
    rng = np.random.default_rng(1)
    model = SequenceModel({}, ["", "a", "b"], np.zeros((1, 3)), rng.normal(size=(3, 3)))
    runs = [rng.normal(size=(n, 3)) for n in (1, 4, 2, 4, 5)]
    for scores, got in zip(runs, model.decode(runs), strict=True):
        paths = np.array(np.meshgrid(*[range(3)] * len(scores), indexing="ij")).reshape(len(scores), -1).T
        worth = [scores[range(len(p)), p].sum() + model.transition[p[:-1], p[1:]].sum() for p in paths]
        assert got.tolist() == paths[int(np.argmax(worth))].tolist()
    assert model.decode([]) == []


def test_model_finds_secrets_by_their_surroundings():
    model = personal_data.TokenScores(personal_data.fit_examples())
    key = "5d" * 20
    texts = [f'now token = "{key}" here', "in 2021 we sold 14 boxes", "", "no digits"]
    assert personal_data.model_spans(texts, model) == [[("secret", 13, 53)], [], [], []]


def test_secrets_of_letters_only_are_masked():
    # The secrets are made up for this test.
    model = personal_data.TokenScores(personal_data.fit_examples())
    texts = [
        "PASS=hunterhunter", "auth = qwertzuiopasdf", "Her pin code: tulipgarden",
        "password = correcthorsebattery", "now password: bluewhalesong", 'the "api_key": "abcdefghijkl" here',
        "The word puzzle key: happiness.", "The secret ingredient is love.", "Enter your password to continue.", "Key findings: the market grew.",
    ]
    found = [personal_data.mask(t, s) for t, s in zip(texts, personal_data.all_spans(texts, model), strict=True)]
    masked = ["PASS=<SECRET>", "auth = <SECRET>", "Her pin code: <SECRET>", "password = <SECRET>", "now password: <SECRET>"]
    assert found == [*masked, 'the "api_key": "<SECRET>" here', *texts[6:]]


def test_scores_of_lines_are_the_sums_of_their_features():
    fitted = personal_data.fit_examples()
    scores = personal_data.TokenScores(fitted, kept=40)
    lines = [t.split() for t in random_texts(["key", "the", " ", " ", "=", '"', ":", "a1", "Xé", "7", "password"], 400, 25)]
    for some in (lines[i : i + 20] for i in range(0, len(lines), 20)):
        got = scores.of(some)
        for line in some:
            want = [personal_data.token_features(line, i) for i in range(len(line))]
            assert not line or np.allclose(got[2 : 2 + len(line)], fitted.scores(want))
            got = got[2 + len(line) :]


def test_long_sequences_are_cut_without_changing_the_best_path():
    rng = np.random.default_rng(2)
    model = SequenceModel({}, ["", "a", "b"], np.zeros((1, 3)), rng.normal(size=(3, 3)))
    scores = rng.normal(size=(3000, 3)) * 3 + [4, 0, 0]
    real = rng.random(3000) > 0.05
    want = np.zeros(3000, int)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], real, [0]))))
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        want[a:b] = model.decode([scores[a:b]])[0]
    assert 0 < np.count_nonzero(want) and (model.decode_long(scores, real) == want).all()


def test_cards_and_phones_match_their_patterns():
    for text in random_texts(["4", "0", "27", "9", "1", " ", "-", "+", "(", ")", ".", "a"], 6000, 30, 4):
        want = []
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in reversed(m[0]) if c.isdigit()]
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)]
            want += [("card", *m.span())] * (12 <= len(digits) <= 19 and sum(doubled) % 10 == 0)
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            want += [("phone", *m.span())] * (9 <= len(re.findall("[0-9]", m[0])) <= 15)
        assert [s for s in personal_data.pattern_spans(text) if s[0] in ("card", "phone")] == want


def test_statistics_match_a_plain_count():
    for text in random_texts(["a", "b", "C", " ", "\n", "é", "#", "!"], longest=30):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, repeated = set(), 0
        for line in [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]:
            repeated += line in seen
            seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        got = dict(zip(STATISTICS, statistics(text.encode()), strict=True))
        assert (got["n_words"], got["word_chars"]) == (len(words), sum(map(len, words)))
        assert (got["n_dup_lines"], got["n_repeat_words"]) == (repeated, len(inside))
        assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in random_texts(["Aa", "b", "c", " ", " ", "\n", "é"], 300, 30):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.fingerprint(text.encode()) % (1 << 64) == want


def test_forest_connects_what_links_connect():
    rng = np.random.default_rng(5)
    for size in (1, 2, 30, 200):
        prints = np.unique(rng.integers(0, 1 << 12, size).astype(np.uint64) * np.uint64(0x11111))
        near = simhash.linked(prints, prints, 4)
        parts = {frozenset(np.flatnonzero(np.linalg.matrix_power(near.astype(float), 8)[i] > 0)) for i in range(len(prints))}
        while len(joined := {frozenset().union(*(q for q in parts if q & p)) for p in parts}) < len(parts):
            parts = joined
        assert len(simhash.forest(prints, 4)) == len(prints) - len(parts)


def test_windows_match_a_plain_search():
    items = [("x", "a b c d"), ("y", "b c"), ("z", ""), ("w", "a a a a a")]
    windows = decontamination.WindowSet(items, 3)
    grams = [(i, g) for i, t in items if (w := t.split()) for k in range(max(1, len(w) - 2)) for g in [w[k : k + 3]]]
    for text in random_texts("abcde    ", 3000, 24):
        words, hit, found = text.split(), set(), set()
        for item, gram in grams:
            for i in range(len(words) - len(gram) + 1):
                if words[i : i + len(gram)] == gram:
                    hit |= set(range(i, i + len(gram)))
                    found.add(item)
        got = windows.scan([w.encode() for w in words])
        assert (set(np.flatnonzero(got[0])), got[1]) == (hit, found)


def test_notices_with_edits_are_found():
    finder = license_scan.NoticeFinder(license_scan.NOTICES, 3)
    find = lambda text: finder.find(b" ".join(text.encode().translate(WORD_BYTES).split()))
    assert find("Some words. Licensed under the Apache License, Version 2.0!") == [("apache-2.0", 2, 10, 0, 1.0)]
    (near,) = find("é é Relased under the MIT Licence.")
    assert near[:3] == ("mit", 2, 7) and 0 < near[3] <= 3
    assert find("released the dogs under the table") == [] == find("")


def test_close_notices_are_all_found():
    finder = license_scan.NoticeFinder(license_scan.NOTICES, 3)
    pair = "relesed under the mit license x y released under the mit license"
    assert [x[1:4] for x in finder.find(pair.encode())] == [(0, 5, 1), (7, 12, 0)]
    assert [x[1:4] for x in finder.find(f"{pair} {pair}".encode())] == [(0, 5, 1), (7, 12, 0), (12, 17, 1), (19, 24, 0)]
    assert [x[1:4] for x in finder.find(b"areleasbed unde the mit license a " + pair.encode())][0] == (0, 5, 3)


def test_phrases_are_found_at_word_borders():
    places = license_scan.phrase_places(b" mit license mit license permit license ", {b" mit license ": "mit"})
    assert places == [(0, "mit"), (2, "mit")]


def test_span_set():
    r = random.Random(4)
    for _ in range(300):
        spans, taken = [], SpanSet()
        for _ in range(r.randint(0, 8)):
            a = r.randint(0, 20)
            b = a + r.randint(1, 4)
            assert taken.touches(a, b) == any(x < b and a < y for x, y in spans)
            taken.add(a, b)
            spans.append((a, b))


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<div class="wrap"><header><a href="/">Home</a></header><div class="cookie-notice">We use cookies</div>
<div class="post"><h1>Heading &amp; more</h1><p>First   paragraph with
enough words<br>and a break<p>second <b>one</b><!-- <p>gone --><div class="comments"><p>bad comment</p></div></div>
<aside>beside</aside><form>form</form><footer>foot"""


def test_page_text_leaves_out_what_surrounds_the_article():
    want = "Heading & more\nFirst paragraph with enough words and a break\nsecond one"
    assert page_text.extract_text({"html": PAGE, "path": None}) == want
    assert page_text.extract_text({"html": PAGE, "path": "body>nothing"}) == want


@pytest.mark.parametrize("shared", [None, "body>div.post>div.body"])
def test_page_text_has_the_whole_article(shared):
    body, more = "Many words of the story. " * 9, "A last part of some length. " * 3
    page = "<body><div class=top><a href=/>All our pages</a></div><div class=post><h1>{}</h1><div class=body><p>{}</div>{}</div>"
    want = f"Title\n{body.strip()}\n{more.strip()}"
    for title in ("Title", "<a href=/1>Title</a>"):
        html = page.format(title, body, f"<div class=part><p>{more}</div>")
        assert page_text.extract_text({"html": html, "path": shared}) == want


@pytest.mark.parametrize("wrapper", ["content no-sidebar", "layout has-header", "post comments-open", "widget"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_words_of_a_wrapper_do_not_drop_the_article(wrapper, tag):
    story, advert = "Many words of the story. " * 9, "<div class=ad><p>Buy this now, please.</div>"
    page = f'<body><form><div class="{wrapper}"><{tag}><div class=post-header><h1>Title</h1></div><p>{story}</p></{tag}>{advert}</div></form>'
    assert page_text.extract_text({"html": page, "path": None}) == f"Title\n{story.strip()}"


def test_an_advert_longer_than_the_article_is_left_out():
    page = f"<body><div class=ad>{'Buy this now, please. ' * 9}</div><article><p>A short story.</article>"
    assert page_text.extract_text({"html": page, "path": None}) == "A short story."


def test_a_long_discussion_is_not_the_article():
    reply = "<article class=comment><p>" + "I do not think so. " * 40 + "</article>"
    page = f"<body><div class=post><p>A short story of some words.</div><div class=comments>{reply}</div>"
    assert page_text.extract_text({"html": page, "path": None}) == "A short story of some words."


def test_pages_of_links_and_pages_without_containers_keep_their_text():
    links = "<body><div class=post><p><a href=/1>One linked story</a></p><p><a href=/2>Another one</a> too</p></div>"
    assert page_text.extract_text({"html": links, "path": None}) == "One linked story\nAnother one too"
    bare = "<h1>Title</h1><p>Some words here.</p><div class=x><p>And some more there.</p></div>"
    assert page_text.extract_text({"html": bare, "path": None}) == "Title\nSome words here.\nAnd some more there."


@pytest.mark.parametrize("page", ["", "<", "<p", "plain words", "<div " + 'a="' * 2000, "<div>" * 3000 + "deep"])
def test_odd_pages_give_what_text_they_hold(page):
    assert page_text.extract_text({"html": page, "path": None}).split() in ([], ["<"], ["<p"], ["plain", "words"], ["deep"]) or "a=" in page


def unigram_model(strip_spaces):
    """A small unigram model with byte fallback; its pieces and scores are made up."""
    from sentencepiece import sentencepiece_model_pb2

    from hopdelta.llm import sentencepiece_codec as codec

    r, proto = random.Random(8), sentencepiece_model_pb2.ModelProto()
    words = {"a", "b", "é", "."} | {"".join(r.choice("abé.") for _ in range(r.randint(2, 5))) for _ in range(60)}
    pieces = [("<unk>", 0, codec.UNKNOWN), ("<s>", 0, codec.CONTROL), ("</s>", 0, codec.CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0, codec.BYTE) for b in range(256)]
    pieces += [(w, -r.uniform(1, 12), codec.NORMAL) for w in sorted(words | {codec.MARK + w for w in words | {""}})]
    for piece, score, kind in pieces:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = codec.UNIGRAM, True
    rules = proto.normalizer_spec
    rules.name, rules.add_dummy_prefix, rules.escape_whitespaces = "identity", True, True
    rules.remove_extra_whitespaces = strip_spaces
    return proto.SerializeToString()


@pytest.mark.parametrize("strip_spaces", [False, True])
def test_unigram_token_ids_equal_the_library(strip_spaces):
    from hopdelta.llm.sentencepiece_codec import Codec

    codec = Codec(unigram_model(strip_spaces))
    texts = random_texts(" ab.é梦\n▁", 3000, 16)
    theirs = codec.library.encode(texts)
    back = codec.library.decode(theirs)
    coded = codec.encode(texts)
    same = [np.frombuffer(ids, np.int32).tolist() == other for (ids, _, _), other in zip(coded, theirs, strict=True)]
    # Cuts of equal score, such as ". .." and ".. .", may be chosen differently; they are reported.
    assert [x[1] for x in coded] == same and sum(same) > 0.995 * len(texts)
    assert [codec.decode(ids) for ids in theirs] == back


def test_round_trip_decodes_the_returned_ids():
    from tokenizers import decoders

    from hopdelta.llm.sentencepiece_codec import Codec

    codec = Codec(unigram_model(False))
    assert codec.encode(["ab a"])[0][1:] == (True, True)
    codec.tokenizer.decoder = decoders.Fuse()  # leaves the word markers in
    assert codec.encode(["ab a"])[0][1:] == (True, False)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model file")
def test_token_ids_equal_the_library():
    from hopdelta.llm.sentencepiece_codec import Codec

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = Codec(file.read(), cached_words=50)
    texts = random_texts(" ▁\n\tab<s>é梦\U0001f600 ./", 4000, 14)
    theirs = codec.library.encode(texts)
    coded = [x for i in range(0, len(texts), 100) for x in codec.encode(texts[i : i + 100])]
    back = codec.library.decode(theirs)
    assert [np.frombuffer(ids, np.int32).tolist() for ids, _, _ in coded] == theirs
    assert [x[2] for x in coded] == [a == b for a, b in zip(texts, back, strict=True)]
    assert [codec.decode(ids) for ids in theirs] == back


STORY = "Many words of the story. " * 9


def test_cards_of_other_articles_are_left_out():
    card = "<article><h3>Another story</h3><p>What it is about, in a sentence.</article>"
    page = f"<body><div class=page><article><h1>Title</h1><p>{STORY}</article><div class=related>{card * 3}</div></div>"
    assert page_text.extract_text({"html": page, "path": None}) == f"Title\n{STORY.strip()}"


def test_a_name_with_another_word_is_kept():
    page = f"<body><article><h1>Title</h1><p>{STORY}<div class=share-price><p>The price rose to nine.</div></article>"
    assert page_text.extract_text({"html": page, "path": None}) == f"Title\n{STORY.strip()}\nThe price rose to nine."


def test_the_path_of_the_host_leaves_a_stray_box_out():
    box = "<div class=x><p>A box that has nothing to do with it.</div>"
    page = f"<body><div class=page><div class=story><h1>Title</h1><p>{STORY}</div>{box}</div>"
    alone = page_text.extract_text({"html": page, "path": None})
    assert "A box" in alone
    assert page_text.extract_text({"html": page, "path": "body>div.page>div.story"}) == f"Title\n{STORY.strip()}"
