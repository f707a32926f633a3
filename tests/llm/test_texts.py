"""Operations on single texts against plain versions of what they must find."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from tokenizers import Tokenizer

from billwatch.llm import byte_pairs, main_text, outliers, personal_data, secret_scan


def made_up(parts: list[str], seed: int, n: int):
    rng = random.Random(seed)
    return ("".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(n))


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_identifiers(text: str) -> list[tuple]:
    def digits(m):
        return re.sub(r"\D", "", m[0])

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return [(kind, *m.span()) for kind, rule, holds in rules for m in re.finditer(rule, text) if holds(m)]


def test_plain_personal_data():
    # Identifiers made up for the test.
    parts = ["a", "b.c", "@", ".", "-", "%", "12", "255", "4111111111111111", "+1", " ", "(", ")", "555", "é", "x@y.com", "+", "1.2.3.4", "one", "\n", "0001"]
    find = personal_data.finder()
    for text in made_up(parts, 1, 20_000):
        assert [(s["kind"], s["start"], s["end"]) for s in find(text) if s["plain"]] == plain_identifiers(text), text


def test_disguised_personal_data():
    # Identifiers made up for the test.
    cases = {
        "write to jo.doe (at) example (dot) com now": [("email", "jo.doe (at) example (dot) com")],
        "mail jo at example dot com please": [("email", "jo at example dot com")],
        "mail jo at example.com please": [("email", "jo at example.com")],
        "escribe a jo arroba mail.example.es": [("email", "jo arroba mail.example.es")],
        "look at example.comments there": [],
        "card four one one one 1111 1111 one one one one!": [("card", "four one one one 1111 1111 one one one one")],
        "call plus one five five five one two three four five six seven": [("phone", "plus one five five five one two three four five six seven")],
        "jо@exаm​ple.com": [("email", "jо@exаm​ple.com")],
        "meet at noon dot matrix, one of two": [],
        "jo at example dot nl": [("email", "jo at example dot nl")],
        "look at the point of it, at noon.he left": [],
        "card 4111 1111 1111 111-one.": [("card", "4111 1111 1111 111-one")],
    }
    find = personal_data.finder()
    for text, expected in cases.items():
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in find(text)] == expected


def test_other_words_change_nothing():
    # Disguised identifiers made up for the test.
    parts = ["jo at example dot com", "4111 1111 1111 111-one", "1 (dot) 2.3.4", "plus 31 two 34 56 78 90", "jo [at] a.b", "noon", "(", "at ", "dot "]
    find = personal_data.finder()
    for text in made_up([p + " " for p in parts], 6, 2000):
        own = [(x["kind"], x["start"], x["end"]) for x in find(text + "; ")]
        for other in ("one", "me (at) x.com", "dot"):
            assert [(x["kind"], x["start"], x["end"]) for x in find(f"{text}; ; {other}") if x["end"] <= len(text)] == own, text


@pytest.mark.parametrize("piece", [" ", "at ", "( ", "one ", "a dot ", "at a.", "-", "1 ", "(at", "\u00a0"])
def test_long_texts_take_linear_time(piece):
    find = personal_data.finder()
    text = piece * 200_000 + " " * 1_000_000 + "one"
    start = time.process_time()
    find(text)
    assert time.process_time() - start < 5


def test_secrets():
    # Credentials made up for the test.
    assign = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    parts = ["password", "PassWd", "secret", "token", "api_key", '"', "'", " ", "=", ":", "AKIA", "0123456789abcdef", "deadbeef", "XYZ0123456789", ".", "é", "x", "\n"]
    rules = secret_scan.BASE_RULES + secret_scan.TOKEN_RULES
    scan = secret_scan.scanner(rules, secret_scan.compile_rules(rules))
    for text in made_up(parts, 2, 20_000):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = ("assign", "access", "hex")
        assert [(s["start"], kinds.index(s["kind"]), s["end"]) for s in scan(text) if s["kind"] in kinds] == sorted(found), text


def test_tokens_match_the_tokenizers_library():
    path = byte_pairs.default_vocabulary()
    library, vocabulary = Tokenizer.from_file(path), byte_pairs.Vocabulary(path)
    encode, decode = byte_pairs.encoder(vocabulary), byte_pairs.decoder(vocabulary)
    letters = "".join(chr(c) for c in range(0x3000) if chr(c).isprintable())
    texts = [*made_up(["the ", "'ll", " ", "\n", "é", "中", "12", "Ab", "<|endoftext|>", "\x85", " "], 3, 3000), letters, "a" * 5000 + " " * 300, "nothing" * 900, ""]
    for text in texts:
        ids = encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert decode(ids) == text


def test_counts_of_a_text():
    count = outliers.counter()
    for text in made_up(["a ", "b ", "c ", "a b c ", "\n", "#", "|x ", " "], 4, 5000):
        words = text.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times, lines = Counter(windows), [x for x in text.split("\n") if x.strip()]
        found = count(text)
        assert found["n_repeat_words"] == len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        assert found["n_dup_lines"] == sum(x in lines[:i] for i, x in enumerate(lines))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(3000):
        a, b = (rng.choices("abcde", k=rng.randint(0, 12)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        places, rest = sorted(main_text.shared(a, b)), iter(b)
        assert len(places) == best[-1][-1] and all(a[i] in rest for i in places)


def page_text(html: str, common: tuple = ()) -> list[str]:
    return main_text.main_lines(main_text.lines_of(html), set(common))


def test_page_text():
    page = """<title>No</title><nav><a href="/">Menu</a></nav><div class="ad box">Buy</div><article><h1>Fish &amp;
      chips</h1><p>Fresh <b>to</b>day.<br>Hot.<form>Name</form><div id="comments"><div>First!</div></div></article><footer>End"""
    assert page_text(page) == ["Fish & chips", "Fresh today.", "Hot."]
    # Lines that a neighbour has too are furniture, but not inside the article.
    assert page_text("<div>Our site</div><p>One</p><div>Call us</div>", (0, 2)) == ["One"]
    assert page_text("<div>Our site</div><article><p>One</p><p>All rights</p></article>", (0, 2)) == ["One", "All rights"]


def test_articles_survive_their_surroundings():
    story = "<h1>Fish</h1><p>Fresh today.</p>"
    for page in (
        f'<div class="layout with-sidebar"><article>{story}</article><div class="sidebar">Ads</div></div>',
        f"<form><nav>Menu</nav><article>{story}</article><footer>End</footer></form>",
        f'<form action="/"><div class="menu">Menu</div>{story}</form>',
        f'<div class="no-sidebar">{story}</div>',
        f'<article><div class="entry-header"><h1>Fish</h1></div><p>Fresh today.</p></article>',
        f'<article>{story}</article><div class="comments"><article>First!</article><article>Second!</article></div>',
    ):
        assert page_text(page) == ["Fish", "Fresh today."], page
    teaser = f'<div class="story">{story}</div><article>More</article><p>Call us</p>'
    assert page_text(teaser, (3,)) == ["Fish", "Fresh today.", "More"]
