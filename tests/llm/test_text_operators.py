"""The text operators against libraries and brute force, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from tokenizers.models import WordPiece

from millstone.llm import decontamination, main_text, near_duplicates, pieces, repeated_text, secrets, token_counts, toxicity
from millstone.llm.batches import tokenizer_file

ODD = ["", " ", "a", "  a  b ", "▁x ▁", "é\n\té", "x" * 5000, "<s> </s>", "\x00漢😀\xa0"]


def test_pieces_equal_the_library():
    codec = pieces.codec(pieces.read_model())
    assert codec.chunked
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" ▁\nab é①/漢\xa0") for _ in range(rng.randint(1, 14))) for _ in range(3000)]
    for text in texts:
        ids = codec.library.encode(text)
        assert codec.encode(text).tolist() == ids
        assert codec.decode(ids) == codec.library.decode(ids)
    assert codec.encode(None).tolist() == []


def test_piece_counts_equal_greedy_splitting():
    first, rest = token_counts.piece_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    names = dict.fromkeys(["[UNK]", *first, *("##" + r for r in rest)])
    greedy = WordPiece({n: i for i, n in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=10**6)
    automaton = token_counts.Automaton(first, rest)
    rng = random.Random(2)
    for _ in range(3000):
        word = "".join(rng.choice("theringanoués漢") for _ in range(rng.randint(1, 20)))
        assert automaton.count(word) == len(greedy.tokenize(word))
    assert automaton.total(None) == automaton.total("") == (0, 0)


def test_suffix_order_and_repeats_equal_sorting():
    rng = random.Random(3)
    for letters in (b"ab", b"a", b"abcdefgh "):
        text = bytes(rng.choice(letters) for _ in range(1500))
        found = [text[i : i + 400] for i in repeated_text.suffix_order(text).tolist()]
        assert found == sorted(text[i : i + 400] for i in range(1500))
    assert repeated_text.without("abcdef", [{"start": 1, "end": 3}, {"start": 2, "end": 4}]) == (b"aef", 3, 1)


def test_edited_items_are_found_and_others_not():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    items = [(i, " ".join(rng.sample(words, 35)).encode()) for i in range(30)]
    matcher = decontamination.Matcher(items)
    hits = 0
    for i, item in items:
        edited = list(item.decode())
        for _ in range(len(edited) // 20):
            edited[rng.randrange(len(edited))] = "z"
        hits += any(m[0] == i for m in matcher.matches(["Before it. " + "".join(edited) + " after"])[0])
    assert hits >= 29
    clean = [" ".join(rng.sample(words, 300)) for _ in range(20)]
    assert matcher.matches([*clean, None, "", "x" * 3000]) == [[] for _ in range(23)]
    assert decontamination.Matcher([]).matches(["some text"]) == [[]]


def test_items_are_found_with_as_many_edits_as_allowed():
    # Items and edits are made up for the test.
    rng = random.Random(14)
    letters = "etaoinshrdlu"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(400)]
    items = [(i, " ".join(rng.sample(words, 40))[: rng.randint(80, 100)].encode()) for i in range(200)]
    matcher = decontamination.Matcher(items)
    texts = []
    for _, item in items:
        edited = list(item.decode())
        for _ in range(int(decontamination.EDITS * len(item))):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randint(0, 1)] = rng.choice(["", rng.choice(letters)])
        texts.append("Before it. " + "".join(edited) + " after")
    found = [any(m[0] == i for m in own) for (i, _), own in zip(items, matcher.matches(texts), strict=True)]
    assert np.mean(found) >= decontamination.RECALL


def test_items_without_spaces_are_found_within_a_line():
    item = "水在标准大气压下的沸点是多少摄氏度请选择正确的答案"
    matcher = decontamination.Matcher([(1, item.encode())])
    begin, size = len("他问道".encode()), len(item.encode())
    assert matcher.matches(["他问道" + item + "然后离开了"]) == [[(1, begin, begin + size, 0)]]


def test_main_text_leaves_clutter_out():
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav><a href=x>menu</a></nav><article><h1>Head</h1>"
        "<p>One, two &amp; three<br>four.<p>Last <b>words</b></p><div class='post-comments'><p>me too, yes, very</p></div>"
        "<script>var a='<p>';</script></article><aside>more</aside><footer>end</footer></body></html>"
    )
    assert main_text.extract(page) == "Head\nOne, two & three four.\nLast words"
    assert [main_text.extract(x) for x in (None, "", "<", "<!-- open", "plain")] == ["", "", "<", "", "plain"]


def test_main_text_keeps_articles_in_elements_with_clutter_names():
    text = "The first part of this text is long enough, with a comma or two, to read like the main text of a page."
    article = f"<article><p>{text}</p><section id='share-prices'><p>{text}</p></section><div class='share-buttons'>Send it</div></article>"
    assert main_text.extract(f"<div class='layout no-sidebar'>{article}</div><div id='comments'><p>{text}</p></div>") == f"{text}\n{text}"
    sections = f"<section><p>{text}</p><p>{text}</p><p>{text}</p></section><section><div>The end.</div></section>"
    assert main_text.extract(f"<div class='banner-page'>{sections}</div><div class=sidebar>More</div>") == "\n".join([text] * 3 + ["The end."])


def test_forest_tells_invented_secrets_from_ids():
    forest = secrets.fit(secrets.starter_findings(1500))
    others = secrets.starter_findings(400, seed=77)
    right = sum((forest.probability(secrets.describe(t, s, e)) >= 0.5) == known for t, s, e, known in others)
    assert right >= 390


def test_values_behind_key_words_are_judged_by_themselves():
    # All credentials here are made up for the test.
    forest = secrets.fit(secrets.starter_findings())

    def found(text):
        return [text[s:e] for s, e in secrets.candidates(text) if forest.probability(secrets.describe(text, s, e)) >= secrets.LIKELY]

    for name, value in [
        ("DB_PASSWORD=", "correcthorsebattery"), ("password: ", "hunter!2"), ("dbPassword=", "tr0ub4dor&3"),
        ("AWS_SECRET_ACCESS_KEY=", "wJalrXUtnFEMIK7MDENGbPxRfiCYzzKEY1"), ("API_TOKEN=", "abcd1234efgh5678ijkl"),
    ]:
        assert found(f"export {name}{value} and more") == [value]
    long = "".join(random.Random(6).choices("abcdefgh0123456789ABCDEFGH", k=1200))
    assert found(f'token = "{long}" and more') == found(f"api_key={long}") == [long]
    assert found('passphrase = "correct horse battery staple"') == ["correct horse battery staple"]
    for text in ("Password: required", "token = None", "password=${DB_PASSWORD}", "api_key = get_key()", "commit=3f2a9c81d4e5b6a79f8012c3d4e5f6a7b8c9d0e1"):
        assert found(text) == []


def test_tagger_finds_made_up_insults_on_unseen_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(500)]

    def text(toxic):
        own = rng.choices(words, k=60)
        for _ in range(3 * toxic):
            own.insert(rng.randrange(60), rng.choice(["grubface", "mudbrain", "fogwit"]))
        return " ".join(own)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    tagger = toxicity.fit([*rows[:400], (None, 0), ("", 1)])
    scores = [tagger.score(tagger.marginals([toxicity.TOKEN.findall(t)])[0]) for t, _ in rows[400:]]
    assert np.mean([(s >= toxicity.THRESHOLD) == y for s, (_, y) in zip(scores, rows[400:], strict=True)]) > 0.97
    assert toxicity.fit([]).score(np.empty(0)) < toxicity.THRESHOLD


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(6)
    pool = rng.integers(0, 2**63, 1000, dtype=np.uint64)
    for n in (20, 900):
        a, b = pool[:n], pool[n // 10 : n]
        same = np.mean(near_duplicates.signature(a, 500) == near_duplicates.signature(b, 500))
        assert abs(same - 0.9) < 0.06
