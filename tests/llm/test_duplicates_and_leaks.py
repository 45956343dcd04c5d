"""Near-duplicates, repeated passages and benchmark leaks against brute force. All texts are made up."""

import random
import re

import pytest

from basketry.llm import near_duplicates
from basketry.llm.decontamination import drop_leaked, leaked_items
from basketry.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from basketry.llm.passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, removed string"


def prose(draw, n):
    words = ["w" + "".join(draw.choices("abcdefgh", k=4)) for _ in range(n)]
    for i in range(0, n, 9):
        words[i] = words[i].capitalize()
        words[i - 1] += "."
    return " ".join(words)


def edited(draw, text, share):
    return " ".join("x" + "".join(draw.choices("mnopq", k=5)) if draw.random() < share else w for w in text.split(" "))


def shingles(text, n):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force_groups(texts, n):
    sets = {i: shingles(t, n) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    pairs = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("n", [2, 5])
def test_groups_equal_brute_force(spark, n):
    draw = random.Random(n)
    texts = {0: None, 1: "", 2: " \n", 3: "Hello", 4: "hello", 5: "hello there", 6: "a b c d e f", 7: "A b c d e f g"}
    for base in range(12):
        original = prose(draw, draw.choice([12, 60, 300]))
        copies = draw.choice([1, 3, 12])
        for k in range(copies):
            texts[len(texts)] = edited(draw, original, draw.choice([0, 0.01, 0.03, 0.2])) if k else original
        texts[len(texts)] = original.upper()
    order = list(texts)
    draw.shuffle(order)
    texts = {new: texts[old] for new, old in enumerate(order)}
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in texts.items()], SCHEMA).repartition(5)
    group, sizes = brute_force_groups(texts, n)
    found = {r.doc_id: r for r in near_duplicate_groups(docs, shingle_words=n).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == sizes
    assert all(r.kept == (i == group[i]) for i, r in found.items())


@pytest.mark.parametrize("share", [0.04, 0.05, 0.06, 0.08])
@pytest.mark.parametrize("block", [512, 70])
def test_copies_of_an_absent_text_equal_brute_force(spark, monkeypatch, share, block):
    """No copy is at the centre of the others, and links between them are few. Also with several blocks around a centre."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    draw = random.Random(int(100 * share))
    source = prose(draw, 120)
    texts = {i: edited(draw, source, share) for i in range(400)}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA).repartition(5)
    group, _ = brute_force_groups(texts, 2)
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs, shingle_words=2).collect()} == group


def test_groups_of_text_ids(spark):
    text = "some words that are the same in every one of these rows"
    docs = spark.createDataFrame([("b", text + " here"), ("a", text + " there"), ("c", text), ("d", "something else")], "doc_id string, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, shingle_words=2).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_groups_of_odd_rows(spark):
    text = "some words that are the same in every one of these rows"
    rows = [(None, text, "x", "y"), (5, text, "x", "y"), (5, text, "x", "y"), (2, text, None, None), (7, None, None, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0), r.component_id, r.kept) for r in found if r.doc_id) == [(2, 2, True), (5, 2, False), (5, 2, False), (7, 7, True)]
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    left = keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "kept", "removed"]
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 2, 7]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_passages_stay_in_the_first_document_only(spark):
    draw = random.Random(9)
    passage = prose(draw, 63)
    own = [prose(draw, 90) for _ in range(6)]
    cut = lambda text, at: (" ".join(text.split(" ")[:at]), " ".join(text.split(" ")[at:]))
    texts = {i: own[i] for i in range(6)}
    for i, at in ((1, 13), (2, 40), (4, 77)):
        texts[i] = f"{cut(own[i], at)[0]} {passage} {cut(own[i], at)[1]}"
    texts[5] = f"{own[5]}\n{passage.upper().capitalize()}"
    texts |= {6: None, 7: "", 8: "A short line.\nA short line."}
    docs = spark.createDataFrame([(i, t, "kept", "clash") for i, t in texts.items()], SCHEMA).repartition(4)
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(found) == len(texts)
    for i in (0, 1, 3, 6, 7, 8):
        assert found[i].text == texts[i] and found[i].removed == []
    for i in (2, 4):
        assert len(set(passage.split()) & set(found[i].text.split())) < 15
        assert len(set(own[i].split()) - set(found[i].text.split())) < 15
        (span,) = found[i].removed
        assert found[i].text == texts[i][: span.start] + texts[i][span.end :]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_new_text_of_known_words_stays(spark):
    draw = random.Random(3)
    words = prose(draw, 80).upper().split(" ")
    texts = [" ".join(words), " ".join(draw.sample(words, 80)), " ".join(draw.sample(words, 80)).title()]
    found = remove_repeated_passages(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.removed) for r in found} == {i: (t, []) for i, t in enumerate(texts)}


def repeated_places(texts, n, line_words):
    """Where each text repeats ``n`` words, or a line of ``line_words`` or more, of an earlier text or of its own
    beginning. The first occurrence in a text of what repeats there is kept."""
    earlier, out = set(), {}
    for i, text in sorted(texts.items()):
        words = list(WORD.finditer(text))
        lower = [w.group().lower() for w in words]
        units = [("run", k, k + n) for k in range(len(words) - n + 1)]
        at = [text.count("\n", 0, w.start()) for w in words]
        units += [("line", at.index(line), len(at) - at[::-1].index(line)) for line in sorted(set(at)) if at.count(line) >= line_words]
        places = {}
        for kind, a, b in units:
            places.setdefault((kind, tuple(lower[a:b])), []).append(range(a, b))
        old = {w for unit, spans in places.items() if unit in earlier for span in spans for w in span}
        own = [spans for unit, spans in places.items() if unit not in earlier and len(spans) > 1]
        cut = sorted(old | ({w for spans in own for span in spans[1:] for w in span} - {w for spans in own for w in spans[0]}))
        starts = [w for w in cut if w - 1 not in cut]
        out[i] = [(words[a].start(), words[next(b for b in range(a, len(words) + 1) if b not in cut) - 1].end()) for a in starts]
        earlier |= set(places)
    return out


@pytest.mark.parametrize("n", [7, 25])
def test_passages_are_cut_to_the_word_at_both_ends(spark, n):
    draw = random.Random(n)
    plain = lambda k: prose(draw, k).lower().replace(".", "")
    passages = [plain(k) for k in (n - 1, n, n + 1, 55, 60, 90)] + ["again and " * 40 + "again", "é à " + plain(60)]
    lines = [plain(k) for k in (9, 10, 14, 24)]
    texts = {}
    for i in range(30):
        parts = [x for p in draw.sample(passages, 3) for x in (plain(draw.randrange(1, 50)), p)]
        texts[i] = " ".join(parts) + "\n" + " \n\t".join(draw.choices([*lines, lines[2].upper().replace(" ", "  "), plain(12)], k=5))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA).repartition(5)
    found = {r.doc_id: r for r in remove_repeated_passages(docs, min_words=n).collect()}
    places = repeated_places(texts, n, 10)
    assert sum(map(len, places.values())) > 30
    assert {i: [tuple(s) for s in r.removed] for i, r in found.items()} == places
    assert all(len(r.text) == len(texts[i]) - sum(b - a for a, b in places[i]) for i, r in found.items())


def test_what_a_text_repeats_stays_once(spark):
    """A text of two words over and over, and another that quotes it; also with columns named like the join's."""
    rows = [(2, "as he said: " + "again and " * 30, 1, "x"), (1, "again and " * 30, 2, "y"), (3, None, None, None)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, _id long, _known string")).collect()}
    assert found[1].text.split() == ["again", "and"] * 13 and found[2].text.split() == ["as", "he", "said:"]
    assert [found[i]._id for i in (1, 2, 3)] == [2, 1, None] and found[1]._known == "y" and found[3].text is None


QUESTIONS = {
    1: "A train leaves Boston at 40 miles per hour and Alice boards it with 3 bags; after 40 minutes how far has the train of Alice gone?",
    2: "Which of these animals sleeps longest in the winter months and why does it not need to eat anything?",
    3: None,
}


def test_leaks_are_found_also_with_other_values(spark):
    draw = random.Random(2)
    around = lambda text: f"{prose(draw, 50)} {text} {prose(draw, 30)}"
    same = QUESTIONS[1]
    changed = same.replace("40", "75").replace("Alice", "Maria").replace("Boston", "Madrid").replace("3", "5")
    mixed = same.replace("40 miles", "75 miles").replace("Alice boards", "Maria boards").replace("with 3", "with 9")
    texts = [around(same), around(changed), around(mixed), around(QUESTIONS[2].upper()), prose(draw, 400), None, "", around(" ".join(QUESTIONS[2].split()[:9]))]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)] + [(None, same, None, None)], SCHEMA)
    benchmark = spark.createDataFrame(list(QUESTIONS.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()}
    assert found - {(3, 2)} == {(0, 1), (1, 1)}
    left = drop_leaked(docs, benchmark)
    assert left.columns == docs.columns and {2, 4, 5, 6, 7, None} <= {r.doc_id for r in left.collect()}
    assert leaked_items(docs, benchmark.limit(0)).count() == 0
    assert leaked_items(docs.limit(0), benchmark).count() == 0


def test_a_question_is_found_beside_its_variants(spark):
    draw = random.Random(4)
    question = "Ann has 3 apples and Bob has 8 pears, how many more pears has Bob than Ann?"
    fill = lambda *new: re.sub("Ann|Bob|3|8", lambda m: dict(zip(("Ann", "Bob", "3", "8"), new))[m.group()], question)
    one, two = fill("Cid", "Zoe", "5", "6"), fill("Uma", "Kim", "9", "2")
    spread = " ".join(f"{prose(draw, 20)} {x}" for x in (two, one, fill("Zed", "Zoe", "9", "9")))
    unlike = "Ann has 3 apples and Zoe has 6 pears, how many more pears has Cid than Uma?"
    texts = [f"{question} {one}", f"{one} {question}", f"{one} {two}", spread, f"{prose(draw, 40)}. {unlike}"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {r.doc_id for r in leaked_items(docs, benchmark).collect()} == {0, 1, 2, 3}


def test_short_questions_are_found_inside_documents(spark):
    draw = random.Random(5)
    texts = [f"{prose(draw, 40)} who painted Guernica? {prose(draw, 9)}", f"{prose(draw, 40)} Who painted Olympia?", "Who painted Olympia?", "Who painted", "Who painted Guernica?"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(1, "Who painted Guernica?"), (2, QUESTIONS[2])], "item_id long, text string")
    found = leaked_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.matched, r.windows) for r in found} == {(i, 1, 1, 1) for i in (0, 2, 4)}


def holds_question(text, question):
    """Whether four fifths of the question's five-word windows stand in the text at one distance, each name or number
    of the question replaced by one and the same value throughout. Names are those of the test's questions."""
    split = lambda t: re.findall("[a-z0-9]+", t.lower())
    ours, theirs = split(text), split(question)
    values = {w.lower() for w in re.findall("(?<=[a-z] )[A-Z][a-z]+|[0-9]+", question)}
    windows = {tuple("*" if w in values else w for w in theirs[k : k + 5]): k for k in range(len(theirs) - 4)}
    for shift in range(-len(theirs), len(ours)):
        stands_for, found = {}, 0
        for k in sorted(windows.values()):
            pairs = list(zip(theirs[k : k + 5], ours[k + shift : k + shift + 5])) if k + shift >= 0 else []
            same = len(pairs) == 5 and all(a == b or a in values and a.isdigit() == b.isdigit() for a, b in pairs)
            found += same and all(stands_for.setdefault(a, b) == b for a, b in pairs if a in values)
        if 5 * found >= 4 * len(windows):
            return True
    return False


def test_capitals_make_no_leaks_and_hide_none(spark):
    draw = random.Random(6)
    questions = {i: " ".join(prose(draw, 25).lower().replace(".", "").split() + ["and", "so", "Ann", "had", str(i + 3), "left"]) for i in range(20)}
    benchmark = {i: q if i % 4 else q.title() for i, q in questions.items()}
    texts = []
    for i, question in questions.items():
        around = [prose(draw, 40), prose(draw, 30)]
        for text in (question, prose(draw, 30), question.replace("Ann", "Cleo").replace(str(i + 3), "99")):
            texts += [f"{around[0]} {text} {around[1]}", f"{around[0]} {text} {around[1]}".upper(), f"{around[0]} {text} {around[1]}".title()]
    texts += [" ".join(draw.choices(["Ann", "Bob", "7", "12"], k=300)), " ".join(map(str, range(300)))]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, spark.createDataFrame(list(benchmark.items()), "item_id long, text string")).collect()}
    assert found == {(d, i) for d, t in enumerate(texts) for i, q in questions.items() if holds_question(t, q)}
    assert len(found) == 120


def test_many_texts_in_capitals_take_no_longer(spark):
    """No window of names or numbers alone meets all others: matches stay fewer than documents."""
    draw = random.Random(7)
    benchmark = spark.createDataFrame([(i, prose(draw, 30).title()) for i in range(40)], "item_id long, text string")
    docs = spark.createDataFrame([(i, prose(draw, 300).upper(), None, None) for i in range(1000)], SCHEMA).repartition(8)
    assert leaked_items(docs, benchmark).count() == 0
