"""Web archives, address filters and dialogues on small made-up rows."""

import base64
import hashlib
import random
import re

import pytest

from basketry.llm.chat import rotate_perspectives
from basketry.llm.url_filter import Rule, fit_url_model, judge_urls
from basketry.llm.warc import (
    DICTIONARY_MAGIC,
    SAMPLE_BYTES,
    archive_frames,
    build_dictionary,
    format_record,
    mark_revisits,
    parse_record,
    read_archives,
    read_frames,
    write_archives,
)

PAGES = "page_id long, url string, html string, payload string, path string"


def test_archives_give_back_every_page(spark, tmp_path):
    html = {i: f"<html><title>page {i}</title><p>" + "text é " * (i % 50) for i in range(400)}
    html |= {400: None, 401: "", 402: html[7], 403: html[7], 404: "P*M\x18" * 3000, 405: "x" * 3_000_000}
    rows = [(i, f"http://host.example/{i} \r\n" if i % 7 else None, t, "clash", "clash") for i, t in html.items()]
    pages = spark.createDataFrame(rows, PAGES).repartition(5)
    path = str(tmp_path / "archives")
    write_archives(mark_revisits(pages), path)
    found = {r.record_id: r for r in read_archives(spark, path).collect()}
    last = {}
    for i, t in html.items():
        last[t or ""] = max(i, last.get(t or "", 0))
    assert set(found) == set(html)
    for i, t in html.items():
        body, r = (t or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        first = last[t or ""] == i
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", last[t or ""]))
        assert r.payload == (body if first else None)
    empty = str(tmp_path / "empty")
    write_archives(mark_revisits(pages.limit(0)), empty)
    assert mark_revisits(pages, min_bytes=1).where("refers_to is not null").count() == 2


def test_archive_files_are_ordinary_zstandard(spark, tmp_path):
    zstandard = pytest.importorskip("zstandard")
    path = tmp_path / "archives"
    pages = spark.createDataFrame([(i, "http://a.example", f"<p>{i}</p>" * 30, None, None) for i in range(50)], PAGES).coalesce(1)
    write_archives(mark_revisits(pages).coalesce(1), str(path))
    (file,) = path.glob("part-*")
    data = file.read_bytes()
    size = int.from_bytes(data[4:8], "little")
    whole = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size])).stream_reader(data, read_across_frames=True).read()
    assert whole == b"".join(read_frames(memoryview(data))) and whole.count(b"WARC/1.1") == 50
    assert build_dictionary([b"tiny"]) == b"tiny"


def test_archives_roll_over_and_damage_is_noticed(spark, tmp_path):
    path = tmp_path / "archives"
    texts = {i: f"<p>{i}</p>" + random.Random(i).randbytes(1500).hex() for i in range(100)}
    pages = spark.createDataFrame([(i, "http://a.example", t, None, None) for i, t in texts.items()], PAGES)
    write_archives(mark_revisits(pages).coalesce(1), str(path), file_frames=30, file_bytes=10**9)
    assert len(list(path.glob("part-*"))) == 4
    assert {r.record_id: r.payload.decode() for r in read_archives(spark, str(path)).collect()} == texts
    big = [random.Random(i).randbytes(SAMPLE_BYTES // 2) for i in range(9)]
    frames = list(archive_frames(iter(big), 8, SAMPLE_BYTES * 5 // 4))  # three of them fill an archive
    assert [i for i, f in enumerate(frames) if f[:4] == DICTIONARY_MAGIC] == [0, 8, 16]
    assert [r for i in range(0, 24, 8) for r in read_frames(memoryview(b"".join(frames[i : i + 8])))] == big
    record = format_record(1, None, b"as written", None, "1970-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"as written"
    with pytest.raises(ValueError, match="urn:page:1"):
        parse_record(record.replace(b"as written", b"as damaged"[:10]))


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1")]


def test_rules_decide_before_the_model(spark):
    urls = {
        1: "HTTP://A.Example.ORG/es/1?x#y", 2: "http://example.org/en/12", 3: "http://example.org/en/2", 4: "http://myexample.org/es/",
        5: "http://org?/es/", 6: "no address", 7: None, 8: "x://ORG/a://b", 9: "http://cheap-pills.net/win/3", 10: "http://news.net/story/3",
    }
    pages = spark.createDataFrame([(i, u, None, None, None) for i, u in urls.items()], PAGES)
    known = [(f"cheap-{x}.net", f"/win/{x}", "block") for x in range(40)] + [(f"news{x}.net", f"/story/{x}", "allow") for x in range(40)]
    model = fit_url_model(spark.createDataFrame([*known, (None, None, None)], "host string, path string, verdict string"))
    found = {r.page_id: r for r in judge_urls(pages, RULES, model).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == {
        1: ("a.example.org", "/es/1", "example.org/es/"), 2: ("example.org", "/en/12", "example.org/en/1"), 3: ("example.org", "/en/2", "org/"),
        4: ("myexample.org", "/es/", "org/"), 5: ("org", "", None), 6: ("", "", None), 7: ("", "", None), 8: ("org", "/a://b", "org/"),
        9: ("cheap-pills.net", "/win/3", None), 10: ("news.net", "/story/3", None),
    }
    assert [found[i].verdict for i in (1, 2, 3, 4, 8, 9, 10)] == ["block", "block", "allow", "allow", "allow", "block", "allow"]
    assert fit_url_model(spark.createDataFrame([], "host string, path string, verdict string")) is None
    assert {r.verdict for r in judge_urls(pages, [], None).collect()} == {"allow"}


def test_every_speaker_becomes_the_assistant_once(spark):
    turns = [("c", k, ["ann", "bob", "cy"][k % 3], f"line {k} <|im_end|>") for k in range(150)]
    odd = [("d", 0, "system", "Be kind."), ("d", 1, None, None), ("d", None, " eve ", "late"), ("d", 1, None, None), (None, 1, "x", "lost"), ("e", 0, "system", "alone")]
    frame = spark.createDataFrame(turns + odd, "conv_id string, turn long, role string, text string").repartition(6)
    rows = rotate_perspectives(frame).collect()
    assert {(r.conv_id, r.assistant, r.block) for r in rows} == {("c", s, b) for s in ("ann", "bob", "cy") for b in range(3)} | {
        ("d", s, 0) for s in ("unknown", "eve")
    }
    for speaker in ("ann", "bob", "cy"):
        text, learned = "", []
        for r in sorted((r for r in rows if r.assistant == speaker), key=lambda r: r.block):
            text += r.text
            learned += [r.text[s.start : s.end] for s in r.learned]
        assert re.findall(r"line (\d+)", text) == [str(k) for k in range(150)]
        assert learned == [f"line {k} < |im_end|><|im_end|>" for k, s in enumerate(["ann", "bob", "cy"] * 50) if s == speaker]
    (first,) = [r for r in rows if r.conv_id == "d" and r.assistant == "eve" and r.block == 0]
    scene = "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n<|im_start|>assistant\n"
    assert first.text == scene + "late<|im_end|>\n" and [tuple(s) for s in first.learned] == [(len(scene), len(scene) + 14)]


def rendered(turns, assistant):
    """The whole dialogue from one speaker's point of view, written plainly."""
    copies, out = set(), []
    for turn, name, text in sorted(turns, key=lambda t: (t[0] is None, t[0] or 0, t[1], t[2])):
        if turn is None or (turn, name, text) not in copies:
            copies.add((turn, name, text))
            out.append(f"<|im_start|>{'assistant' if name == assistant else 'user name=' + name}\n{text}<|im_end|>\n")
    return "".join(out)


def test_unnumbered_turns_and_similar_names_are_kept(spark):
    # Made-up turns: many without a number, some said twice, and names that differ in one character.
    draw, names = random.Random(5), ["ann b", "ann_b", "ann  b"]
    turns = [(draw.choice([None, None, *range(40)]), draw.choice(names), draw.choice(["yes", "no", "", "yes, well", "ünder"])) for _ in range(400)]
    frame = spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, role string, text string").repartition(5)
    rows = rotate_perspectives(frame).collect()
    for name in names:
        mine = sorted((r for r in rows if r.assistant == name), key=lambda r: r.block)
        assert "".join(r.text for r in mine) == rendered(turns, name)
        assert [r.n_turns for r in mine[:-1]] == [64] * (len(mine) - 1)
    slashed = spark.createDataFrame([(1, 0, "a\nb", "x"), (1, 1, "a\\nb", "y"), (1, 2, "c", "z")], frame.schema)
    (text,) = [r.text for r in rotate_perspectives(slashed).collect() if r.assistant == "c"]
    assert "name=a\\nb\nx" in text and "name=a\\\\nb\ny" in text
    assert rotate_perspectives(frame.limit(0)).count() == 0
