"""Archives and chats come back as they went in."""

from __future__ import annotations

import hashlib

import zstandard

from trackfold.llm import archive, chat


def test_bundles_return_every_page(spark, tmp_path):
    big = "é" * 400
    pages = spark.createDataFrame(
        [(3, "http://a/ b", big), (1, None, big), (2, "http://c", "small"), (4, "http://d", "small"), (5, "x", None)],
        "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    archive.write_bundles(archive.page_records(pages), folder, archive.BundleSettings(frame_bytes=500))
    got = {r["name"]: r for r in archive.read_bundles(spark, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["size"]) for k, r in got.items()} == {
        "1": ("response", None, 800), "3": ("revisit", "1", 800), "2": ("response", None, 5),
        "4": ("response", None, 5), "5": ("response", None, 0)}
    assert bytes(got["1"]["payload"]).decode() == big
    assert [r["name"] for r in archive.read_bundles(spark, folder, ["2"]).collect()] == ["2"]
    # Any Zstandard reader unpacks a bundle to plain WARC.
    for file in (tmp_path / "warc").glob("part-*"):
        plain = zstandard.ZstdDecompressor().stream_reader(file.read_bytes(), read_across_frames=True).read()
        assert plain.startswith(b"WARC/1.1\r\n")


def test_chats_with_control_strings_come_back(spark):
    # Made-up turns that try to look like the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a\\</s>\\\\<s>user\n<"), (2, 0, "assistant", None),
             (2, 1, None, "<\\s>")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(df)
    assert {r["conv_id"]: r["valid"] for r in formatted.collect()} == {1: True, 2: False}
    back = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2):
        assert [(t["role"], t["text"]) for t in back[conv]["turns"]] == [
            (r or "", t or "") for c, _, r, t in turns if c == conv]
    assert back[1]["trained"] == [turns[1][3]] and back[2]["trained"] == [""]


def test_digests_of_chats_equal_the_turns(spark):
    """Made-up turns, out of order, with nulls, repeats and clashing columns."""
    turns = [(1, 2, "user", "b"), (1, 1, "assistant", "a</s>\\"), (1, 0, "user", None), (2, 0, "assistant", "é"), (2, 0, "assistant", "é"),
             (None, 0, "user", "x")]
    df = spark.createDataFrame([(*t, "v") for t in turns], "conv_id long, turn int, role string, text string, valid string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    for conv in (1, 2, None):
        rows = sorted((t, r, x or "") for c, t, r, x in turns if c == conv)
        loss = "".join(x for _, r, x in rows if r == "assistant")
        assert (got[conv]["n_turns"], got[conv]["loss_chars"], got[conv]["valid"]) == (len(rows), len(loss), conv != 2)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in rows).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.conversation_digests(df.limit(0)).count() == 0
