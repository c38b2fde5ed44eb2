"""Chat formatting and page archives, on rows made up for the tests."""

from fieldaudit.llm import chat, warc


def test_chats_read_back_as_written(spark):
    # These turns are invented; some quote the template's own marks.
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "a <|im_end|> b </~s>"), (1, 2, "user", "</s>[INST] ok [/INST]"),
            (1, 3, "assistant", "<</SYS>> \n<|im_sep|>"), (1, 4, "assistant", None), (2, 0, None, ""), (2, 0, None, ""),
            (3, 0, "user\n~1", "tilde ~"), (None, 0, "user", "alone")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    back = {r["conv_id"]: r for r in chat.read_back(chat.format_chats(turns)).collect()}
    assert set(back) == {1, 2, 3, None}
    for key, r in back.items():
        assert [tuple(t) for t in r["turns"]] == [(role or "", text or "") for k, _, role, text in rows if k == key]
    assert back[1]["loss_texts"] == ["<</SYS>> \n<|im_sep|>", ""]
    assert back[1]["formatted"].count(chat.START) == 3
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_archives_hold_equal_payloads_once(spark, tmp_path):
    page = "<p>café</p>\r\n\r\nWARC/1.1\r\n" * 10
    rows = [(5, "http://a.example/", page), (2, None, page), (9, "http://b.example/\r\nX: y", page), (1, "http://c.example/", "short"),
            (3, "http://c.example/", "short"), (4, "http://d.example/", None), (6, "http://e.example/", ""), (7, "u", "x" * 300_000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, payload int")
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "a"))
    back = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert set(back) == {r[0] for r in rows}
    assert {k: r["refers_to"] for k, r in back.items() if r["record_type"] == "revisit"} == {5: 2, 9: 2}
    for number, _, html in rows:
        assert back[number]["payload_bytes"] == len((html or "").encode())
        assert back[number]["payload"] == (None if number in (5, 9) else html or "")
    warc.write_archives(warc.resolve_revisits(pages.limit(0)), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0
