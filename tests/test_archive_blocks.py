"""Archives of several feeds, and members read in blocks; their text is made up."""

import io
import zipfile

from transitlens.sources import archives, landing


def test_blocks_end_at_line_breaks_and_repeat_the_header():
    text = "a,b\r\n" + "".join(f"{i},x\r\n" for i in range(50)) + "last,line"
    for size in (1, 7, 60, 10_000):
        blocks = list(archives.text_blocks(io.StringIO(text, newline=""), size))
        assert all(b.startswith("a,b\r\n") for b, _ in blocks)
        assert "a,b\r\n" + "".join(b[5:] for b, _ in blocks) == text
        assert [n for _, n in blocks] == [sum(b.count("\n") - 1 for b, _ in blocks[:i]) for i in range(len(blocks))]
    assert list(archives.text_blocks(io.StringIO("a,b"), 5)) == [("a,b", 0)]
    assert list(archives.text_blocks(io.StringIO(""), 5)) == [("", 0)]


def test_feeds_keep_their_names_and_long_members_land_whole(spark, tmp_path, monkeypatch):
    drop = tmp_path / "drop"
    drop.mkdir()
    stops = "stop_id,stop_name\n" + "".join(f"{i},Stop {i}\n" for i in range(300)) + "broken,line,here\n"
    for name in ("new_york.zip", "new_delhi.zip", "oslo_20231109T1907.zip"):
        with zipfile.ZipFile(drop / name, "w") as archive:
            archive.writestr("stops.txt", stops)
    monkeypatch.setattr(archives, "BLOCK_CHARS", 500)
    found = archives.ingest_archives(spark, str(drop), str(tmp_path / "deliveries"))
    landed = {r["feed_id"]: (r["rows_landed"], r["rows_rejected"])
              for r in landing.land_deliveries(found, str(tmp_path / "tables")).collect()}
    assert landed == dict.fromkeys(["new_york", "new_delhi", "oslo"], (300, 1))
    rejected = spark.read.parquet(str(tmp_path / "tables" / "_rejected")).collect()
    assert {(r["line_no"], r["line"]) for r in rejected} == {(301, "broken,line,here")}
