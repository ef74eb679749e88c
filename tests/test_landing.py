"""Landing feeds keeps every value exactly as delivered."""

import datetime as dt

from ledgerline.sources import dated, landing

DAY = dt.date(2026, 7, 2)


def test_json_lines_land_verbatim(spark, tmp_path):
    # made-up clickstream lines for the test: empty, white space, a carriage return, truncated, repeated
    lines = ['{"event_id":"e1"}', "", "   ", '{"event_id":"e2"}\r', '{"event_id":"e3","se', '{"event_id":"e1"}']
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "part-1.json").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    table = str(tmp_path / "raw_clickstream")
    landing.ingest_json_lines(spark, str(folder), table, DAY)
    landing.ingest_json_lines(spark, str(folder), table, DAY)
    got = dated.read_history(spark, table).collect()
    assert sorted(r.value for r in got) == sorted(lines)
    assert {r.ingest_date for r in got} == {DAY}


def test_csv_feed_keeps_text_and_skips_other_files(spark, tmp_path):
    # made-up supplier rows for the test
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "prices.csv").write_text(
        '"product_id","supplier_name","supplier_cost","effective_date"\n'
        '"  12","Example  Traders ","Rs. 1,202.45","05/03/2026"\n'
        '"P-4","","","31/02/2026"\n'
        '"7","Quote ""Co""",,"2026-03-05"\n'
        '"7","Quote ""Co""",,"2026-03-05"\n', encoding="utf-8")
    (folder / "notes.txt").write_text("not a feed\n", encoding="utf-8")
    table = str(tmp_path / "raw_supplier_prices")
    landing.ingest_csv(spark, str(folder), table, landing.SUPPLIER_CSV_COLUMNS, DAY)
    got = sorted(tuple(r) for r in dated.read_history(spark, table).collect())
    assert got == sorted([
        ("  12", "Example  Traders ", "Rs. 1,202.45", "05/03/2026", DAY),
        ("P-4", None, None, "31/02/2026", DAY),
        ("7", 'Quote "Co"', None, "2026-03-05", DAY),
        ("7", 'Quote "Co"', None, "2026-03-05", DAY),
    ], key=repr)
